"""Bin packing by bin completion; see Korf, "An Improved Algorithm for Optimal Bin Packing" (2003).

The search fills one bin at a time, starting with the largest remaining item and trying only
undominated completions, fullest first. A branch is pruned once it wastes too much space to beat the
incumbent. Best-fit decreasing provides the initial incumbent and completes partial packings during
the search to improve it. Sets of item sizes and subset sums are stored as integer bitsets.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Bin = Sequence[int]

_MIN_SEARCH_STEPS = 200_000


def pack(sizes: Sequence[int], capacity: int, steps_per_item: int = 40) -> list[Bin]:
    """Pack all `sizes` into bins, using no more bins than best-fit decreasing.

    The packing is optimal unless the search exhausts its step budget first.
    """
    if len(sizes) and not 0 < min(sizes) <= max(sizes) <= capacity:
        raise ValueError(f"sizes must be between 1 and {capacity}")
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1).tolist()
    return _BinCompletionSearch(
        counts, _MIN_SEARCH_STEPS + steps_per_item * len(sizes)
    ).run()


def best_fit(counts: Sequence[int]) -> list[Bin]:
    """Run best-fit decreasing on `counts[size]` items of each size up to the bin capacity."""
    capacity = len(counts) - 1
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for size in range(capacity, 0, -1):
        for _ in range(counts[size]):
            if feasible_mask := residual_mask >> size:
                residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
                target_bin = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    residual_mask ^= 1 << residual
            else:
                residual, target_bin = capacity, []
                bins.append(target_bin)
            target_bin.append(size)
            bins_by_residual[residual - size].append(target_bin)
            residual_mask |= 1 << (residual - size)
    return bins


def lower_bound(counts: Sequence[int]) -> int:
    """Compute the Martello-Toth lower bound on the number of bins.

    Residual capacity in bins holding large items counts as waste unless small items can fill it.
    """
    capacity = len(counts) - 1
    cum_count = np.cumsum([0, *counts])
    cum_volume = np.cumsum([0, *(size * count for size, count in enumerate(counts))])
    thresholds = np.arange(capacity // 2 + 1)
    dedicated_bins = cum_count[-1] - cum_count[capacity - thresholds + 1]
    shared_bins = -(
        -(cum_volume[capacity - thresholds + 1] - cum_volume[thresholds]) // capacity
    )
    return int(
        max(
            (dedicated_bins + shared_bins).max(),
            cum_count[-1] - cum_count[capacity // 2 + 1],
        )
    )


class _BinCompletionSearch:
    """Depth-first branch-and-bound search over bin completions.

    While a generator is suspended, the items in its current completion stay removed from `counts`.
    """

    def __init__(self, counts: list[int], steps: int):
        self.counts, self.steps = counts, steps
        self.capacity = len(counts) - 1
        self.in_stock = sum(1 << size for size, count in enumerate(counts) if count)
        self.volume = sum(size * count for size, count in enumerate(counts))
        self.incumbent = best_fit(counts)

    def run(self) -> list[Bin]:
        min_bins = lower_bound(self.counts)
        path: list[Bin] = []
        branches = [self._fillings(0, self._sums())]
        next_best_fit_depth = min_bins // 2
        while branches and len(self.incumbent) > min_bins and self.steps > 0:
            del path[len(branches) - 1 :]
            if (candidate := next(branches[-1], None)) is None:
                branches.pop()
                continue
            completion, total_waste, sums = candidate
            path.append(completion)
            if len(path) >= next_best_fit_depth or not self.in_stock:
                self._finish(path)
                next_best_fit_depth = max(
                    next_best_fit_depth, (len(path) + min_bins) // 2 + 1
                )
            if self.in_stock:
                branches.append(self._fillings(total_waste, sums))
        self._finish(path)
        return self.incumbent

    def _finish(self, path: list[Bin]) -> None:
        self.steps -= self.capacity
        self.incumbent = min(self.incumbent, path + best_fit(self.counts), key=len)

    def _fillings(self, total_waste: int, sums: int) -> Iterator[tuple[Bin, int, int]]:
        """Yield (completion, cumulative waste, subset sums) for the largest remaining item's bin.

        `sums` may contain stale subset sums; it is recomputed when one proves unreachable.
        """
        largest = self.in_stock.bit_length() - 1
        residual = self.capacity - largest
        self._change(largest, -1)
        sum_limit = residual + 1
        while (
            target_sum := (sums & ((1 << sum_limit) - 1)).bit_length() - 1
        ) >= 0 and self.steps > 0:
            waste = residual - target_sum
            sum_limit = target_sum
            found_subset = False
            if not self._can_improve(total_waste + waste):
                break
            for subset in self._subsets(target_sum, target_sum + 1, sums):
                found_subset = True
                if self._can_improve(total_waste + waste) and not self._dominated(
                    subset, waste
                ):
                    yield (largest, *subset), total_waste + waste, sums
            if not found_subset:
                sums = self._sums()
        self._change(largest, 1)

    def _can_improve(self, total_waste: int) -> bool:
        return self.volume + total_waste <= (len(self.incumbent) - 1) * self.capacity

    def _subsets(
        self, target_sum: int, size_limit: int, sums: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield subsets of items below `size_limit` that sum to `target_sum`, larger items first."""
        if not target_sum:
            yield ()
        size_mask = self.in_stock & ((1 << min(target_sum + 1, size_limit)) - 1)
        while size_mask and self.steps > 0:
            size = size_mask.bit_length() - 1
            size_mask ^= 1 << size
            self.steps -= 1
            for copies in range(min(self.counts[size], target_sum // size), 0, -1):
                if sums >> (remainder := target_sum - size * copies) & 1:
                    self._change(size, -copies)
                    for smaller_items in self._subsets(remainder, size, sums):
                        yield (size,) * copies + smaller_items
                    self._change(size, copies)

    def _dominated(self, items: Bin, waste: int) -> bool:
        """Check whether a remaining item can be added or replace a subset no larger than itself."""
        single_sums = multi_sums = 0
        for size in items:
            multi_sums |= (multi_sums | single_sums) << size
            single_sums |= 1 << size
        equal_mask = multi_sums
        larger_mask = (multi_sums | single_sums | 1) << 1
        covered = 1
        while covered < waste:
            shift = min(covered, waste - covered)
            larger_mask = larger_mask | larger_mask << shift
            covered = covered + shift
        return bool(self.in_stock & (equal_mask | larger_mask if waste else equal_mask))

    def _sums(self) -> int:
        """Return a bitset of the remaining items' subset sums, up to the bin capacity."""
        sums, capacity_mask = 1, (2 << self.capacity) - 1
        for size, count in enumerate(self.counts):
            copies = 1
            while count > 0 and size * min(copies, count) <= self.capacity:
                sums |= sums << size * min(copies, count) & capacity_mask
                count, copies = count - copies, 2 * copies
                self.steps -= 1
        return sums

    def _change(self, size: int, delta: int) -> None:
        previous_count = self.counts[size]
        self.counts[size] += delta
        if not previous_count or not self.counts[size]:
            self.in_stock ^= 1 << size
