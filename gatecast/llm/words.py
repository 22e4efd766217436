"""Flat array representation of the words in a batch of texts, split on ASCII whitespace."""

from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Multipliers of the SplitMix64 finalizer.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


class Words:
    """The words in a batch of texts, flattened in order. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        flat_words = word_lists.flatten()
        is_nonempty = pc.greater(pc.binary_length(flat_words), 0)
        self.values: pa.Array = flat_words.filter(is_nonempty)
        self.owner: np.ndarray = (
            pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        )
        self.counts = np.bincount(self.owner, minlength=len(texts))
        self.offsets = offsets_of(self.counts)

    def __len__(self) -> int:
        return len(self.values)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def distinct(self) -> pa.Array:
        """The distinct words, indexed by `ids`."""
        return self._encoded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """The dictionary-encoded ID of each word. IDs are only comparable within this batch."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, stable across batches."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.ids
        ]

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(offsets_of(word_values)[self.offsets])

    def gram_ids(self, starts: np.ndarray, n_words: int) -> np.ndarray:
        """Return a batch-local ID for the n-gram at each start, truncated at its text's end."""
        return reduce(
            pair_ids, self._gram_columns(self.ids + np.int64(1), starts, n_words)
        )

    def gram_hashes(self, starts: np.ndarray, n_words: int) -> np.ndarray:
        """Return 64-bit hashes of the same n-grams as `gram_ids`, stable across batches."""
        columns = self._gram_columns(self.hashes, starts, n_words)
        return mix64(reduce(lambda acc, column: mix64(acc) + column, columns))

    def joined(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words at `positions` with single spaces into texts of `lengths` words each."""
        word_lists = pa.LargeListArray.from_arrays(
            offsets_of(lengths), self.values.take(positions)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", self.values.type))

    def _gram_columns(
        self, symbols: np.ndarray, starts: np.ndarray, n_words: int
    ) -> Iterator:
        remaining = self.remaining[starts]
        truncated_idx = np.flatnonzero(remaining < n_words)
        for offset in range(n_words):
            column = symbols.take(starts + offset, mode="clip")
            column[truncated_idx[remaining[truncated_idx] <= offset]] = 0
            yield column


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each pair of non-negative integers as a single collision-free ID."""
    if (int(left.max(initial=0)) + 1) * (int(right.max(initial=0)) + 1) >= 2**63:
        left, right = (
            np.unique(side, return_inverse=True)[1] for side in (left, right)
        )
    return left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right


def distinct_counts(
    group_ids: np.ndarray, ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Count the distinct `ids` in each group. IDs must be non-negative."""
    if (int(ids.max(initial=0)) + 1) * n_groups >= 2**63:
        ids = np.unique(ids, return_inverse=True)[1]
    stride = int(ids.max(initial=0)) + 1
    keys = np.sort(group_ids * stride + ids)
    distinct_keys = keys[np.diff(keys, prepend=-1) != 0]
    return np.diff(np.searchsorted(distinct_keys, np.arange(n_groups + 1) * stride))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls become empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` into an Arrow binary array at `offsets`, given in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
