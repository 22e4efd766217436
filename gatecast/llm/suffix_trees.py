"""Vectorized steps for building a prefix-partitioned, depth-limited suffix tree over words.

Each suffix's path starts with its *signature* (a minimizer): the minimum n-gram hash in its first
`depth` words. The words themselves follow. Suffixes that match to that depth share a signature, so
the extra symbol does not affect nodes at that depth. Adjacent suffixes usually share a signature
too, so they are shuffled to their subtree together as a *run* that stores their common text once.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from gatecast.llm.tasks import Columns
from gatecast.llm.words import Words, mix64, pair_ids, concat_ranges

_SIGNATURE_WORDS = 8
_MAX_RUN = 256


def signature_runs(depth: int, batch: pa.RecordBatch) -> Columns:
    """Return each document's runs: `start`, `n_suffixes`, `prefix` (signature) and `n_anchors`.

    An anchor is a position where the signature n-gram occurs. Matching suffixes have it at the
    same offset, so a signature with only one anchor in the corpus has no repeat in its subtree.
    """
    words = Words(batch["text"])
    starts = np.flatnonzero(words.remaining >= depth)
    positions = np.arange(len(words))
    ngram_size = min(_SIGNATURE_WORDS, depth)
    ngram_hashes = words.gram_hashes(positions, ngram_size)
    minimizers = _sliding_min(
        ngram_hashes >> 32 << 32 | positions.view(np.uint64), depth - ngram_size + 1
    )
    anchors = (minimizers[starts] & 0xFFFFFFFF).view(np.int64)
    signatures = ngram_hashes[anchors].view(np.int64)

    doc_idx = words.owner[starts]
    starts_in_doc = starts - words.offsets[doc_idx]
    is_run_start = (starts_in_doc % _MAX_RUN == 0) | (
        np.diff(signatures, prepend=0) != 0
    )
    is_new_anchor = is_run_start | (np.diff(anchors, prepend=0) != 0)
    run_starts = np.flatnonzero(is_run_start)
    return {
        "doc_id": batch["doc_id"].take(doc_idx[run_starts]),
        "start": starts_in_doc[run_starts],
        "n_suffixes": np.diff(run_starts, append=len(starts)),
        "prefix": signatures[run_starts],
        "n_anchors": np.add.reduceat(is_new_anchor, run_starts, dtype=np.int64),
    }


def spell_runs(depth: int, batch: pa.RecordBatch) -> Columns:
    """Explode `runs` into one row per run, with the text covered by its suffixes."""
    words = Words(batch["text"])
    doc_idx = pc.list_parent_indices(batch["runs"]).to_numpy()
    start, n_suffixes, prefix = batch["runs"].flatten().flatten()
    lengths = n_suffixes.to_numpy() + depth - 1
    positions = concat_ranges(words.offsets[doc_idx] + start.to_numpy(), lengths)
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "start": start,
        "n_suffixes": n_suffixes,
        "prefix": prefix,
        "text": words.joined(positions, lengths),
    }


def longer_prefixes(lengths: Sequence[int], batch: pa.RecordBatch) -> Columns:
    """Return each suffix's offset in its run (`step`) and one prefix hash per given length."""
    words, starts, run_idx, offset_in_run = _expand_suffixes(batch, max(lengths))
    signatures = batch["prefix"].to_numpy().view(np.uint64)[run_idx]
    hashes = np.column_stack(
        [mix64(signatures + words.gram_hashes(starts, n)) for n in lengths]
    )
    list_offsets = np.arange(len(starts) + 1) * len(lengths)
    return {
        "doc_id": batch["doc_id"].take(run_idx),
        "start": batch["start"].take(run_idx),
        "step": offset_in_run,
        "prefixes": pa.LargeListArray.from_arrays(
            list_offsets, hashes.view(np.int64).ravel()
        ),
    }


def repeated_stretches(depth: int, batch: pa.RecordBatch) -> Columns:
    """Build the subtrees for a batch of complete prefix groups and return the repeated spans.

    Repeats at adjacent suffixes of a run are merged into a single span.
    """
    words, starts, run_idx, offset_in_run = _expand_suffixes(batch, depth)
    subtree_ids = np.unique(batch["prefix"].to_numpy(), return_inverse=True)[1][run_idx]
    repeated_idx = np.flatnonzero(
        find_nodes_at_depth(words.ids, starts, subtree_ids, depth) >= 0
    )
    span_starts = np.flatnonzero(
        np.diff(starts[repeated_idx] + run_idx[repeated_idx], prepend=-2) != 1
    )
    first_suffix = repeated_idx[span_starts]
    start = (
        batch["start"].to_numpy()[run_idx[first_suffix]] + offset_in_run[first_suffix]
    )
    return {
        "doc_id": batch["doc_id"].take(run_idx[first_suffix]),
        "start": start,
        "end": start + np.diff(span_starts, append=len(repeated_idx)) + depth - 1,
    }


def find_nodes_at_depth(
    symbols: np.ndarray, starts: np.ndarray, subtree_ids: np.ndarray, depth: int
):
    """Return the ID of each suffix's internal ancestor node at `depth`, or -1 if it has none.

    All compacted subtrees are built together, top down. Each pass picks one pivot suffix per
    unfinished subtree. Every other suffix either matches the pivot to `depth` or diverges at a
    branching node. Suffixes that diverge at the same position with the same symbol form a deeper
    subtree. A subtree with a single suffix is a leaf.
    """
    paths = sliding_window_view(symbols, depth)
    node_ids = np.full(len(starts), -1)
    active = np.arange(len(starts))
    while len(active):
        _, first_idx, inverse = np.unique(
            subtree_ids, return_index=True, return_inverse=True
        )
        pivot = active[first_idx][inverse]
        active, pivot = active[active != pivot], pivot[active != pivot]
        mismatches = paths[starts[active]] != paths[starts[pivot]]
        branch_depth = mismatches.argmax(axis=1)
        diverges = mismatches[np.arange(len(active)), branch_depth]
        node_ids[active[~diverges]] = node_ids[pivot[~diverges]] = pivot[~diverges]
        active = active[diverges]
        pivot = pivot[diverges]
        branch_depth = branch_depth[diverges]
        subtree_ids = pair_ids(
            pivot * depth + branch_depth, symbols[starts[active] + branch_depth]
        )
    return node_ids


def _expand_suffixes(
    batch: pa.RecordBatch, depth: int
) -> tuple[Words, *tuple[np.ndarray, ...]]:
    """Return the runs' words and each suffix's start position, run index and offset in its run."""
    words = Words(batch["text"])
    starts = np.flatnonzero(words.remaining >= depth)
    run_idx = words.owner[starts]
    return words, starts, run_idx, starts - words.offsets[run_idx]


def _sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        values = np.minimum(values[:-shift], values[shift:])
        current_size = current_size + shift
    return values
