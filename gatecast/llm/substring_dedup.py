"""Exact substring deduplication using prefix-partitioned suffix trees.

The full suffix tree of the corpus is never built. Following Mansour et al., "ERA" (2011), prefixes
are counted and extended until the suffixes under each prefix fit in one task, which then builds
that subtree from the actual words. A sufficiently deep internal node represents a repeated
substring, and its leaves are the occurrences. Counting does not need the text and prunes most
subtrees, so text is shuffled only for the remaining candidates. See `suffix_trees` for the
executor-side steps.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.llm import suffix_trees
from gatecast.llm.corpus import deduplicate_by_doc_id, materialize_and_release_shuffles
from gatecast.llm.tasks import Columns, add_columns, map_batches, map_groups
from gatecast.llm.words import Words, offsets_of

_RUN_SCHEMA = "doc_id bigint, start int, n_suffixes int, prefix bigint"
_SPAN_SCHEMA = "doc_id bigint, start int, end int"
_RESULT_SCHEMA = """
    text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>
"""


def remove_repeats(
    docs: DataFrame, min_words: int = 35, group_suffixes: int = 100_000
) -> DataFrame:
    """Remove repeated substrings of at least `min_words` words from each document.

    All occurrences are removed, including repeats within a document. `text` is replaced with the
    remaining words joined by single spaces, so null text becomes an empty string. Adds `n_words`
    (the input word count), `n_removed`, and `removed` (maximal [start, end) spans of word indices).
    `group_suffixes` caps the number of leaves per subtree and does not affect the result.
    """
    if min(min_words, group_suffixes) < 1:
        raise ValueError("min_words and group_suffixes must be positive")
    docs = deduplicate_by_doc_id(docs)
    spans = (
        _find_repeated_spans(docs.select("doc_id", "text"), min_words, group_suffixes)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("removed"))
    )
    docs_with_spans = docs.drop("removed").join(
        materialize_and_release_shuffles(spans, "repeats").hint("merge"),
        "doc_id",
        "left",
    )
    return add_columns(
        docs_with_spans, ["text", "removed"], _remove_spans, _RESULT_SCHEMA
    )


def _find_repeated_spans(texts: DataFrame, depth: int, max_leaves: int) -> DataFrame:
    runs = map_batches(
        texts,
        partial(suffix_trees.signature_runs, depth),
        f"{_RUN_SCHEMA}, n_anchors int",
    )
    runs = materialize_and_release_shuffles(runs, "runs")
    candidate_prefixes = (
        runs.groupBy("prefix")
        .agg(
            F.sum("n_anchors").alias("n_anchors"), F.sum("n_suffixes").alias("n_leaves")
        )
        .where("n_anchors > 1")
        .select("prefix", "n_leaves")
    )
    candidate_prefixes = materialize_and_release_shuffles(
        candidate_prefixes, "prefixes"
    )
    candidate_runs = (
        runs.join(candidate_prefixes, "prefix", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "n_suffixes", "prefix")).alias("runs"))
    )
    runs_with_text = map_batches(
        texts.join(candidate_runs.hint("merge"), "doc_id"),
        partial(suffix_trees.spell_runs, depth),
        f"{_RUN_SCHEMA}, text string",
    )
    runs_with_text = materialize_and_release_shuffles(runs_with_text, "suffixes")
    oversized_prefixes = materialize_and_release_shuffles(
        candidate_prefixes.where(F.col("n_leaves") > max_leaves), "prefixes"
    )
    if oversized_prefixes.isEmpty():
        return _find_spans_in_subtrees(runs_with_text, depth)
    split_runs, frequent_spans = _extend_prefixes(
        runs_with_text.join(oversized_prefixes, "prefix", "left_semi"),
        depth,
        max_leaves,
    )
    unsplit_runs = runs_with_text.join(
        oversized_prefixes, "prefix", "left_anti"
    ).select(split_runs.columns)
    return _find_spans_in_subtrees(unsplit_runs.union(split_runs), depth).union(
        frequent_spans
    )


def _find_spans_in_subtrees(runs: DataFrame, depth: int) -> DataFrame:
    return map_groups(
        runs, "prefix", partial(suffix_trees.repeated_stretches, depth), _SPAN_SCHEMA
    )


def _extend_prefixes(
    runs: DataFrame, depth: int, max_leaves: int
) -> tuple[DataFrame, DataFrame]:
    """Split oversized groups by extending each prefix until its group fits within `max_leaves`.

    Returns the rekeyed suffixes as single-suffix runs, and the spans of the remaining suffixes.
    A prefix that is still oversized at `depth` is itself a repeat, so its suffixes never need to
    be shuffled to the same task.
    """
    prefix_lengths = [*(4**n for n in range(depth) if 4**n < depth), depth]
    suffix_key = ["doc_id", "start", "step"]
    candidates = map_batches(
        runs,
        partial(suffix_trees.longer_prefixes, prefix_lengths),
        "doc_id bigint, start int, step int, prefixes array<bigint>",
    ).select(*suffix_key, F.posexplode("prefixes").alias("level", "prefix"))
    prefix_counts = candidates.groupBy("prefix").count()
    oversized_prefixes = materialize_and_release_shuffles(
        prefix_counts.where(F.col("count") > max_leaves), "prefixes"
    )
    shortest_prefix = F.min_by(
        "prefix", F.when(F.col("count").isNull(), F.col("level"))
    )
    assignments = (
        candidates.join(oversized_prefixes, "prefix", "left")
        .groupBy(suffix_key)
        .agg(shortest_prefix.alias("prefix"))
    )
    assignments = materialize_and_release_shuffles(assignments, "suffixes")
    split_runs = (
        assignments.where("prefix IS NOT NULL")
        .join(runs.select("doc_id", "start", "text").hint("merge"), ["doc_id", "start"])
        .selectExpr(
            "doc_id",
            "start + step AS start",
            "prefix",
            f"substring_index(substring_index(text, ' ', step + {depth}), ' ', -{depth}) AS text",
        )
    )
    frequent_spans = assignments.where("prefix IS NULL").selectExpr(
        "doc_id", "start + step AS start", f"start + step + {depth} AS end"
    )
    return split_runs, frequent_spans


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    words = Words(texts)
    doc_offsets = np.repeat(
        words.offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(doc_offsets + bound.to_numpy(), minlength=len(words) + 1)
        for bound in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    n_removed = words.totals(is_removed)

    removed_idx = np.flatnonzero(is_removed)
    span_starts = np.flatnonzero(
        np.diff(removed_idx + words.owner[removed_idx], prepend=-2) != 1
    )
    doc_idx = words.owner[removed_idx[span_starts]]
    start = removed_idx[span_starts] - words.offsets[doc_idx]
    end = start + np.diff(span_starts, append=len(removed_idx))
    merged_spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
    n_spans = np.bincount(doc_idx, minlength=len(texts))
    return {
        "text": words.joined(np.flatnonzero(~is_removed), words.counts - n_removed),
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": pa.LargeListArray.from_arrays(offsets_of(n_spans), merged_spans),
    }
