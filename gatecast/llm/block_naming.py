"""Exact, collision-free deduplication using deterministic block naming.

Each text is split into fixed-size blocks, and sorting assigns a unique integer ID (`name`) to each
distinct block. Adjacent pairs of IDs are then assigned IDs in the same way, level by level, until
each document has a single ID; see Karp, Miller and Rosenberg (1972). The text is shuffled once, in
rows of bounded size, and each subsequent level is half the size of the previous one.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatecast.llm.corpus import (
    deduplicate_by_doc_id,
    materialize_and_release_shuffles,
    exclude_documents,
)
from gatecast.llm.tasks import Columns, map_batches
from gatecast.llm.words import to_binary_array, concat_ranges, raw_bytes
from gatecast.operators.joins import skew_join

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Rows are sorted within hash buckets. IDs come from ranking the content, so collisions are safe.
_NUM_BUCKETS = 2**24


def copy_groups(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return each `doc_id` with its duplicate group's `keep_id`, `group_size` and a `kept` flag.

    Texts are duplicates if they are equal after removing ASCII whitespace, so null, empty and
    blank texts form one group. The text with the most code points is kept, with ties broken by
    the lowest `doc_id`.
    """
    return _find_duplicate_groups(deduplicate_by_doc_id(docs), block_bytes)


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return the documents that `copy_groups` marks as kept, unmodified."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs, _find_duplicate_groups(docs, block_bytes).where("NOT kept")
    )


def compute_content_ids(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return each document's content ID (`level`, `name`) and `n_chars`.

    Only duplicates share a content ID. IDs depend on the texts alone, not on their partitioning.
    `doc_id` must be unique.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    block_names, max_width = _assign_block_names(docs, block_bytes)
    levels = [block_names]
    for _ in range((max_width - 1).bit_length()):
        levels.append(
            materialize_and_release_shuffles(
                _merge_name_pairs(levels[-1].where("width > 1")), "names"
            )
        )
    ids_by_level = (
        level_df.where("width = 1").select(
            "doc_id", F.lit(level).alias("level"), "name", "n_chars"
        )
        for level, level_df in enumerate(levels)
    )
    return reduce(DataFrame.union, ids_by_level)


def _find_duplicate_groups(docs: DataFrame, block_bytes: int) -> DataFrame:
    content_ids = compute_content_ids(docs, block_bytes)
    groups = content_ids.groupBy("level", "name").agg(
        F.min_by("doc_id", F.struct(-F.col("n_chars"), "doc_id")).alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    return skew_join(content_ids, groups, ["level", "name"]).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def _assign_content_names(
    df: DataFrame, content_cols: list[str], bucket_cols: list
) -> DataFrame:
    """Add a `name` column encoding each row's hash bucket and its content's dense rank in it."""
    window = Window.partitionBy("bucket").orderBy(*map(F.asc_nulls_last, content_cols))
    name = F.dense_rank().over(window).cast("long") * _NUM_BUCKETS + F.col("bucket")
    bucketed = df.withColumn(
        "bucket", F.pmod(F.xxhash64(*bucket_cols), F.lit(_NUM_BUCKETS))
    )
    return bucketed.withColumn("name", name).drop("bucket")


def _assign_block_names(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the `name` at each block `position`, and the maximum `width` (blocks per document).

    Blocks are deduplicated per batch: only the first occurrence is sorted by content, and the rest
    get its name through a join. This limits skew, since even a block found in a third of all
    documents is sent to its bucket only once per batch.
    """
    blocks = map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        partial(_split_into_blocks, block_bytes=block_bytes),
        "doc_id bigint, position int, width int, n_chars int,"
        " first_doc bigint, first_position int, block binary",
    )
    null_salt = F.when(F.col("block").isNull(), F.struct("doc_id", "position"))
    ranked_blocks = materialize_and_release_shuffles(
        _assign_content_names(blocks, ["block"], ["block", null_salt]).drop("block"),
        "blocks",
    )
    join_keys = ["first_doc", "first_position"]
    first_occurrences = ranked_blocks.where(
        "doc_id = first_doc AND position = first_position"
    )
    names = (
        ranked_blocks.drop("name")
        .join(first_occurrences.select(*join_keys, "name"), join_keys)
        .drop(*join_keys)
    )
    return (
        materialize_and_release_shuffles(names, "names"),
        ranked_blocks.agg(F.max("width")).first()[0] or 1,
    )


def _merge_name_pairs(names: DataFrame) -> DataFrame:
    """Merge adjacent names into the next level, padding an odd count with the sentinel 0."""
    pair_aggs = (
        F.max(
            F.when(F.col("position") % 2 == parity, F.col("name")).otherwise(0)
        ).alias(col_name)
        for parity, col_name in enumerate(("left", "right"))
    )
    pairs = names.groupBy(
        "doc_id",
        F.shiftright("position", 1).alias("position"),
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        "n_chars",
    ).agg(*pair_aggs)
    pair_cols = ["left", "right"]
    pair_names = _assign_content_names(
        pairs.select(pair_cols).distinct(), pair_cols, pair_cols
    )
    return skew_join(pairs, pair_names, pair_cols).drop(*pair_cols)


def _split_into_blocks(batch: pa.RecordBatch, block_bytes: int) -> Columns:
    data, offsets = raw_bytes(batch["text"])
    is_whitespace = np.isin(data, list(WHITE_SPACE.encode()), kind="sort")
    offsets = offsets - np.searchsorted(np.flatnonzero(is_whitespace), offsets)
    widths = np.maximum(1, -(-np.diff(offsets) // block_bytes))
    doc_indices = np.repeat(np.arange(len(batch)), widths)
    positions = concat_ranges(np.zeros_like(widths), widths)
    block_offsets = np.append(
        offsets[doc_indices] + positions * block_bytes, offsets[-1]
    )
    blocks = to_binary_array(data[~is_whitespace], block_offsets)

    block_ids = blocks.dictionary_encode().indices.to_numpy()
    first_indices = np.unique(block_ids, return_index=True)[1][block_ids]
    doc_ids = batch["doc_id"].to_numpy()[doc_indices]
    return {
        "doc_id": doc_ids,
        "position": positions,
        "width": widths[doc_indices],
        "n_chars": pc.utf8_length(batch["text"]).fill_null(0).take(doc_indices),
        "first_doc": doc_ids[first_indices],
        "first_position": positions[first_indices],
        "block": blocks.take(
            pa.array(first_indices, mask=first_indices != np.arange(len(first_indices)))
        ),
    }
