"""Tests that batches are sliced to a bounded size without dropping rows or splitting groups."""

import numpy as np
from pyspark.sql import functions as F

from gatecast.llm import tasks
from gatecast.llm.words import distinct_counts, pair_ids


def test_groups_are_not_split_across_slices(spark):
    def count_group_sizes(batch):
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        return {"key": keys, "size": counts, "n_rows": np.full(len(keys), len(batch))}

    df = spark.range(3600).select(
        F.floor(F.sqrt("id")).alias("key"), F.repeat(F.lit("x"), 30_000).alias("text")
    )
    rows = sorted(
        tasks.map_groups(
            df, "key", count_group_sizes, "key int, size int, n_rows int"
        ).collect()
    )
    assert [row[:2] for row in rows] == [(key, 2 * key + 1) for key in range(60)]
    assert max(row.n_rows for row in rows) <= tasks.SLICE_BYTES // 30_000 + 120


def test_pair_ids_and_distinct_counts_avoid_integer_overflow():
    large_values = np.array([2**62, 5, 2**62, 2**62])
    ids = pair_ids(large_values, np.array([7, 7, 7, 2**40]))
    assert ids[0] == ids[2] and len(set(ids)) == 3
    assert list(distinct_counts(np.array([0, 0, 0, 2]), large_values, 3)) == [2, 0, 1]
