"""Sweep, merge and flatten time intervals per key without pairwise self-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.functions.instants import hour_number
from gatecast.operators.joins import skew_join
from gatecast.operators.ordered import (
    BlockWindowFunction,
    apply_blocked_window,
    lead,
    partition_sum,
    running_max,
    running_sum,
)
from gatecast.sources.workspace import materialize


def sweep_line(
    intervals: DataFrame, key: Sequence[str], start: str, end: str, *extra_aggs: Column
) -> DataFrame:
    """Count the active intervals between consecutive endpoints of each key.

    Returns one row per key and distinct endpoint `at`. `cover` counts the intervals active from
    `at` to `until`, which is null for the last endpoint. `cover_before` counts those active just
    before `at`, and `n_starts` those starting at it. `extra_aggs` aggregate the intervals that
    start or end there. Keys and endpoints must be non-null, with `start` <= `end`.
    """
    endpoints = (
        intervals.select("*", F.posexplode(F.array(start, end)).alias("_is_end", "at"))
        .groupBy(*key, "at")
        .agg(
            F.sum(1 - F.col("_is_end")).alias("n_starts"),
            F.sum(1 - 2 * F.col("_is_end")).alias("_change"),
            *extra_aggs,
        )
    )
    sweep = _apply_time_window(
        endpoints, key, cover=running_sum("_change"), until=lead("at")
    )
    return sweep.withColumn("cover_before", F.col("cover") - F.col("_change")).drop(
        "_change"
    )


def with_segment_start(
    sweep: DataFrame, key: Sequence[str], is_start: Column
) -> DataFrame:
    """Add `stretch_start` to `sweep_line` output: the latest endpoint where `is_start` was true."""
    return _apply_time_window(
        sweep, key, stretch_start=running_max(F.when(is_start, F.col("at")))
    )


def flatten_by_priority(
    intervals: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    priority: Sequence[str],
    value: str,
) -> DataFrame:
    """Flatten overlapping half-open intervals, keeping the `value` with the highest `priority`.

    Returns one row per maximal segment [`valid_from`, `valid_to`) with a constant value.
    All named columns must be non-null, and every interval must start before it ends.

    A key's distinct endpoints split its timeline into numbered elementary intervals. Joining each
    input interval to all those it covers would be quadratic. Instead it is decomposed into aligned
    runs of length 1, 2, 4, ..., as in a segment tree, and each elementary interval takes the
    highest-priority candidate among the runs containing it. This produces O(n log n) rows
    regardless of how the intervals nest.
    """
    candidates = intervals.groupBy(*key, start, end).agg(
        F.max(F.struct(*priority, value)).alias("bid")
    )
    elementary = materialize(
        _build_elementary_intervals(candidates, key, start, end), "pieces"
    )
    for endpoint_col, index_col in ((start, "first_piece"), (end, "end_piece")):
        indexes = elementary.select(
            *key, F.col("at").alias(endpoint_col), F.col("piece").alias(index_col)
        )
        candidates = skew_join(candidates, indexes, [*key, endpoint_col])

    run_key = [*key, "run_length", "run"]
    best_per_run = (
        _decompose_into_aligned_runs(candidates)
        .groupBy(*run_key)
        .agg(F.max("bid").alias("bid"))
    )
    enclosing_runs = _explode_run_lengths(elementary, F.col("n_pieces")).withColumn(
        "run", F.floor(F.col("piece") / F.col("run_length"))
    )
    resolved = (
        skew_join(enclosing_runs, best_per_run, run_key)
        .groupBy(*key, "at", "until")
        .agg(F.max("bid")[value].alias(value))
    )
    return _merge_adjacent_intervals(resolved, key, value)


def _apply_time_window(
    df: DataFrame, key: Sequence[str], **functions: BlockWindowFunction
) -> DataFrame:
    return apply_blocked_window(df, key, "at", hour_number("at"), **functions)


def _build_elementary_intervals(
    intervals: DataFrame, key: Sequence[str], start: str, end: str
) -> DataFrame:
    endpoints = intervals.select(
        *key, F.explode(F.array(start, end)).alias("at")
    ).distinct()
    one = F.lit(1)
    return _apply_time_window(
        endpoints,
        key,
        piece=running_sum(one),
        n_pieces=partition_sum(one),
        until=lead("at"),
    )


def _explode_run_lengths(df: DataFrame, max_length: Column) -> DataFrame:
    """Explode each row into one row per power-of-two `run_length` up to `max_length`."""
    exponents = F.sequence(F.lit(0), F.length(F.bin(max_length)) - 1)
    return df.withColumn("exponent", F.explode(exponents)).withColumn(
        "run_length", F.expr("shiftleft(1L, exponent)")
    )


def _decompose_into_aligned_runs(intervals: DataFrame) -> DataFrame:
    """Return the first and last aligned run of each length contained in each interval."""
    first_run = F.ceil(F.col("first_piece") / F.col("run_length"))
    last_run = F.floor(F.col("end_piece") / F.col("run_length")) - 1
    return (
        _explode_run_lengths(intervals, F.col("end_piece") - F.col("first_piece"))
        .where(first_run <= last_run)
        .withColumn("run", F.explode(F.array_distinct(F.array(first_run, last_run))))
    )


def _merge_adjacent_intervals(
    intervals: DataFrame, key: Sequence[str], value: str
) -> DataFrame:
    endpoints = intervals.select(
        *key, value, F.posexplode(F.array("at", "until")).alias("is_end", "at")
    )
    changes = (
        endpoints.groupBy(*key, "at")
        .agg(
            F.max(F.when(F.col("is_end") == 1, F.col(value))).alias("before"),
            F.max(F.when(F.col("is_end") == 0, F.col(value))).alias(value),
        )
        .where(~F.col("before").eqNullSafe(F.col(value)))
    )
    return (
        _apply_time_window(materialize(changes, "changes"), key, valid_to=lead("at"))
        .where(F.col(value).isNotNull())
        .select(*key, F.col("at").alias("valid_from"), "valid_to", value)
    )
