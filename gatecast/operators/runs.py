"""Window, gaps-and-islands and sessionization helpers for hourly series.

Inputs have at most one row per key and `ts_h`, so the time range bounds each window partition.
Each run is returned as one row with `first_hour`, `last_hour`, `n_hours` and any given aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gatecast.functions.instants import HOUR, micros_between, shift


def hour_range_window(key: Sequence[str], start: int, end: int) -> WindowSpec:
    """Return a per-key range window between two hour offsets; negative offsets look back."""
    window = Window.partitionBy(*key).orderBy(F.unix_micros("ts_h"))
    return window.rangeBetween(start * HOUR, end * HOUR)


def with_next_row(df: DataFrame, key: Sequence[str], *columns: str) -> DataFrame:
    """Add `next_ts_h`, `next_<column>` and the `distance` in hours to the next row per key."""
    window = Window.partitionBy(*key).orderBy("ts_h")
    lead_cols = {
        f"next_{name}": F.lead(name).over(window) for name in ("ts_h", *columns)
    }
    distance = micros_between("ts_h", "next_ts_h") / HOUR
    return df.withColumns(lead_cols).withColumn("distance", distance)


def find_hourly_gaps(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the runs of missing hours between rows with hour-aligned timestamps."""
    return (
        with_next_row(df, key)
        .where("distance > 1")
        .select(
            *key,
            shift("ts_h", 1, HOUR).alias("first_hour"),
            shift("next_ts_h", -1, HOUR).alias("last_hour"),
            F.expr("bigint(distance) - 1 AS n_hours"),
        )
    )


def aggregate_consecutive_hours(
    df: DataFrame, key: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate each maximal run of rows spaced exactly one hour apart."""
    micros = F.unix_micros("ts_h")
    same_offset_window = Window.partitionBy(*key, F.pmod(micros, F.lit(HOUR))).orderBy(
        "ts_h"
    )
    run_id = micros - F.row_number().over(same_offset_window) * HOUR
    return _aggregate_runs(df.withColumn("_run", run_id), key, aggs)


def sessionize_hours(
    df: DataFrame, key: Sequence[str], max_gap_hours: int, *aggs: Column
) -> DataFrame:
    """Aggregate rows into sessions, starting a new one when a gap exceeds `max_gap_hours`."""
    window = Window.partitionBy(*key).orderBy("ts_h")
    gap = micros_between(F.lag("ts_h").over(window), "ts_h")
    flagged = df.withColumn("_is_break", gap > max_gap_hours * HOUR)
    run_id = F.count_if("_is_break").over(window)
    return _aggregate_runs(flagged.withColumn("_run", run_id), key, aggs)


def _aggregate_runs(
    df: DataFrame, key: Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    return (
        df.groupBy(*key, "_run")
        .agg(
            F.min("ts_h").alias("first_hour"),
            F.max("ts_h").alias("last_hour"),
            F.count("*").alias("n_hours"),
            *aggs,
        )
        .drop("_run")
    )
