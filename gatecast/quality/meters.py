"""Detect and repair data quality issues in meter data.

`readings` has one row per meter point and hour, so the size of every window partition is bounded
by the date range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import POINT_HOUR, TELEMETRY_POWER
from gatecast.functions.instants import (
    DAY,
    HOUR,
    is_whole_hour,
    micros_between,
    shift,
    utc_day,
)
from gatecast.functions.measures import sum_or_zero
from gatecast.functions.nulls import all_not_null
from gatecast.functions.ranges import TimeRange
from gatecast.operators.documents import filter_point_documents
from gatecast.operators.joins import skew_join, join_copartitioned
from gatecast.operators.runs import (
    aggregate_consecutive_hours,
    find_hourly_gaps,
    with_next_row,
)
from gatecast.plans.capacity import compute_point_capacity
from gatecast.plans.points import filter_active_points
from gatecast.plans.series import compute_hourly_mean

# Longest gap, in hours, that is interpolated.
MAX_FILLED_HOURS = 6

# A meter that reports the same value for this many consecutive hours may be stuck.
MIN_FLATLINE_HOURS = 6

# A meter document is due this many hours after the end of its day.
DUE_HOURS = 24


def find_reading_gaps(
    readings: DataFrame, points: DataFrame, period: TimeRange
) -> DataFrame:
    """Find gaps in each active point's hourly readings within `period` (both ends inclusive).

    A sentinel row is added per point just outside each end, so every gap lies between two rows
    and there is no need to generate all expected hours.
    """
    active_points = filter_active_points(points).select("id_mp")
    sentinel_hours = F.array(
        shift(F.lit(period.start), -1, HOUR), shift(F.lit(period.end), 1, HOUR)
    )
    sentinels = active_points.withColumn("ts_h", F.explode(sentinel_hours))
    observed_hours = (
        readings.where(period.contains("ts_h") & is_whole_hour("ts_h"))
        .select(*POINT_HOUR)
        .join(active_points, "id_mp", "semi")
    )
    return find_hourly_gaps(observed_hours.unionByName(sentinels), ["id_mp"])


def interpolate_gaps(readings: DataFrame) -> DataFrame:
    """Return the readings with short gaps filled by hourly linear interpolation."""
    n_filled = f"if(distance <= {MAX_FILLED_HOURS + 1}, ceil(distance) - 1, 0)"
    step = F.explode(F.expr(f"sequence(0, {n_filled})"))
    steps = with_next_row(readings, ["id_mp"], "v").withColumn("step", step)
    return steps.select(
        "id_mp",
        shift("ts_h", F.col("step"), HOUR).alias("ts_h"),
        F.expr("if(step = 0, v, round(v + (next_v - v) * step / distance, 6)) AS v"),
        F.expr("step > 0 AS is_filled"),
    )


def find_flatlines(readings: DataFrame, raw: DataFrame) -> DataFrame:
    """Find long runs of a constant positive value. Runs starting `at_capacity` mean full load."""
    runs = aggregate_consecutive_hours(readings.where("v > 0"), ["id_mp", "v"])
    long_runs = runs.where(F.col("n_hours") >= MIN_FLATLINE_HOURS)
    capacity_lookup = compute_point_capacity(raw).selectExpr(
        "id_mp", "ts_h AS first_hour", "capacity AS v", "true AS at_capacity"
    )
    return (
        skew_join(long_runs, capacity_lookup, ["id_mp", "first_hour", "v"], "left")
        .groupBy("id_mp", "first_hour", "last_hour", "n_hours", "v")
        .agg(F.expr("count(at_capacity) > 0 AS at_capacity"))
    )


def compare_with_telemetry(readings: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconcile readings with hourly mean power, per day, for each point that has telemetry."""
    telemetry = compute_hourly_mean(
        filter_point_documents(raw, TELEMETRY_POWER), POINT_HOUR, "power"
    )
    has_both = all_not_null("v", "power")
    daily_totals = (
        join_copartitioned([readings, telemetry], POINT_HOUR, "full")
        .groupBy("id_mp", utc_day("ts_h").alias("utc_day"))
        .agg(
            F.count_if(has_both).alias("n_both"),
            F.count_if(F.isnull("power")).alias("n_meter_only"),
            F.count_if(F.isnull("v")).alias("n_telemetry_only"),
            sum_or_zero(F.when(has_both, F.col("v"))).alias("metered_kwh"),
            sum_or_zero(F.when(has_both, F.col("power"))).alias("telemetry_kwh"),
            sum_or_zero(F.expr("abs(v - power)")).alias("abs_diff_kwh"),
        )
    )
    has_telemetry = F.expr(
        "sum(n_both + n_telemetry_only) OVER (PARTITION BY id_mp) > 0"
    )
    return (
        daily_totals.withColumn("counts", has_telemetry).where("counts").drop("counts")
    )


def compute_arrival_delays(documents: DataFrame) -> DataFrame:
    """Summarise, per group, the hours from the end of a meter document's day to its last update."""
    delay_hours = (micros_between("ts", "last_m") - DAY) / HOUR
    return (
        filter_point_documents(documents)
        .where(all_not_null("id_fg", "ts"))
        .groupBy("id_fg")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if(F.isnull("last_m")).alias("n_undated"),
            F.count_if(delay_hours > DUE_HOURS).alias("n_late"),
            F.avg(delay_hours).alias("mean_delay_hours"),
            F.max(delay_hours).alias("max_delay_hours"),
        )
    )
