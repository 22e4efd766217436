"""Reports on plant availability, capacity, curtailment and production."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatecast.domain import (
    AVAILABILITY,
    FULLY_AVAILABLE,
    GROUP_HOUR,
    GROUP_POINT_HOUR,
    GROUP_PROVIDER,
    TELEMETRY_POWER,
)
from gatecast.functions.instants import MILLISECOND, shift, utc_day
from gatecast.functions.measures import sum_or_zero
from gatecast.functions.nulls import all_not_null
from gatecast.operators.documents import filter_point_documents, unnest_slots
from gatecast.operators.joins import skew_join, join_copartitioned
from gatecast.operators.runs import aggregate_consecutive_hours
from gatecast.plans.availability import load_day_ahead_availability
from gatecast.operators.sizing import estimate_task_count
from gatecast.plans.capacity import load_group_capacity, compute_point_capacity
from gatecast.plans.metered import load_group_production
from gatecast.plans.series import compute_actual_availability, compute_hourly_mean
from gatecast.sources.tables import Tables

# Availability shortfalls up to this many percentage points are treated as rounding noise.
SHORTFALL_TOLERANCE = 0.000001

# Percentile levels of the duration curve. The relative rank error is at most 1 / accuracy.
DURATION_LEVELS = range(5, 100, 5)
DURATION_ACCURACY = 1000


def compute_unannounced_shortfall(tables: Tables) -> DataFrame:
    """Compute the shortfall of actual versus day-ahead availability per group and day."""
    hourly_dfs = [
        compute_actual_availability(tables.planned_series),
        load_day_ahead_availability(tables),
        load_group_capacity(tables),
    ]
    shortfall = F.expr(f"if(av_da - v_av > {SHORTFALL_TOLERANCE}, av_da - v_av, 0)")
    return (
        join_copartitioned(hourly_dfs, GROUP_HOUR, "left")
        .fillna(FULLY_AVAILABLE, "av_da")
        .groupBy("id_fg", utc_day("ts_h").alias("utc_day"))
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("av_da").alias("mean_expected"),
            F.avg("v_av").alias("mean_actual"),
            F.count_if(shortfall > 0).alias("short_hours"),
            sum_or_zero(shortfall * F.col("capacity") / 100).alias("short_kwh"),
        )
    )


def compute_weighted_availability(
    planned_series: DataFrame, raw_series: DataFrame
) -> DataFrame:
    """Compute actual availability per group and hour, weighted by meter point capacity."""
    num_tasks = estimate_task_count(planned_series, raw_series)
    hourly_dfs = [
        compute_hourly_mean(
            filter_point_documents(planned_series, AVAILABILITY),
            GROUP_POINT_HOUR,
            "availability",
            num_tasks,
        ),
        compute_point_capacity(raw_series, num_tasks).where("capacity > 0"),
    ]
    return (
        join_copartitioned(hourly_dfs, GROUP_POINT_HOUR, "inner")
        .groupBy(*GROUP_HOUR)
        .agg(
            F.count("*").alias("n_points"),
            F.sum("capacity").alias("capacity"),
            F.expr("sum(capacity * availability / 100) AS available_kw"),
        )
        .selectExpr("*", "100 * available_kw / capacity AS weighted_pct")
    )


def find_curtailment_periods(forecasts: DataFrame, grid_limits: DataFrame) -> DataFrame:
    """Find periods of consecutive hours in which a provider's forecast exceeds the grid limit."""
    excess = F.expr("v_at - grid_limit")
    return aggregate_consecutive_hours(
        skew_join(forecasts, grid_limits, GROUP_HOUR).where("v_at > grid_limit"),
        GROUP_PROVIDER,
        F.sum(excess).alias("excess_kwh"),
        F.max(excess).alias("peak_kwh"),
    )


def build_capacity_history(hourly_capacity: DataFrame) -> DataFrame:
    """Build an SCD Type 2 capacity history per meter point. Missing hours do not end a period."""
    point_window = Window.partitionBy("id_fg", "id_mp")
    ordered_window = point_window.orderBy("ts_h")
    hours = hourly_capacity.where(all_not_null("capacity")).withColumns(
        {
            "previous_capacity": F.lag("capacity").over(ordered_window),
            "hours_left": F.count("*").over(point_window)
            - F.row_number().over(ordered_window)
            + 1,
        }
    )
    return hours.where("capacity IS DISTINCT FROM previous_capacity").select(
        "id_fg",
        "id_mp",
        F.col("ts_h").alias("valid_from"),
        F.lead("ts_h").over(ordered_window).alias("valid_to"),
        "capacity",
        "previous_capacity",
        (F.col("hours_left") - F.lead("hours_left", 1, 0).over(ordered_window)).alias(
            "n_hours"
        ),
    )


def aggregate_production_by_local_day(tables: Tables) -> DataFrame:
    """Compute energy, peak and capacity factor per group and local market day (23 to 25 hours)."""
    production = load_group_production(
        tables, F.expr("coalesce(max(offset_ms), 0) AS offset_ms")
    )
    local_day = utc_day(shift("ts_h", F.col("offset_ms"), MILLISECOND))
    capacity_filter = "FILTER (WHERE capacity > 0)"
    return (
        join_copartitioned(
            [production, load_group_capacity(tables)], GROUP_HOUR, "left"
        )
        .groupBy("id_fg", local_day.alias("local_day"))
        .agg(
            F.count("*").alias("n_hours"),
            F.sum("v_metered").alias("energy_kwh"),
            F.max("v_metered").alias("peak_kwh"),
            F.expr("min_by(ts_h, struct(-v_metered, ts_h)) AS peak_at"),
            F.expr(
                f"sum(v_metered) {capacity_filter} / sum(capacity) {capacity_filter} AS capacity_factor"
            ),
        )
    )


def compute_duration_curves(raw_series: DataFrame) -> DataFrame:
    """Compute each group's duration curve as approximate percentiles of its plants' power."""
    slots = unnest_slots(
        filter_point_documents(raw_series, TELEMETRY_POWER).where(all_not_null("id_fg"))
    )
    quantile_levels = [level / 100 for level in DURATION_LEVELS]
    return (
        slots.where(all_not_null("v"))
        .groupBy("id_fg")
        .agg(
            F.count("*").alias("n_values"),
            F.lit(list(DURATION_LEVELS)).alias("pct_level"),
            F.percentile_approx("v", quantile_levels, DURATION_ACCURACY).alias(
                "power_kw"
            ),
        )
        .select("id_fg", "n_values", F.inline(F.arrays_zip("pct_level", "power_kw")))
        .select("id_fg", "pct_level", "n_values", "power_kw")
    )
