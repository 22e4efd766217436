"""Reports on the version history and combined impact of outage announcements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import FULLY_AVAILABLE
from gatecast.functions.instants import (
    HOUR,
    hour_number,
    micros_between,
    seconds_between,
    utc_day,
)
from gatecast.functions.nulls import all_not_null
from gatecast.operators.intervals import (
    flatten_by_priority,
    sweep_line,
    with_segment_start,
)
from gatecast.operators.joins import join_copartitioned
from gatecast.operators.ordered import apply_blocked_window, lead, lag, rank
from gatecast.plans.outages import PLAN_KEY
from gatecast.sources.workspace import materialize

# Log2 of the HyperLogLog register count for distinct points; the standard error is below 1%.
SKETCH_PRECISION = 14


def merge_outage_periods(point_events: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals across all outages ever announced for each point."""
    outages = point_events.where(
        f"id_mp IS NOT NULL AND pct < {FULLY_AVAILABLE} AND start_validity <= end_validity"
    )
    steps = sweep_line(
        outages, ["id_mp"], "start_validity", "end_validity", F.min("pct").alias("pct")
    )
    return (
        with_segment_start(steps, ["id_mp"], F.col("cover_before") == 0)
        .groupBy("id_mp", F.col("stretch_start").alias("period_start"))
        .agg(
            F.max("at").alias("period_end"),
            F.sum("n_starts").alias("n_events"),
            F.min("pct").alias("min_pct"),
        )
    )


def build_version_history(events: DataFrame) -> DataFrame:
    """Build one row per plan version with its effective period, lead time and start time shift."""
    versions = (
        events.where(all_not_null(*PLAN_KEY, "modified"))
        .groupBy(*PLAN_KEY, F.col("modified").alias("known_from"))
        .agg(
            F.count("*").alias("n_events"),
            F.min("start_validity").alias("first_start"),
            F.max("end_validity").alias("last_end"),
            F.min("pct").alias("min_pct"),
        )
    )
    history = apply_blocked_window(
        versions,
        PLAN_KEY,
        "known_from",
        hour_number("known_from"),
        version_no=rank(),
        known_to=lead("known_from"),
        previous_start=lag("first_start"),
    )
    return history.select(
        *PLAN_KEY,
        F.col("version_no").cast("int"),
        "known_from",
        "known_to",
        "n_events",
        "first_start",
        "last_end",
        "min_pct",
        seconds_between("known_from", "first_start").alias("notice_s"),
        seconds_between("previous_start", "first_start").alias("shift_s"),
    )


def build_effective_timeline(point_events: DataFrame) -> DataFrame:
    """Build each point's availability timeline, resolving overlaps by the latest announcement."""
    valid_events = point_events.where(all_not_null("id_mp", "pct", "modified"))
    return flatten_by_priority(
        valid_events.where("start_validity < end_validity"),
        key=["id_mp"],
        start="start_validity",
        end="end_validity",
        priority=["modified", "event_id"],
        value="pct",
    )


def compute_peak_concurrency(timeline: DataFrame, points: DataFrame) -> DataFrame:
    """Compute each group's peak concurrent point outages and total hours with any outage."""
    point_groups = points.where(all_not_null("id_fg")).select("id_mp", "id_fg")
    outages = timeline.where(F.col("pct") < FULLY_AVAILABLE).join(point_groups, "id_mp")
    outages = materialize(outages.drop("pct"), "outages")

    affected_counts = outages.groupBy("id_fg").agg(
        F.count_distinct("id_mp").alias("n_points")
    )
    peaks = (
        sweep_line(outages, ["id_fg"], "valid_from", "valid_to")
        .where("cover > 0")
        .groupBy("id_fg")
        .agg(
            F.max("cover").alias("peak_points"),
            F.expr("min_by(at, struct(-cover, at)) AS peak_at"),
            (F.sum(micros_between("at", "until")) / HOUR).alias("outage_hours"),
        )
    )
    return join_copartitioned([affected_counts, peaks], ["id_fg"], "inner")


def build_daily_revision_sketches(point_events: DataFrame) -> DataFrame:
    """Build an event count and a mergeable HyperLogLog sketch of points per modification day."""
    return (
        point_events.where(all_not_null("id_mp", "modified"))
        .groupBy(utc_day("modified").alias("utc_day"))
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_agg("id_mp", SKETCH_PRECISION).alias("points"),
        )
    )


def estimate_revised_points(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct revised points per day and trailing seven-day window."""
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(F.date_add("utc_day", "age").alias("utc_day"))
        .agg(
            F.expr("max(n_events) FILTER (WHERE age = 0) AS n_events"),
            F.expr(
                "max(hll_sketch_estimate(points)) FILTER (WHERE age = 0) AS points_day"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(points)) AS points_week"),
        )
        .where(all_not_null("n_events"))
    )
