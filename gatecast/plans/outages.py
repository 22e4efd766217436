"""Outage announcements and the meter point hours they cover.

Events in a series that share a reference window form a plan. An event covers the hours of its own
outage, plus the hours of the window before the plan's first outage and after its last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import OUTAGE_EVENTS
from gatecast.operators.hoursets import explode_hours, has_hour, hours_between
from gatecast.operators.joins import join_intervals_by_day, skew_join

PLAN_KEY = ("id_series", "start_reference", "end_reference")


def point_events(events: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return events from outage series, joined with the series' nullable `id_mp`."""
    series = definitions.where(F.col("id_mt") == OUTAGE_EVENTS).select(
        "id_series", "id_mp"
    )
    return events.join(series, "id_series")


def with_plan_span(events: DataFrame) -> DataFrame:
    """Add the plan's `min_start` and `max_end`, or nulls if the reference window is incomplete."""
    spans = events.groupBy(*PLAN_KEY).agg(
        F.min("start_validity").alias("min_start"),
        F.max("end_validity").alias("max_end"),
    )
    return skew_join(events, spans, PLAN_KEY, "left")


def build_outage_envelopes(events: DataFrame, definitions: DataFrame) -> DataFrame:
    """Enrich each outage event with its meter point and the time span of its plan."""
    return point_events(with_plan_span(events), definitions).select(
        "event_id",
        "id_mp",
        "start_validity",
        "end_validity",
        "pct",
        "start_reference",
        "end_reference",
        "min_start",
        "max_end",
        "modified",
    )


def join_covered_hours(days: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Join point-day rows with their events and add `spoken`, a bitmask of the covered hours.

    The mask is the union of the `before`, `inside` and `after` masks, and may be empty.
    """
    intervals = envelopes.selectExpr(
        "*",
        "least(start_reference, start_validity, max_end) AS reach_start",
        "greatest(min_start, end_validity, end_reference) AS reach_end",
    )
    hour_masks = {
        "before": hours_between("start_reference", "min_start", "[)"),
        "inside": hours_between("start_validity", "end_validity", "[]"),
        "after": hours_between("max_end", "end_reference", "(]"),
    }
    return (
        join_intervals_by_day(
            days, intervals, ["id_mp"], "origin", "reach_start", "reach_end"
        )
        .withColumns(hour_masks)
        .withColumn("spoken", F.expr("before | inside | after"))
    )


def find_candidate_events(days: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Return one row per document hour and event covering that hour."""
    coverage_flags = (
        has_hour(mask).alias(f"is_{mask}") for mask in ("before", "inside", "after")
    )
    return explode_hours(join_covered_hours(days, envelopes), "hours & spoken").select(
        "doc_id",
        "ts_h",
        "event_id",
        "id_fg",
        "id_mp",
        *coverage_flags,
        "pct",
        "modified",
    )
