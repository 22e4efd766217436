"""Availability as of each market gate closure.

The point-in-time lookup runs once for all closures at daily grain, using hour bitmasks.
Only the selected announcements are exploded to hours, directly before the group aggregation.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.domain import GATES, GROUP_HOUR, GROUP_POINT_HOUR
from gatecast.functions.instants import HOUR, MILLISECOND, seconds_between
from gatecast.operators.hoursets import assign_hours_by_priority
from gatecast.operators.joins import skew_join
from gatecast.plans.outages import join_covered_hours
from gatecast.plans.spine import (
    SERVED_HOURS,
    GateClosure,
    explode_clock_hours,
    get_closures,
)

_POINT_DAY_KEY = ("id_fg", "id_mp", "origin")
_SCHEDULE_KEY = ("id_mp", "origin", "closings")

# Among events with equal lead time, the smallest struct is selected. The flags sort nulls last.
_TIE_BREAK = """struct(
    start_validity IS NULL, start_validity, end_validity IS NULL, end_validity, pct IS NULL, pct,
    event_id
)"""


def get_latest_announcements(
    days: DataFrame, envelopes: DataFrame, closures: Sequence[GateClosure]
) -> DataFrame:
    """Return the latest events as of each closure per point and day, with their assigned `hours`.

    `closure` is an index into `closures`, and `lead_s` is the whole seconds from filing to closure.
    Documents are deduplicated and superseded events pruned before the join, to avoid a row
    explosion for points with many of both.
    """
    # As offsets from the day's origin, closing times are the same in most rows and compress well.
    closing_offsets = F.array(
        *(seconds_between("origin", closure.instant()) for closure in closures)
    )
    documents = (
        days.withColumn("closings", closing_offsets)
        .groupBy("id_fg", *_SCHEDULE_KEY, "hours", "clock_minutes", "offset_ms")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    candidates = _prune_candidate_events(
        documents.select(*_SCHEDULE_KEY).distinct(), envelopes
    )
    eligible_events = (
        skew_join(
            documents, candidates.withColumnRenamed("hours", "spoken"), _SCHEDULE_KEY
        )
        .withColumn("hours", F.expr("hours & spoken"))
        .repartition(*_POINT_DAY_KEY)
        .selectExpr("*", "posexplode(closings) AS (closure, closes)")
        .selectExpr("*", "closes - filed AS lead_s")
        .where("lead_s >= 0")
    )
    latest_events = assign_hours_by_priority(
        eligible_events, [*_POINT_DAY_KEY, "closure"], ["lead_s", "event", "doc_id"]
    )
    return latest_events.select("*", "event.event_id", "event.pct")


def compute_asof_point_availability(days: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Return one row per point, hour and closure, with the latest event as of that closure."""
    closures = get_closures(*GATES)
    closure_index = F.col("closure")
    return explode_clock_hours(
        get_latest_announcements(days, envelopes, closures)
    ).select(
        *GROUP_POINT_HOUR,
        F.lit([closure.gate.upper() for closure in closures])[closure_index].alias(
            "gate"
        ),
        F.lit([closure.number for closure in closures])[closure_index].alias(
            "closure_no"
        ),
        "event_id",
        "pct",
        "lead_s",
        "clock_hour",
        "offset_ms",
    )


def compute_asof_group_availability(
    days: DataFrame, envelopes: DataFrame, gates: Sequence[str] = GATES
) -> DataFrame:
    """Return one row per group and hour, with the availability as of each gate closure.

    Each closure has two columns: for example, `da_1` is the mean availability of points with an
    event, and `da_1_hour` is their latest local hour. A closure applies only if it `serves` that
    hour. Usually one closure per gate does, but both can when the points' local times differ.
    """
    closures = get_closures(*gates)
    return aggregate_outcomes_by_group(
        compute_point_outcomes(days, envelopes, closures), closures
    )


def compute_point_outcomes(
    days: DataFrame, envelopes: DataFrame, closures: Sequence[GateClosure]
) -> DataFrame:
    """Merge the latest announcements with identical outcomes, adding a `closures` bitmask."""
    return (
        get_latest_announcements(days, envelopes, closures)
        .groupBy(*_POINT_DAY_KEY, "hours", "pct", "clock_minutes", "offset_ms")
        .agg(F.expr("bit_or(shiftleft(1, closure)) AS closures"))
    )


def aggregate_outcomes_by_group(
    outcomes: DataFrame, closures: Sequence[GateClosure]
) -> DataFrame:
    """Explode `compute_point_outcomes` output to hours and aggregate it per group and hour."""
    aggs = (
        _closure_aggregates(closure, index) for index, closure in enumerate(closures)
    )
    return (
        explode_clock_hours(outcomes)
        .groupBy(*GROUP_HOUR)
        .agg(*chain.from_iterable(aggs))
    )


def unpivot_gates(asof_df: DataFrame) -> DataFrame:
    """Unpivot as-of group availability to one row per group, hour, gate and serving closure."""
    stack_rows = [
        f"'{c.gate.upper()}', {c.number}, {c.name}, {c.name}_hour, {serves(c)}"
        for c in get_closures(*GATES)
        if c.name in asof_df.columns
    ]
    columns = "gate, closure_no, availability, local_hour, serves"
    stacked = asof_df.selectExpr(
        *GROUP_HOUR, f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({columns})"
    )
    return stacked.where("serves").drop("serves")


def serves(closure: GateClosure) -> str:
    """Build a SQL predicate matching as-of group availability rows in the closure's market day."""
    first_hour, last_hour = SERVED_HOURS[closure.number]
    return f"({closure.name}_hour BETWEEN {first_hour} AND {last_hour})"


def _prune_candidate_events(schedules: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Keep events that could be the latest for an hour, given each point's daily closing times.

    Events filed between the same two closures are visible to the same closures, so only the latest
    one covering each hour matters. Events covering identical hours, such as versions of a plan,
    are reduced before the shuffle. At most 24 events remain per closure.
    """
    latest_filings = (
        join_covered_hours(schedules, envelopes)
        .withColumn("filed", seconds_between("origin", "modified"))
        .selectExpr("*", f"{_TIE_BREAK} AS event")
        .selectExpr(
            "*", "size(filter(closings, closes -> closes >= filed)) AS known_by"
        )
        .groupBy(*_SCHEDULE_KEY, "known_by", F.col("spoken").alias("hours"))
        .agg(F.expr("min(struct(-filed AS age, event, filed)) AS last"))
    )
    candidates = assign_hours_by_priority(
        latest_filings, [*_SCHEDULE_KEY, "known_by"], ["last"]
    )
    return candidates.select(*_SCHEDULE_KEY, "hours", "last.filed", "last.event")


def _closure_aggregates(closure: GateClosure, index: int) -> tuple[Column, Column]:
    filter_sql = f"FILTER (WHERE closures & {1 << index} != 0)"
    local_hour = f"max(clock_hour) {filter_sql} + max(offset_ms) {filter_sql} / {HOUR // MILLISECOND}"
    return (
        F.expr(f"avg(pct) {filter_sql} AS {closure.name}"),
        F.expr(f"{local_hour} AS {closure.name}_hour"),
    )
