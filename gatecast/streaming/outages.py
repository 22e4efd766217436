"""Streaming job that consumes outage announcements."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import DAY_AHEAD, GROUP_DAY
from gatecast.functions.instants import utc_day
from gatecast.functions.nulls import all_not_null
from gatecast.plans import changes
from gatecast.plans.gates import unpivot_gates, compute_asof_group_availability
from gatecast.plans.outages import point_events, with_plan_span
from gatecast.plans.spine import REPORTED_DAYS_SCHEMA, build_reported_days
from gatecast.sources.keyed import AccumulatingTable, KeyedTable, among
from gatecast.sources.tables import Tables
from gatecast.sources.versioned import DailyTable, bucket_by_id
from gatecast.sources.workspace import materialize
from gatecast.streaming.job import StreamJob

_EVENTS_SCHEMA = """
    event_id bigint, id_series bigint, id_mp bigint, pct double, modified timestamp,
    start_validity timestamp, end_validity timestamp,
    start_reference timestamp, end_reference timestamp
"""
_AVAILABILITY_SCHEMA = """
    id_fg bigint, ts_h timestamp, closure_no int, availability double, local_hour double,
    utc_day date
"""


class DayAheadAvailability(StreamJob):
    """Maintain availability as of day-ahead gate closure, based on filing time, not arrival time.

    A new event can extend its plan's span and so change the period that the plan's other events
    apply to. Every group and day affected by a changed plan is therefore recomputed, which also
    deletes rows no longer backed by any event. Other day partitions are pruned. Events are hashed
    into `num_buckets` buckets by meter point and read only for the affected points.
    """

    def __init__(self, tables: Tables, path: str, num_buckets: int = 16) -> None:
        super().__init__(tables, path)
        spark = self.spark
        by_point = bucket_by_id("id_mp", num_buckets)
        self._days = DailyTable(spark, f"{path}/days", REPORTED_DAYS_SCHEMA, "origin")
        self._events = AccumulatingTable(
            spark, f"{path}/events", _EVENTS_SCHEMA, by_point
        )
        self._known = KeyedTable(
            spark, f"{path}/known", _AVAILABILITY_SCHEMA, F.col("utc_day"), GROUP_DAY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.fill_once(lambda: build_reported_days(self.tables.planned_series))
        incoming_df = point_events(batch_df, self.tables.series_definitions).where(
            all_not_null("id_mp")
        )
        self._events.add(incoming_df, batch_id)

        event_log = self._events.log
        spans_df = changes.changed_spans(
            event_log.read(event_log.last_written()), event_log.last_rows()
        )
        spans_df = materialize(spans_df, "spans")
        candidate_days_df = self._days.read(self._dates_in(spans_df))
        group_days_df = changes.group_days_in(
            among(candidate_days_df, spans_df.select("id_mp")), spans_df
        )
        group_days_df = materialize(group_days_df, "changes")
        days_df = materialize(
            changes.on_group_days(candidate_days_df, group_days_df, "origin"), "days"
        )
        self._known.put(self._known_on(days_df), batch_id, keys=group_days_df)

    def refresh(self, since: date | None = None) -> None:
        if self._days.version():
            period = changes.days_from(since)
            reported_days_df = build_reported_days(
                changes.inputs_in(self.tables, period).planned_series
            )
            self._days.replace_range(
                period, reported_days_df.where(period.contains("origin"))
            )
            availability_df = self._known_on(self._days.read_range(period))
            self._known.replace_partitions(
                period.days_among(self._known.log.partitions()), availability_df
            )

    def result(self) -> DataFrame:
        return self._known.read().drop("utc_day")

    def _known_on(self, days_df: DataFrame) -> DataFrame:
        events_df = self._events.read(
            self._events.log.partitions_of(days_df), days_df.select("id_mp")
        )
        availability_df = unpivot_gates(
            compute_asof_group_availability(
                days_df, with_plan_span(events_df), [DAY_AHEAD]
            )
        )
        return availability_df.withColumn("utc_day", utc_day("ts_h"))

    def _dates_in(self, spans_df: DataFrame) -> list[str]:
        stored_dates = F.lit(self._days.partitions()).cast("array<date>")
        affected_dates = F.filter(
            stored_dates, lambda day: day.between(utc_day("first"), utc_day("last"))
        )
        return self._known.log.partitions_of(
            spans_df.select(F.explode(affected_dates).alias("utc_day"))
        )
