"""Time spine of the hours for which meter points report availability, with gate closure times.

Documents cover UTC days but markets trade local days, so the last hours of a document may belong
to the next market day. Each gate therefore has two closures per document: number 1 for the
market day of the same date and number 2 for the following day.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.domain import (
    AVAILABILITY,
    DAY_AHEAD,
    GATES,
    INTRADAY_GATE_HOURS,
    TimingQuirks,
)
from gatecast.functions.instants import DAY, HOUR, MILLISECOND, MINUTE, shift, utc_hour
from gatecast.functions.nulls import all_not_null
from gatecast.operators.documents import filter_point_documents
from gatecast.operators.hoursets import day_origin, explode_hours, hours_between

# Local hour range covered by each closure number (inclusive, not wrapped at 24).
SERVED_HOURS = {1: (0, 23), 2: (24, 48)}

REPORTED_DAYS_SCHEMA = """
    doc_id bigint, id_fg bigint, id_mp bigint, origin timestamp, hours int,
    day_start timestamp, clock_minutes int, offset_ms bigint, lat_fg bigint
"""


@dataclass(frozen=True)
class GateClosure:
    """One of the two closures of a gate."""

    gate: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.gate}_{self.number}"

    def instant(self) -> Column:
        """Return the closure timestamp for a row produced by `build_reported_days`."""
        if self.gate == DAY_AHEAD:
            local_time = f"lat_fg * {MILLISECOND} - {DAY}"
        else:
            local_time = INTRADAY_GATE_HOURS[self.gate] * HOUR
        local_midnight = f"unix_micros(day_start) - offset_ms * {MILLISECOND}"
        return F.expr(
            f"timestamp_micros({local_midnight} + {(self.number - 1) * DAY} + {local_time})"
        )


def get_closures(*gates: str) -> tuple[GateClosure, ...]:
    """Return both closures for each of the given gates."""
    return tuple(GateClosure(gate, number) for gate in gates for number in SERVED_HOURS)


def build_reported_days(
    planned: DataFrame, quirks: TimingQuirks = TimingQuirks()
) -> DataFrame:
    """Build one row per availability document and UTC day it covers, with its set of `hours`.

    Each row includes all columns needed to derive the gate closures. An hour's clock time is
    its start plus `clock_minutes`.
    """
    documents = filter_point_documents(planned, AVAILABILITY).where(
        all_not_null("id_fg", "ts")
    )
    day_origins = F.sequence(
        F.unix_micros(day_origin("ts")),
        F.unix_micros(day_origin("last_hour")),
        F.lit(DAY),
    )
    return (
        documents.where("size(vals.v) > 0")
        .withColumn("last_hour", shift("ts", F.expr("size(vals.v) - 1"), HOUR))
        .withColumn("origin", F.explode(day_origins))
        .withColumn("origin", F.timestamp_micros("origin"))
        .select(
            "doc_id",
            "id_fg",
            "id_mp",
            "origin",
            hours_between("ts", "last_hour").alias("hours"),
            F.col("ts").alias("day_start"),
            (F.col("gr") if quirks.hour_at_slot_end else F.lit(0)).alias(
                "clock_minutes"
            ),
            "offset_ms",
            "lat_fg",
        )
    )


def explode_clock_hours(reported_days: DataFrame) -> DataFrame:
    """Explode each hour set into one row per hour, adding `ts_h` and `clock_hour`."""
    clock_time = shift("ts_h", F.col("clock_minutes"), MINUTE)
    return explode_hours(reported_days).withColumn("clock_hour", utc_hour(clock_time))


def build_hourly_closures(planned: DataFrame) -> DataFrame:
    """Build one row per availability document and hour, with all twelve gate closure times."""
    closure_times = {
        closure.name: closure.instant() for closure in get_closures(*GATES)
    }
    hours = explode_clock_hours(build_reported_days(planned).withColumns(closure_times))
    timing_cols = ("clock_hour", "day_start", "offset_ms", "lat_fg")
    return hours.select(
        "doc_id", "ts_h", "id_fg", "id_mp", *timing_cols, *closure_times
    )
