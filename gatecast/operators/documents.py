"""Unnest time-series documents, whose `vals` hold an array of hours, each with an array of slots.

Indexes are zero-based and include null entries. A null or empty array produces no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.functions.instants import HOUR, shift
from gatecast.functions.ranges import TimeRange


def filter_point_documents(
    documents: DataFrame, meter_type: int | None = None
) -> DataFrame:
    """Keep meter point documents, optionally of one meter type, excluding group-level series."""
    point_docs = documents.where(F.col("id_mp") >= 0)
    return (
        point_docs
        if meter_type is None
        else point_docs.where(F.col("id_mt") == meter_type)
    )


def last_possible_hour() -> Column:
    """Return an upper bound on a document's last hour, assuming slots are one hour apart."""
    max_slots_sql = "array_max(transform(vals.v, hour -> greatest(size(hour.v), 1)))"
    return shift("ts", F.expr(f"greatest(size(vals.v) + {max_slots_sql} - 2, 0)"), HOUR)


def may_overlap(period: TimeRange) -> Column:
    """Check whether a document could have a value in `period`, for arrays of any length."""
    return (F.col("ts") <= period.end) & (last_possible_hour() >= period.start)


def unnest_hours(documents: DataFrame) -> DataFrame:
    """Explode to one row per hour entry, with `hour_index`, `slots` and start time `ts_h`."""
    hours = documents.select("*", F.posexplode("vals.v.v").alias("hour_index", "slots"))
    return hours.drop("vals").withColumn("ts_h", shift("ts", F.col("hour_index"), HOUR))


def unnest_slots(documents: DataFrame) -> DataFrame:
    """Explode to one row per slot, with its fields, both indexes, `ts_h` and `n_slots`."""
    hours = unnest_hours(documents).withColumn("n_slots", F.size("slots"))
    slots = hours.select("*", F.posexplode("slots").alias("slot_index", "slot"))
    return slots.select("*", "slot.*").drop("slots", "slot")


def unnest_readings(documents: DataFrame, hours_per_slot: int = 1) -> DataFrame:
    """Explode metered documents to one row per non-null value `v`.

    Consecutive slots are timestamped `hours_per_slot` apart: with 1 the second slot falls in the
    next hour, with 0 it stays in the same hour.
    """
    reading_cols = {
        "v": F.col("v.v"),
        "ts_h": shift(
            "ts", F.col("hour_index") + F.col("slot_index") * hours_per_slot, HOUR
        ),
    }
    return (
        unnest_slots(documents).withColumns(reading_cols).where(F.col("v").isNotNull())
    )


def all_slots() -> Column:
    """Flatten a document's slots into one array, for checks that do not need to explode it."""
    return F.flatten(F.array_compact("vals.v.v"))


def with_reading_totals(documents: DataFrame) -> DataFrame:
    """Add the count `n_values` and sum `total_kwh` of a metered document's non-null values."""
    values = F.coalesce(F.array_compact(all_slots()["v"]["v"]), F.array())
    return documents.withColumns(
        {
            "n_values": F.size(values).cast("long"),
            "total_kwh": F.aggregate(
                values, F.lit(0.0), lambda total, value: total + value
            ),
        }
    )
