"""Installed capacity per meter point and per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import GROUP_POINT_HOUR, INSTALLED_CAPACITY
from gatecast.functions.nulls import all_not_null
from gatecast.operators.documents import filter_point_documents, unnest_hours
from gatecast.operators.hoursets import (
    aggregate_by_day,
    explode_hours,
    hourly_list,
    hourly_sums,
    hours_between,
)
from gatecast.operators.joins import join_intervals_by_day
from gatecast.operators.sizing import repartition_by_key
from gatecast.plans.points import compute_validity_steps
from gatecast.sources.tables import Tables


def compute_point_capacity(
    raw_series: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the maximum capacity per point and hour with slots, or null if all slots are null."""
    peaks = repartition_by_key(
        _compute_hourly_peaks(raw_series).select(*GROUP_POINT_HOUR, "peak"),
        GROUP_POINT_HOUR,
        num_partitions,
    )
    return peaks.groupBy(*GROUP_POINT_HOUR).agg(F.max("peak").alias("capacity"))


def compute_group_capacity(
    raw_series: DataFrame, details: DataFrame, by_day: bool = False
) -> DataFrame:
    """Sum capacity per group and hour, counting each point once per active validity period.

    Periods are first reduced to disjoint intervals with an overlap count, so each hour joins to one
    interval. Points are shuffled at daily grain and exploded to hours only for the final sum.
    """
    peaks = hourly_list(F.max, "peak").alias("peaks")
    days = aggregate_by_day(
        _compute_hourly_peaks(raw_series), ["id_fg", "id_mp"], peaks
    )
    intervals = compute_validity_steps(details).where("cover > 0")
    valid_days = join_intervals_by_day(
        days, intervals, ["id_mp"], "origin", "at", "until"
    ).withColumn("hours", F.col("hours").bitwiseAND(hours_between("at", "until", "[)")))
    weighted_peak = "peaks[hour_of_day] * cover"
    return hourly_sums(
        explode_hours(valid_days), ["id_fg"], weighted_peak, "capacity", by_day=by_day
    )


def load_group_capacity(tables: Tables, by_day: bool = False) -> DataFrame:
    """Run `compute_group_capacity` on the stored documents and validity periods."""
    return compute_group_capacity(tables.raw_series, tables.meter_point_details, by_day)


def _compute_hourly_peaks(raw_series: DataFrame) -> DataFrame:
    documents = filter_point_documents(raw_series, INSTALLED_CAPACITY).where(
        all_not_null("id_fg", "ts", "gr")
    )
    hourly_df = unnest_hours(documents).where("size(slots) > 0")
    return hourly_df.withColumn("peak", F.array_max("slots.v"))
