"""Metered production per slot, meter point and group."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.domain import POINT_HOUR, TimingQuirks
from gatecast.functions.nulls import all_not_null
from gatecast.operators.documents import filter_point_documents, unnest_readings
from gatecast.operators.hoursets import hourly_sums
from gatecast.plans.points import filter_active_points
from gatecast.plans.series import SLOT_KEY
from gatecast.sources.tables import Tables


def get_changed_slots(documents: DataFrame, since: datetime) -> DataFrame:
    """Return the readings from meter point documents modified at or after `since`."""
    changed_docs = filter_point_documents(documents).where(F.col("last_m") >= since)
    return unnest_readings(changed_docs).select(
        *SLOT_KEY, "id_fg", "id_mp", "ts_h", "v"
    )


def get_latest_readings(timestamped_docs: DataFrame) -> DataFrame:
    """Return the most recently modified reading per point and hour.

    Ties are broken by highest `doc_id`, then lowest `slot_index`.
    """
    precedence = F.struct("m", "doc_id", (-F.col("slot_index")).alias("earliness"), "v")
    return (
        unnest_readings(
            filter_point_documents(timestamped_docs).where(all_not_null("ts"))
        )
        .groupBy(*POINT_HOUR)
        .agg(F.max(precedence).alias("winner"), F.count("*").alias("n_readings"))
        .select(*POINT_HOUR, "winner.v", "winner.doc_id", "n_readings")
    )


def get_active_readings(
    documents: DataFrame, points: DataFrame, clocks: TimingQuirks = TimingQuirks()
) -> DataFrame:
    """Return the readings of active points, each attributed to its document's group."""
    valid_docs = filter_point_documents(documents).where(all_not_null("id_fg", "ts"))
    active_docs = valid_docs.join(
        filter_active_points(points).select("id_mp"), "id_mp", "semi"
    )
    return unnest_readings(active_docs, hours_per_slot=1 if clocks.slot_per_hour else 0)


def sum_production_by_group(
    documents: DataFrame,
    points: DataFrame,
    *aggs: Column,
    clocks: TimingQuirks = TimingQuirks(),
    by_day: bool = False,
) -> DataFrame:
    """Sum active readings into `v_metered` per group and hour, with any additional aggregates."""
    readings = get_active_readings(documents, points, clocks)
    return hourly_sums(readings, ["id_fg"], "v", "v_metered", *aggs, by_day=by_day)


def production_as_of(cutoff: datetime) -> Column:
    """Build a `sum_production_by_group` aggregate over documents last modified before `cutoff`."""
    return F.sum(F.when(F.col("last_m") < cutoff, F.col("v")))


def load_group_production(
    tables: Tables,
    *aggs: Column,
    clocks: TimingQuirks = TimingQuirks(),
    by_day: bool = False,
) -> DataFrame:
    """Run `sum_production_by_group` on all stored meter documents."""
    documents = tables.metered_series
    points = tables.meter_points
    return sum_production_by_group(
        documents, points, *aggs, clocks=clocks, by_day=by_day
    )
