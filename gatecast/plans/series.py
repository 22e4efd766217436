"""Timestamped values and hourly aggregates from raw and planned time-series documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.domain import AVAILABILITY, GRID_LIMIT, GROUP_HOUR, POINT_HOUR
from gatecast.functions.instants import HOUR, MILLISECOND, MINUTE, shift
from gatecast.functions.nulls import all_not_null
from gatecast.operators.documents import filter_point_documents, unnest_slots
from gatecast.operators.hoursets import hourly_sums
from gatecast.operators.sizing import repartition_by_key

SLOT_KEY = ("doc_id", "hour_index", "slot_index")


def explode_raw_slots(raw: DataFrame) -> DataFrame:
    """Explode meter point documents into slots spaced `gr` minutes apart, dropping null values."""
    slots = unnest_slots(
        filter_point_documents(raw).where(all_not_null("ts", "gr"))
    ).where(all_not_null("v"))
    ts_slot = shift("ts_h", F.col("slot_index").cast("long") * F.col("gr"), MINUTE)
    return slots.select(
        *SLOT_KEY, "id_fg", "id_mp", "id_mt", "ts_h", ts_slot.alias("ts_slot"), "v"
    )


def explode_grid_limit_slots(stamped_planned: DataFrame) -> DataFrame:
    """Explode all grid-limit slots, spaced evenly within each hour to the nearest millisecond."""
    slots = unnest_slots(
        filter_point_documents(stamped_planned, GRID_LIMIT).where(all_not_null("ts"))
    )
    slot_offset_ms = (
        F.col("slot_index").cast("long") * (HOUR // MILLISECOND) / F.col("n_slots")
    )
    return slots.select(
        *SLOT_KEY,
        "id_fg",
        "id_mp",
        "n_slots",
        shift("ts_h", F.floor(slot_offset_ms + 0.5), MILLISECOND).alias("ts_slot"),
        "v",
        F.col("m").alias("modified"),
    )


def compute_group_grid_limit(
    planned: DataFrame, *extra_aggs: Column, by_day: bool = False
) -> DataFrame:
    """Compute each group's hourly feed-in limit, plus any `extra_aggs` over its slots.

    Slot values are energy amounts, so they are summed. An hour with only null slots has limit 0.
    """
    slots = unnest_slots(
        filter_point_documents(planned, GRID_LIMIT).where(all_not_null("id_fg", "ts"))
    )
    return hourly_sums(
        slots, ["id_fg"], "coalesce(v, 0)", "grid_limit", *extra_aggs, by_day=by_day
    )


def compute_point_grid_limit(planned: DataFrame) -> DataFrame:
    """Compute each point's maximum hourly limit over documents with no null slots in that hour."""
    return (
        unnest_slots(
            filter_point_documents(planned, GRID_LIMIT).where(all_not_null("ts"))
        )
        .groupBy(*POINT_HOUR, "doc_id")
        .agg(
            F.sum("v").alias("grid_limit"),
            F.every(all_not_null("v")).alias("is_complete"),
        )
        .where("is_complete")
        .groupBy(*POINT_HOUR)
        .agg(F.max("grid_limit").alias("grid_limit"))
    )


def compute_actual_availability(planned: DataFrame) -> DataFrame:
    """Compute the actual availability `v_av` as the mean slot value per group and hour."""
    documents = planned.where(F.col("id_mt") == AVAILABILITY)
    return compute_hourly_mean(documents, GROUP_HOUR, "v_av")


def compute_hourly_mean(
    documents: DataFrame,
    key_cols: Sequence[str],
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Average the non-null slot values by `key_cols`, which consist of ID columns and `ts_h`.

    Point-level data is repartitioned by key first, because one input file contains too many
    point-hours for a single task to aggregate.
    """
    slots = unnest_slots(documents).where(all_not_null(*key_cols, "v"))
    if "id_mp" in key_cols:
        slots = repartition_by_key(
            slots.select(*key_cols, "v"), key_cols, num_partitions
        )
    return slots.groupBy(*key_cols).agg(F.avg("v").alias(output_col))
