"""Check forecast deliveries for scoring coverage, duplicates and gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import (
    FEED_KEY,
    FORECAST_KEY,
    FORECAST_VALUES,
    GROUP_HOUR,
    MEDIAN_TYPES,
)
from gatecast.functions.instants import is_whole_hour
from gatecast.functions.nulls import all_not_null
from gatecast.operators.joins import skew_join, join_copartitioned
from gatecast.operators.runs import find_hourly_gaps
from gatecast.plans.forecasts import get_day_ahead_forecasts


def compute_scoring_coverage(
    forecasts: DataFrame, production: DataFrame, capacity: DataFrame
) -> DataFrame:
    """Count forecast rows by provider and outcome: `scored` or the first exclusion reason.

    Rows that can be excluded without a lookup bypass the join, which keeps null keys out of it.
    """
    has_key = all_not_null("id_fg", "ts_h", "id_ft")
    is_median = F.col("id_ft").isin(*MEDIAN_TYPES)
    excluded = forecasts.where(~(has_key & is_median)).select(
        "id_pr",
        "id_fg",
        F.when(has_key, "other_type").otherwise("null_key").alias("outcome"),
        F.lit(1).alias("count"),
    )

    delivery_counts = (
        forecasts.where(has_key & is_median)
        .groupBy(*GROUP_HOUR, "id_pr", F.isnull("v_at").alias("is_blank"))
        .count()
    )
    hourly_actuals = join_copartitioned([production, capacity], GROUP_HOUR, "left")
    outcome = """CASE
        WHEN v_metered IS NULL THEN 'no_metered'
        WHEN is_blank THEN 'null_forecast'
        WHEN coalesce(capacity, 0) = 0 THEN 'no_capacity'
        ELSE 'scored'
    END AS outcome"""
    joined = skew_join(delivery_counts, hourly_actuals, GROUP_HOUR, "left")
    return (
        joined.selectExpr("id_pr", "id_fg", outcome, "count")
        .unionByName(excluded)
        .groupBy("id_pr", "outcome")
        .agg(
            F.sum("count").alias("n_rows"), F.count_distinct("id_fg").alias("n_groups")
        )
    )


def find_duplicate_deliveries(forecasts: DataFrame) -> DataFrame:
    """Find duplicate forecast keys and flag those with conflicting values."""
    keyed_forecasts = forecasts.where(all_not_null(*FORECAST_KEY))
    versions = keyed_forecasts.groupBy(*FORECAST_KEY, *FORECAST_VALUES).count()
    return (
        versions.groupBy(*FORECAST_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
            (F.count("*") > 1).alias("is_conflict"),
            F.min("v_at").alias("min_v_at"),
            F.max("v_at").alias("max_v_at"),
        )
        .where("n_rows > 1")
    )


def find_missing_hours(forecasts: DataFrame) -> DataFrame:
    """Find gaps in each feed's hourly day-ahead series, between its first and last value."""
    hourly_forecasts = get_day_ahead_forecasts(forecasts.where(is_whole_hour("ts_h")))
    return find_hourly_gaps(hourly_forecasts, FEED_KEY)
