"""Convert provider forecasts to tradable volumes and join them with metered production."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import (
    FEED_KEY,
    FORECAST_KEY,
    FORECAST_VALUES,
    FULLY_AVAILABLE,
    GROUP_HOUR,
    MARKET_FORECASTS,
    MEDIAN,
    MEDIAN_TYPES,
)
from gatecast.functions.instants import HOUR, shift, utc_hour
from gatecast.functions.measures import clip_upper
from gatecast.functions.nulls import all_not_null
from gatecast.operators.hoursets import day_origin, with_origin
from gatecast.operators.joins import skew_join, salted_join
from gatecast.operators.ranking import summarize_with_median
from gatecast.operators.sizing import repartition_by_key
from gatecast.plans.metered import load_group_production
from gatecast.sources.schemas import forecast_metrics_schema
from gatecast.sources.tables import Tables

AVAILABILITY_COLUMNS = (
    "v_av",
    *(f"availability_{market}" for market in MARKET_FORECASTS),
)

_VOLUME_COLUMNS = tuple(f"forecast_{market}" for market in MARKET_FORECASTS)
_TRADABLE_METRICS = (
    "v_baf",
    *AVAILABILITY_COLUMNS,
    "capacity",
    "grid_limit",
    *_VOLUME_COLUMNS,
)
TRADABLE_SCHEMA = forecast_metrics_schema(_TRADABLE_METRICS)
KEY_COUNTS_SCHEMA = "id_fg bigint, ts_h timestamp, count bigint"


def filter_median_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts of the two traded median types that have a non-null timestamp."""
    return forecasts.where(F.col("id_ft").isin(*MEDIAN_TYPES) & all_not_null("ts_h"))


def count_daily_forecasts(forecasts: DataFrame) -> DataFrame:
    """Count median forecasts per group and day. `ts_h` is the first hour of that day."""
    return (
        filter_median_forecasts(forecasts)
        .groupBy("id_fg", day_origin("ts_h").alias("ts_h"))
        .count()
    )


def join_forecasts_salted(
    forecasts: DataFrame, hourly_df: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Join forecasts to `hourly_df` with `salted_join`, partitioned by group, `origin` and salt.

    Rows that become duplicates after adjustment share a salt. `key_counts`, if given, is the
    materialized output of `count_daily_forecasts`.
    """
    if key_counts is not None:
        key_counts = key_counts.withColumnRenamed("ts_h", "origin")
    keyed_forecasts = _split_day_and_hour(
        forecasts.select(*FORECAST_KEY, *FORECAST_VALUES), FEED_KEY
    )
    day_key = ["id_fg", "origin"]
    salt_cols = ["id_pr", "id_ft", "v_baf"]
    joined = salted_join(
        keyed_forecasts,
        _split_day_and_hour(hourly_df, ["id_fg"]),
        day_key,
        "_hour",
        salt_cols,
        key_counts,
    )
    return joined.withColumn("ts_h", shift("origin", F.col("_hour"), HOUR)).drop(
        "_hour"
    )


def with_adjusted_forecasts(df: DataFrame) -> DataFrame:
    """Add `adjusted_<market>`, scaling `MEDIAN` forecasts by availability (100% if missing)."""
    adjusted_exprs = (
        f"if(id_ft = {MEDIAN}, {value} * availability_{market} / 100, {value}) AS adjusted_{market}"
        for market, value in MARKET_FORECASTS.items()
    )
    return df.fillna(FULLY_AVAILABLE, AVAILABILITY_COLUMNS).selectExpr(
        "*", *adjusted_exprs
    )


def with_capped_forecasts(df: DataFrame) -> DataFrame:
    """Add `forecast_<market>`: the adjusted forecast capped at the grid limit, if any."""
    return df.withColumns(
        {
            f"forecast_{market}": clip_upper(
                F.col(f"adjusted_{market}"), F.col("grid_limit")
            )
            for market in MARKET_FORECASTS
        }
    )


def adjust_forecasts(forecasts: DataFrame, availability: DataFrame) -> DataFrame:
    """Join median forecasts with market availability and add the adjusted values."""
    df = with_adjusted_forecasts(
        skew_join(filter_median_forecasts(forecasts), availability, GROUP_HOUR, "left")
    )
    adjusted_cols = (f"adjusted_{market}" for market in MARKET_FORECASTS)
    return df.select(
        *FORECAST_KEY, "v_at", "v_baf", *AVAILABILITY_COLUMNS, *adjusted_cols
    )


def compute_tradable_forecasts(
    forecasts: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Adjust and cap each median forecast using the conditions for its group and hour."""
    joined = skew_join(
        filter_median_forecasts(forecasts), conditions, GROUP_HOUR, "left"
    )
    return with_capped_forecasts(with_adjusted_forecasts(joined)).select(
        *FORECAST_KEY, *_TRADABLE_METRICS
    )


def get_day_ahead_forecasts(
    forecasts: DataFrame, types: Sequence[int] | None = None
) -> DataFrame:
    """Deduplicate to the maximum `v_at` per forecast key, since no column identifies the latest."""
    if types is not None:
        forecasts = forecasts.where(F.col("id_ft").isin(*types))
    valid_df = repartition_by_key(
        forecasts.where(all_not_null(*FORECAST_KEY, "v_at")), FORECAST_KEY
    )
    return valid_df.groupBy(*FORECAST_KEY).agg(F.max("v_at").alias("v_at"))


def join_production(forecasts: DataFrame, production: DataFrame) -> DataFrame:
    """Join day-ahead forecasts with `production` on group and hour, and add `error_kwh`."""
    return skew_join(forecasts, production, GROUP_HOUR).selectExpr(
        "*", "v_at - v_metered AS error_kwh"
    )


def load_forecast_pairs(
    tables: Tables, types: Sequence[int] | None = None
) -> DataFrame:
    """Join the stored forecasts with metered production as the input for provider evaluation."""
    return join_production(
        get_day_ahead_forecasts(tables.forecasts, types), load_group_production(tables)
    )


def compute_consensus(forecasts: DataFrame) -> DataFrame:
    """Compute the mean, exact median and range of `MEDIAN` forecasts per group and hour."""
    summary = summarize_with_median(
        get_day_ahead_forecasts(forecasts, [MEDIAN]),
        GROUP_HOUR,
        "v_at",
        F.count("*").alias("n_providers"),
        F.avg("v_at").alias("mean_kwh"),
        F.expr("max(v_at) - min(v_at) AS spread_kwh"),
    )
    return summary.selectExpr(
        *GROUP_HOUR, "n_providers", "mean_kwh", "median AS median_kwh", "spread_kwh"
    )


def _split_day_and_hour(df: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Split `ts_h` into `origin` and `_hour`, keeping per-day columns adjacent for compression."""
    value_cols = (
        name for name in df.columns if name not in (*series_key, "origin", "ts_h")
    )
    return with_origin(df).select(
        *series_key, "origin", utc_hour("ts_h").alias("_hour"), *value_cols
    )
