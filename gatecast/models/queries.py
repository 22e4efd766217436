"""Run the models as queries on a data folder.

Where a `cutoff` applies, models are trained on data before it and evaluated on the rest.
"""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from gatecast.domain import GROUP_HOUR, MEDIAN, MEDIAN_TYPES
from gatecast.functions.ranges import utc
from gatecast.models import blending, misses, power_curve, production, profiles, rating
from gatecast.operators.joins import join_copartitioned
from gatecast.plans.forecasts import get_day_ahead_forecasts, load_forecast_pairs
from gatecast.plans.metered import load_group_production, get_latest_readings
from gatecast.sources.tables import Tables
from gatecast.sources.workspace import (
    new_scratch_folder,
    materialize,
    empty_dataframe,
    write_and_reload,
)

log = logging.getLogger(__name__)

CUTOFF = utc(2024, 4, 1)


def variant_blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each provider's day-ahead and intraday blend weights against metered production."""
    tables = Tables(spark, folder)
    return blending.fit_market_weights(tables.forecasts, load_group_production(tables))


def provider_fair_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Rate providers by their skill and groups by their difficulty."""
    return rating.fit_adjusted_ratings(
        rating.score_group_providers(
            load_forecast_pairs(Tables(spark, folder), [MEDIAN])
        )
    )


def production_profile_clusters(
    spark: SparkSession, folder: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster meter points by daily profile to suggest groups and detect mislabelled points."""
    readings = get_latest_readings(Tables(spark, folder).stamped_metered_series)
    clustered = profiles.with_clusters(
        materialize(profiles.build_daily_profiles(readings), "shapes"), n_clusters
    )
    centres = write_and_reload(
        profiles.cluster_centres(clustered),
        new_scratch_folder(spark, "cluster-centres"),
    )
    return profiles.distances_to_centres(centres, clustered)


def wind_power_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store each wind plant's non-decreasing power curve (output by wind speed)."""
    tables = Tables(spark, folder)
    bins = power_curve.speed_bins(
        tables.raw_series, get_latest_readings(tables.stamped_metered_series)
    )
    return write_and_reload(
        power_curve.fit_isotonic_curves(bins), new_scratch_folder(spark, "power-curves")
    )
