"""An in-house forecast: the providers' mean, rescaled and then capped at the grid limit.

The scale is the product of two fitted factors. One is shared by all groups and depends on
day-ahead availability; the other is group-specific. Both are medians, which makes them robust to
meter spikes and unannounced outages.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.domain import FULLY_AVAILABLE, GROUP_HOUR
from gatecast.models.history import MIN_HOURS, rated_consensus
from gatecast.operators.joins import skew_join, join_copartitioned
from gatecast.plans.availability import load_day_ahead_availability
from gatecast.plans.series import compute_group_grid_limit
from gatecast.sources.tables import Tables
from gatecast.sources.workspace import write_and_reload

# Width of each day-ahead availability band, in percentage points.
BAND_WIDTH = 50


def build_examples(tables: Tables) -> DataFrame:
    """Join hourly production with the features available a day ahead."""
    hourly_dfs = [
        rated_consensus(tables),
        compute_group_grid_limit(tables.planned_series),
        load_day_ahead_availability(tables),
    ]
    return join_copartitioned(hourly_dfs, GROUP_HOUR, "left").selectExpr(
        *GROUP_HOUR,
        "v_metered",
        "capacity",
        "mean_kwh AS baseline_kwh",
        "grid_limit",
        f"floor(greatest(least(av_da, {FULLY_AVAILABLE}), 0) / {BAND_WIDTH}) AS band",
    )


@dataclass(frozen=True)
class ProductionModel:
    """Fitted scale factors for the providers' mean forecast. Missing factors default to 1."""

    by_band: DataFrame
    by_group: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, path: str) -> Self:
        """Fit the factors on hours not capped by the grid limit and write them to `path`."""
        uncapped = train_df.where(
            "baseline_kwh > 0 AND (baseline_kwh >= grid_limit) IS NOT TRUE"
        )
        by_band = write_and_reload(
            _fit_median_factor(uncapped, "band", "baseline_kwh"), f"{path}/by_band"
        )
        banded = _with_band_factor(uncapped, by_band)
        by_group = _fit_median_factor(banded, "id_fg", "baseline_kwh * band_factor")
        return cls(by_band, write_and_reload(by_group, f"{path}/by_group"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the factors written by `fit`."""
        return cls(
            spark.read.parquet(f"{path}/by_band"),
            spark.read.parquet(f"{path}/by_group"),
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Compute `predicted_kwh` for each example. Predictions are never null or negative."""
        scaled_sql = "baseline_kwh * band_factor * coalesce(factor, 1)"
        banded = _with_band_factor(examples, self.by_band)
        return skew_join(banded, self.by_group, ["id_fg"], "left").selectExpr(
            *GROUP_HOUR,
            "v_metered",
            "capacity",
            "baseline_kwh",
            f"greatest(least({scaled_sql}, grid_limit), 0) AS predicted_kwh",
        )


def normalised_errors(predictions: DataFrame) -> dict[str, float | None]:
    """Return the capacity-normalised mean absolute error of the `model` and the `baseline`."""
    errors = predictions.selectExpr(
        "avg(abs(predicted_kwh - v_metered) / capacity) AS model",
        "avg(abs(baseline_kwh - v_metered) / capacity) AS baseline",
    )
    return errors.first().asDict()


def _fit_median_factor(examples: DataFrame, key: str, expected_sql: str) -> DataFrame:
    factor = F.percentile_approx(
        F.expr(f"try_divide(v_metered, {expected_sql})"), 0.5, 1000
    )
    factors = examples.groupBy(key).agg(
        F.count("*").alias("n_train"), factor.alias("factor")
    )
    return factors.where(F.col("n_train") >= MIN_HOURS)


def _with_band_factor(examples: DataFrame, by_band: DataFrame) -> DataFrame:
    # Safe to broadcast: there are at most 100 / BAND_WIDTH + 1 bands.
    factors = F.broadcast(by_band.selectExpr("band", "factor AS band_factor"))
    return examples.join(factors, "band", "left").fillna(1.0, "band_factor")
