"""Blend multiple forecasts into a weighted ensemble."""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from gatecast.domain import GROUP_HOUR, GROUP_PROVIDER, MARKET_FORECASTS, MEDIAN
from gatecast.functions.nulls import all_not_null
from gatecast.models.history import MIN_HOURS
from gatecast.operators.joins import skew_join


def fit_provider_weights(forecast_pairs: DataFrame) -> DataFrame:
    """Compute a `weight` of 1 / (1 + MSE) for each group and provider with enough history."""
    return (
        forecast_pairs.groupBy(*GROUP_PROVIDER)
        .agg(
            F.count("*").alias("n_train"),
            F.expr("1 / (1 + avg(error_kwh * error_kwh)) AS weight"),
        )
        .where(F.col("n_train") >= MIN_HOURS)
    )


def blend_providers(weights: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute the weighted mean forecast per group and hour, skipping providers with no weight."""
    mean_sql = "sum(weight * v_at) / sum(weight)"
    return (
        skew_join(forecasts, weights, GROUP_PROVIDER)
        .groupBy(*GROUP_HOUR)
        .agg(
            F.count("*").alias("n_providers"),
            # Clamp the mean so floating-point error cannot push it outside the input range.
            F.expr(f"least(greatest({mean_sql}, min(v_at)), max(v_at)) AS blend_kwh"),
        )
    )


def fit_market_weights(forecasts: DataFrame, production: DataFrame) -> DataFrame:
    """Fit the day-ahead and intraday blend weights that minimize each provider's MSE.

    The weights sum to 1, so the blend's error is the weighted sum of the individual errors. Its
    MSE depends only on their mean pairwise products, so each provider reduces to a 4x4 matrix
    regardless of row count.
    """
    value_cols = list(MARKET_FORECASTS.values())
    columns = [*GROUP_HOUR, "id_pr", *value_cols]
    valid_forecasts = forecasts.where(
        (F.col("id_ft") == MEDIAN) & all_not_null(*columns)
    )
    products = (
        f"avg(({a} - v_metered) * ({b} - v_metered))"
        for a in value_cols
        for b in value_cols
    )
    moments = (
        skew_join(valid_forecasts.select(*columns).distinct(), production, GROUP_HOUR)
        .groupBy("id_pr")
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*map(F.expr, products)).alias("products"),
        )
        .where(F.col("n_rows") >= MIN_HOURS)
    )
    result_cols = [*(f"w_{market}" for market in MARKET_FORECASTS), "mse"]
    return moments.withColumn("best", _solve_blend_weights("products")).selectExpr(
        "id_pr",
        "n_rows",
        *(f"best[{index}] AS {name}" for index, name in enumerate(result_cols)),
        "products[0] AS mse_day_ahead",
    )


@F.pandas_udf(ArrayType(DoubleType()))
def _solve_blend_weights(error_products: pd.Series) -> pd.Series:
    """Return the optimal non-negative weights summing to 1, and their MSE, for each matrix.

    The optimum is a stationary point over its non-zero weights, so every subset is evaluated.
    """
    n_markets = len(MARKET_FORECASTS)
    matrices = np.array(error_products.tolist()).reshape(-1, n_markets, n_markets)
    best = np.full((len(matrices), n_markets + 1), np.inf)
    for subset_size in range(1, n_markets + 1):
        for subset in map(list, combinations(range(n_markets), subset_size)):
            submatrices = matrices[:, subset][:, :, subset]
            scale = np.maximum(
                submatrices.max(axis=(1, 2), keepdims=True), np.finfo(float).tiny
            )
            # Adding a constant preserves the optimum and makes zero-error blends solvable.
            raw_weights = (
                np.linalg.pinv(submatrices / scale + 1, hermitian=True)
                .sum(axis=2)
                .clip(min=0)
            )
            weights = np.zeros((len(matrices), n_markets))
            weights[:, subset] = raw_weights / raw_weights.sum(axis=1, keepdims=True)
            mse = np.einsum("ni,nij,nj->n", weights, matrices, weights).clip(min=0)
            improved = mse < best[:, -1]
            best[improved] = np.column_stack([weights, mse])[improved]
    return pd.Series(list(best))
