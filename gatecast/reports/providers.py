"""Provider performance reports based on unadjusted day-ahead forecasts.

`forecast_pairs` has one row per feed and hour, so the date range bounds the size of every
per-feed window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatecast.domain import FEED_KEY, GROUP_HOUR, GROUP_PROVIDER, P10, P90
from gatecast.functions.instants import HOUR, shift, utc_day, utc_week
from gatecast.functions.measures import clip_upper, mean_absolute, share
from gatecast.functions.nulls import all_not_null
from gatecast.operators.joins import skew_join, join_copartitioned
from gatecast.operators.ordered import apply_blocked_window, log_scale_block, rank
from gatecast.operators.ranking import top_rows
from gatecast.operators.runs import hour_range_window
from gatecast.plans.forecasts import join_production
from gatecast.sources.workspace import materialize

# Minimum number of scored hours in a week for a provider to be ranked.
MIN_RANKED_HOURS = 24

# At day-ahead gate closure, the latest full day of production is two days before delivery.
PERSISTENCE_LAG_HOURS = 48

# An hour-over-hour change is a ramp if it is at least the capacity divided by this value.
RAMP_CAPACITY_DIVISOR = 5

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
QUANTILE_ACCURACY = 4000


def rank_providers_weekly(forecast_pairs: DataFrame) -> DataFrame:
    """Rank providers by MAE within each group and week, and add the previous week's rank."""
    weekly_errors = (
        forecast_pairs.groupBy("id_fg", utc_week("ts_h").alias("week_start"), "id_pr")
        .agg(F.count("*").alias("n_hours"), mean_absolute("error_kwh").alias("mae"))
        .where(F.col("n_hours") >= MIN_RANKED_HOURS)
    )
    partition_keys = ["id_fg", "week_start"]
    block = log_scale_block("mae")
    ranked = apply_blocked_window(
        materialize(weekly_errors, "weeks"), partition_keys, "mae", block, place=rank()
    )
    previous_week = (
        Window.partitionBy(*GROUP_PROVIDER)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    rank_col = F.col("place").cast("int")
    return ranked.withColumns(
        {"place": rank_col, "previous_place": F.max(rank_col).over(previous_week)}
    )


def compute_rolling_errors(forecast_pairs: DataFrame) -> DataFrame:
    """Compute each feed's daily MAE, and its rolling MAE and bias over seven calendar days."""
    daily_errors = forecast_pairs.groupBy(
        *FEED_KEY, utc_day("ts_h").alias("utc_day")
    ).agg(
        F.count("*").alias("n_day"),
        F.sum(F.abs("error_kwh")).alias("absolute"),
        F.sum("error_kwh").alias("signed"),
    )
    trailing_week = (
        Window.partitionBy(*FEED_KEY)
        .orderBy(F.unix_date("utc_day"))
        .rangeBetween(-6, 0)
    )
    n_week = F.sum("n_day").over(trailing_week)
    return daily_errors.select(
        *FEED_KEY,
        "utc_day",
        "n_day",
        F.expr("absolute / n_day AS mae_day"),
        n_week.alias("n_week"),
        (F.sum("absolute").over(trailing_week) / n_week).alias("mae_week"),
        (F.sum("signed").over(trailing_week) / n_week).alias("bias_week"),
    )


def compute_imbalance_netting(forecast_pairs: DataFrame) -> DataFrame:
    """Compute each portfolio's daily imbalance before and after hourly netting across groups."""
    daily_keys = ["id_pr", "id_ft", "utc_day"]
    # Aggregate by hour (for net errors) and by group (for the group count) in a single pass.
    error_sums = (
        forecast_pairs.withColumn("utc_day", utc_day("ts_h"))
        .groupingSets(
            [[*daily_keys, "ts_h"], [*daily_keys, "id_fg"]],
            *daily_keys,
            "ts_h",
            "id_fg",
        )
        .agg(F.sum("error_kwh").alias("net"), F.sum(F.abs("error_kwh")).alias("gross"))
    )
    hourly_filter = "FILTER (WHERE ts_h IS NOT NULL)"
    net_share = F.expr("try_divide(short_kwh + long_kwh, gross_kwh)")
    return (
        error_sums.groupBy(*daily_keys)
        .agg(
            F.count("id_fg").alias("n_groups"),
            F.expr(f"sum(gross) {hourly_filter} AS gross_kwh"),
            F.expr(f"sum(greatest(net, 0)) {hourly_filter} AS short_kwh"),
            F.expr(f"sum(greatest(-net, 0)) {hourly_filter} AS long_kwh"),
        )
        .withColumn("net_share", clip_upper(net_share, F.lit(1.0)))
    )


def compare_with_persistence(forecasts: DataFrame, production: DataFrame) -> DataFrame:
    """Compare each provider's MAE with a persistence baseline of lagged production."""
    baseline = production.select(
        "id_fg",
        shift("ts_h", PERSISTENCE_LAG_HOURS, HOUR).alias("ts_h"),
        F.col("v_metered").alias("v_naive"),
    )
    return (
        join_production(
            forecasts, join_copartitioned([production, baseline], GROUP_HOUR, "inner")
        )
        .groupBy(*GROUP_PROVIDER)
        .agg(
            F.count("*").alias("n_hours"),
            mean_absolute("error_kwh").alias("mae_provider"),
            mean_absolute(F.expr("v_naive - v_metered")).alias("mae_naive"),
        )
        .selectExpr("*", "try_divide(mae_provider, mae_naive) AS mae_ratio")
    )


def score_prediction_intervals(
    forecasts: DataFrame, production: DataFrame
) -> DataFrame:
    """Score each provider's P10-P90 prediction intervals against metered production."""
    intervals = (
        forecasts.where(
            F.col("id_ft").isin(P10, P90) & all_not_null(*GROUP_HOUR, "id_pr")
        )
        .groupBy(*GROUP_HOUR, "id_pr")
        .agg(
            F.expr(f"max(v_at) FILTER (WHERE id_ft = {P10}) AS low"),
            F.expr(f"max(v_at) FILTER (WHERE id_ft = {P90}) AS high"),
        )
        .where(all_not_null("low", "high"))
    )
    return (
        skew_join(intervals, production, GROUP_HOUR)
        .groupBy(*GROUP_PROVIDER)
        .agg(
            F.count("*").alias("n_hours"),
            F.expr("count_if(low > high) AS n_crossed"),
            share(F.expr("v_metered BETWEEN low AND high")).alias("coverage"),
            F.expr("avg(high - low) AS mean_width"),
            _pinball_loss("low", 0.1).alias("pinball_10"),
            _pinball_loss("high", 0.9).alias("pinball_90"),
        )
    )


def compute_ramp_skill(
    forecasts: DataFrame, production: DataFrame, capacity: DataFrame
) -> DataFrame:
    """Count each provider's ramp hits and false alarms, with a one-hour timing tolerance."""
    forecast_pairs = join_production(
        forecasts, join_copartitioned([production, capacity], GROUP_HOUR, "left")
    )
    ramp_flags = (
        forecast_pairs.withColumns(
            {
                "actual": _ramp_direction("v_metered"),
                "forecast": _ramp_direction("v_at"),
            }
        )
        .where("capacity > 0 AND actual IS NOT NULL")
        .withColumns(
            {
                "hit": _has_matching_ramp("actual", "forecast"),
                "met": _has_matching_ramp("forecast", "actual"),
            }
        )
    )
    return ramp_flags.groupBy(*GROUP_PROVIDER).agg(
        F.count("*").alias("n_steps"),
        F.expr("count_if(actual != 0) AS n_actual"),
        F.expr("count_if(forecast != 0) AS n_forecast"),
        F.expr("count_if(actual != 0 AND hit) AS n_hit"),
        F.expr("count_if(forecast != 0 AND NOT met) AS n_false"),
    )


def estimate_error_quantiles(forecast_pairs: DataFrame) -> DataFrame:
    """Estimate the P50, P90 and P99 absolute error per provider and forecast type."""
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        F.abs("error_kwh"), list(levels.values()), QUANTILE_ACCURACY
    )
    return forecast_pairs.groupBy("id_pr", "id_ft").agg(
        F.count("*").alias("n_rows"),
        *(quantiles[index].alias(name) for index, name in enumerate(levels)),
    )


def draw_audit_sample(forecast_pairs: DataFrame, sample_size: int) -> DataFrame:
    """Draw a stratified sample, with weights that sum to each group's row count.

    The rows with the lowest key hashes (`ticket`) are selected, so the sample is reproducible.
    """
    forecast_pairs = materialize(
        forecast_pairs.select("id_fg", "ts_h", "id_pr", "error_kwh"), "pairs"
    )
    key_hash = F.expr("sha2(concat_ws('|', id_fg, id_pr, unix_micros(ts_h)), 256)")
    sample = top_rows(
        forecast_pairs.withColumn("ticket", key_hash),
        ["id_fg"],
        ["ticket"],
        sample_size,
    )
    weights = forecast_pairs.groupBy("id_fg").agg(
        F.expr(f"count(*) / least(count(*), {sample_size}) AS weight")
    )
    return join_copartitioned([sample, weights], ["id_fg"], "inner").select(
        "id_fg", "ts_h", "id_pr", "ticket", "error_kwh", "weight"
    )


def _pinball_loss(forecast_col: str, quantile: float) -> Column:
    residual = F.col("v_metered") - F.col(forecast_col)
    return F.avg(F.greatest(residual * quantile, residual * (quantile - 1)))


def _ramp_direction(value_col: str) -> Column:
    """Return 1 for a ramp up, -1 for a ramp down, else 0; null if the previous hour is missing."""
    change = F.col(value_col) - F.max(value_col).over(
        hour_range_window(GROUP_PROVIDER, -1, -1)
    )
    return F.signum(change) * (
        F.abs(change) * RAMP_CAPACITY_DIVISOR >= F.col("capacity")
    ).cast("int")


def _has_matching_ramp(ramp_col: str, other_col: str) -> Column:
    """Check whether `other_col` has a ramp in the same direction as `ramp_col` within one hour."""
    window = hour_range_window(GROUP_PROVIDER, -1, 1)
    return F.col(ramp_col).isin(
        F.min(other_col).over(window), F.max(other_col).over(window)
    )
