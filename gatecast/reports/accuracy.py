"""Forecast accuracy metrics and error attribution based on the evaluation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import (
    AVAILABILITY,
    FEED_KEY,
    FORECAST_KEY,
    FULLY_AVAILABLE,
    GROUP_HOUR,
    GROUP_PROVIDER,
    MEDIAN,
    VARIANTS,
)
from gatecast.functions.instants import MILLISECOND, shift, utc_day, utc_hour
from gatecast.functions.measures import clip_upper, mean_absolute
from gatecast.functions.nulls import all_not_null
from gatecast.operators.joins import skew_join, join_copartitioned
from gatecast.operators.ranking import top_rows
from gatecast.plans.availability import load_market_availability
from gatecast.plans.conditions import with_conditions
from gatecast.plans.evaluation import score_forecasts
from gatecast.plans.forecasts import join_forecasts_salted, with_adjusted_forecasts
from gatecast.plans.metered import load_group_production, production_as_of
from gatecast.plans.points import LABELS, filter_active_points
from gatecast.plans.series import compute_actual_availability, compute_group_grid_limit
from gatecast.sources.tables import Tables

# Changes in metered production above this threshold, in kWh, count as restatements.
RESTATEMENT_THRESHOLD_KWH = 0.001


def build_scorecard(evaluation: DataFrame) -> DataFrame:
    """Compute bias, MAE, RMSE and capacity-normalised MAE per feed and forecast variant.

    Variants are aggregated in wide format, so only the aggregated rows are unpivoted.
    """
    variant_names = [variant.name for variant in VARIANTS]
    metrics = (F.expr(f"""struct(
            count(error_{name}) AS n_rows,
            avg(error_{name}) AS bias,
            avg(abserror_{name}) AS mae,
            sqrt(avg(error_{name} * error_{name})) AS rmse,
            avg(abs(errorcap_{name})) AS nmae
        ) AS {name}""") for name in variant_names)
    return (
        evaluation.where(all_not_null("id_pr"))
        .groupBy(*FEED_KEY)
        .agg(*metrics)
        .unpivot(FEED_KEY, variant_names, "variant", "errors")
        .select(*FEED_KEY, "variant", "errors.*")
        .where("n_rows > 0")
    )


def compute_accuracy_by_label(evaluation: DataFrame, points: DataFrame) -> DataFrame:
    """Compute day-ahead accuracy per country, client and class, and overall.

    A group counts once for each distinct label among its active points. Errors are aggregated
    before joining the labels to avoid fanning out hourly rows for portfolios with many clients.
    """
    group_errors = (
        evaluation.where(all_not_null("error_da"))
        .groupBy("id_fg", "id_ft")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("abserror_da").alias("error"),
            F.count("errorcap_da").alias("n_normalised"),
            F.sum(F.abs("errorcap_da")).alias("normalised_error"),
        )
        .withColumn("dimension", F.explode(F.lit(["all", *LABELS])))
    )
    labels = (
        filter_active_points(points)
        .unpivot("id_fg", list(LABELS), "dimension", "label")
        .withColumn(
            "label", F.expr("coalesce(nullif(lower(trim(label)), ''), 'unknown')")
        )
        .distinct()
    )
    return (
        skew_join(group_errors, labels, ["id_fg", "dimension"], "left")
        .withColumn("label", F.expr("if(dimension = 'all', 'all', label)"))
        .where(all_not_null("label"))
        .groupBy("dimension", "label", "id_ft")
        .agg(
            F.count("*").alias("n_groups"),
            F.sum("n_rows").alias("n_rows"),
            F.expr("sum(error) / sum(n_rows) AS mae"),
            F.expr("try_divide(sum(normalised_error), sum(n_normalised)) AS nmae"),
        )
    )


def compute_intraday_gain(evaluation: DataFrame, planned: DataFrame) -> DataFrame:
    """Compute each market's MAE by local hour, and the ratio of best intraday to day-ahead MAE."""
    markets = [variant.name for variant in VARIANTS if variant.availability]
    hourly_errors = (
        evaluation.where(all_not_null(*(f"abserror_{market}" for market in markets)))
        .groupBy(*GROUP_HOUR, "id_ft")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.sum(f"abserror_{m}").alias(m) for m in markets),
        )
        .withColumn("utc_day", utc_day("ts_h"))
    )
    utc_offsets = (
        planned.where((F.col("id_mt") == AVAILABILITY) & all_not_null("offset_ms"))
        .groupBy("id_fg", utc_day("ts").alias("utc_day"))
        .agg(F.max("offset_ms").alias("offset_ms"))
    )
    local_hour = utc_hour(shift("ts_h", F.col("offset_ms"), MILLISECOND))
    return (
        skew_join(hourly_errors, utc_offsets, ["id_fg", "utc_day"])
        .groupBy("id_ft", local_hour.alias("local_hour"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.expr(f"sum({market}) / sum(n_rows) AS mae_{market}")
                for market in markets
            ),
        )
        .selectExpr(
            "*", "try_divide(least(mae_i2, mae_i3, mae_i4), mae_da) AS best_ratio"
        )
    )


def compute_error_attribution(tables: Tables) -> DataFrame:
    """Compute day-ahead MAE per group and provider at each adjustment stage.

    The stages are raw, adjusted, capped and hindsight (using the actual availability).
    """
    planned = tables.planned_series
    hourly_dfs = [
        load_group_production(tables),
        compute_group_grid_limit(planned),
        compute_actual_availability(planned).withColumnRenamed("v_av", "hindsight"),
        load_market_availability(tables),
    ]
    hourly_inputs = join_copartitioned(hourly_dfs, GROUP_HOUR, "left").fillna(
        FULLY_AVAILABLE, "hindsight"
    )
    median_forecasts = tables.forecasts.where(
        (F.col("id_ft") == MEDIAN) & all_not_null("id_pr", "v_at")
    )
    adjusted = with_adjusted_forecasts(
        join_forecasts_salted(median_forecasts, hourly_inputs)
    )

    grid_limit = F.col("grid_limit")
    stages = {
        "mae_raw": F.col("v_at"),
        "mae_adjusted": F.col("adjusted_at"),
        "mae_capped": clip_upper(F.col("adjusted_at"), grid_limit),
        "mae_hindsight": clip_upper(F.expr("v_at * hindsight / 100"), grid_limit),
    }
    return (
        adjusted.drop("v_iint2", "v_iint3", "v_iint4")
        .distinct()
        .groupBy(*GROUP_PROVIDER)
        .agg(
            F.count("*").alias("n_rows"),
            *(
                mean_absolute(forecast - F.col("v_metered")).alias(name)
                for name, forecast in stages.items()
            ),
        )
    )


def find_worst_hours(evaluation: DataFrame, top_n: int) -> DataFrame:
    """Return each group's `top_n` largest absolute day-ahead errors.

    Errors are compared to six decimal places, with ties broken by time and feed.
    """
    errors = (
        evaluation.where(all_not_null("id_pr", "abserror_da"))
        .groupBy(*FORECAST_KEY)
        .agg(F.max("abserror_da").alias("abserror_da"))
    )
    order_by = [F.round("abserror_da", 6).desc(), "ts_h", "id_pr", "id_ft"]
    top_errors = top_rows(errors, ["id_fg"], order_by, top_n)
    return top_errors.select("id_fg", "place", "ts_h", "id_pr", "id_ft", "abserror_da")


def compare_by_group(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Compare each group's day-ahead scored row count and MAE between two evaluations."""
    summaries = [
        df.groupBy("id_fg").agg(
            F.count("error_da").alias(f"n_{name}"),
            F.avg("abserror_da").alias(f"mae_{name}"),
        )
        for name, df in (("published", published), ("corrected", corrected))
    ]
    return join_copartitioned(summaries, ["id_fg"], "full").fillna(
        0, ["n_published", "n_corrected"]
    )


def find_restatements(tables: Tables, published_at: datetime) -> DataFrame:
    """Find group-hours added or restated by meter documents modified since `published_at`.

    Only metered production differs between the old and new results, so both are computed in a
    single evaluation restricted to the changed hours.
    """
    changed_hours = load_group_production(
        tables, production_as_of(published_at).alias("old_metered")
    ).where(
        f"old_metered IS NULL OR abs(v_metered - old_metered) > {RESTATEMENT_THRESHOLD_KWH}"
    )
    return (
        score_forecasts(
            tables.forecasts, with_conditions(changed_hours, tables), "old_metered"
        )
        .withColumn(
            "change_kind", F.expr("if(old_metered IS NULL, 'added', 'restated')")
        )
        .groupBy(
            *GROUP_HOUR,
            "change_kind",
            "old_metered",
            F.col("v_metered").alias("new_metered"),
        )
        .agg(
            F.expr("avg(abs(forecast_at - old_metered)) AS old_mae"),
            F.expr("avg(abserror_da) AS new_mae"),
        )
    )
