"""Imbalance costs of forecast errors and their allocation to clients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.domain import FORECAST_KEY, GROUP_HOUR, GROUP_POINT_HOUR
from gatecast.functions.instants import utc_day
from gatecast.functions.measures import sum_or_zero
from gatecast.functions.nulls import all_not_null
from gatecast.operators.joins import skew_join, join_copartitioned
from gatecast.operators.ranking import top_rows
from gatecast.plans.evaluation import load_metered_hours, score_forecasts
from gatecast.plans.forecasts import compute_consensus
from gatecast.plans.metered import get_active_readings
from gatecast.plans.points import filter_active_points
from gatecast.sources.tables import Tables
from gatecast.sources.workspace import materialize

KWH_PER_MWH = 1000
UNKNOWN_CLIENT = "unknown"

# A country is short in an hour if its net error exceeds this tolerance.
BALANCE_TOLERANCE_KWH = 0.000001

_COUNTRY_HOUR_KEY = ("country", "ts_h")
_PRICE_COLUMNS = ("price_day_ahead", "price_short", "price_long")


def get_group_countries(meter_points: DataFrame) -> DataFrame:
    """Return the most common `country` of each group's active points; break ties alphabetically."""
    point_countries = (
        filter_active_points(meter_points)
        .select("id_fg", _normalize_label("country"))
        .where(all_not_null("country"))
    )
    country_counts = point_countries.groupBy("id_fg", "country").count()
    return top_rows(country_counts, ["id_fg"], [F.desc("count"), "country"], 1).select(
        "id_fg", "country"
    )


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest published complete set of prices for each country and hour."""
    complete_prices = prices.where(all_not_null("ts_h", *_PRICE_COLUMNS)).withColumn(
        "country", _normalize_label("country")
    )
    latest_first = [F.desc_nulls_last("published_at"), F.desc("price_id")]
    return top_rows(complete_prices, _COUNTRY_HOUR_KEY, latest_first, 1).select(
        *_COUNTRY_HOUR_KEY, *_PRICE_COLUMNS
    )


def compute_provider_costs(tables: Tables) -> DataFrame:
    """Compute the cost of published errors versus a perfect forecast per provider, type and day.

    Shortfalls are bought back at the short price and surpluses are sold at the long price, with
    no netting. Conflicting forecasts for the same key are deduplicated by maximum signed error.
    """
    priced_hours = _with_prices(load_metered_hours(tables), tables)
    positions = (
        score_forecasts(
            tables.forecasts.where(all_not_null("id_pr", "v_at")),
            priced_hours,
            *_PRICE_COLUMNS,
        )
        .groupBy(*FORECAST_KEY, *_PRICE_COLUMNS)
        .agg(F.max("error_da").alias("error"))
    )
    error = F.when(all_not_null(*_PRICE_COLUMNS), F.col("error"))
    error_by_side = {
        "short": F.when(error > 0, error),
        "long": F.when(error < 0, error),
    }
    return (
        positions.groupBy("id_pr", "id_ft", utc_day("ts_h").alias("utc_day"))
        .agg(
            F.count("*").alias("n_positions"),
            F.count_if(error.isNull()).alias("n_unpriced"),
            *(
                sum_or_zero(F.abs(kwh)).alias(f"{side}_kwh")
                for side, kwh in error_by_side.items()
            ),
            *(
                sum_or_zero(_imbalance_cost(kwh, F.col(f"price_{side}"))).alias(
                    f"{side}_cost"
                )
                for side, kwh in error_by_side.items()
            ),
        )
        .selectExpr("*", "short_cost + long_cost AS total_cost")
    )


def build_client_statements(tables: Tables) -> DataFrame:
    """Compute energy, revenue and allocated imbalance charges per client, country and day.

    A group's charge is allocated to its meter points pro rata by absolute energy, or equally if
    they all have zero energy.
    """
    point_energy = (
        get_active_readings(tables.metered_series, tables.meter_points)
        .groupBy(*GROUP_POINT_HOUR)
        .agg(F.sum("v").alias("energy"))
    )
    amount_exprs = {
        "energy_kwh": "energy",
        "revenue": f"energy * price_day_ahead / {KWH_PER_MWH}",
        "imbalance_charge": "charge * coalesce(try_divide(abs(energy), turnover), 1 / n_points)",
    }
    client = F.coalesce(_normalize_label("client"), F.lit(UNKNOWN_CLIENT)).alias(
        "client"
    )
    return (
        skew_join(
            point_energy, _compute_group_charges(point_energy, tables), GROUP_HOUR
        )
        .groupBy("id_mp", "country", utc_day("ts_h").alias("utc_day"))
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in amount_exprs.items()))
        .join(tables.meter_points.select("id_mp", client), "id_mp")
        .groupBy("client", "country", "utc_day")
        .agg(
            F.count("*").alias("n_points"),
            *(F.sum(name).alias(name) for name in amount_exprs),
        )
    )


def _compute_group_charges(point_energy: DataFrame, tables: Tables) -> DataFrame:
    """Compute each group's `charge` for its consensus error, priced by its country's net position."""
    production = point_energy.groupBy(*GROUP_HOUR).agg(
        F.sum("energy").alias("v_metered"),
        F.sum(F.abs("energy")).alias("turnover"),
        F.count("*").alias("n_points"),
    )
    errors = join_copartitioned(
        [production, compute_consensus(tables.forecasts)], GROUP_HOUR, "left"
    ).selectExpr(
        *GROUP_HOUR,
        "turnover",
        "n_points",
        "coalesce(median_kwh, 0) - v_metered AS error",
    )
    priced_errors = materialize(
        _with_prices(errors, tables).where(all_not_null(*_PRICE_COLUMNS)), "errors"
    )
    balances = priced_errors.groupBy(*_COUNTRY_HOUR_KEY).agg(
        (F.sum("error") > BALANCE_TOLERANCE_KWH).alias("is_short")
    )
    charge = _imbalance_cost(
        F.col("error"), F.expr("if(is_short, price_short, price_long)")
    )
    return priced_errors.join(balances, list(_COUNTRY_HOUR_KEY)).withColumn(
        "charge", charge
    )


def _with_prices(group_hours: DataFrame, tables: Tables) -> DataFrame:
    with_country = group_hours.join(
        get_group_countries(tables.meter_points), "id_fg", "left"
    )
    return with_country.join(
        get_latest_prices(tables.imbalance_prices), list(_COUNTRY_HOUR_KEY), "left"
    )


def _imbalance_cost(error_kwh: Column, price: Column) -> Column:
    return error_kwh * (price - F.col("price_day_ahead")) / KWH_PER_MWH


def _normalize_label(label_col: str) -> Column:
    return F.expr(f"nullif(lower(trim({label_col})), '')").alias(label_col)
