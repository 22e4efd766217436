"""Point-in-time backtest of each group's daily provider selection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import GROUP_DAY, GROUP_HOUR, GROUP_PROVIDER, MEDIAN
from gatecast.functions.instants import day_number, utc_day
from gatecast.operators.joins import skew_join
from gatecast.plans.forecasts import get_day_ahead_forecasts
from gatecast.plans.metered import load_group_production
from gatecast.sources.tables import Tables

# The provider for day D is selected at the start of D-1 using a seven-day lookback. Each hour
# therefore contributes to the selections for these day offsets from its delivery day.
DAYS_AHEAD = range(2, 9)

# Minimum number of hours in the lookback window for a provider to be eligible.
MIN_HISTORY_HOURS = 24


def backtest(tables: Tables) -> DataFrame:
    """Return the provider with the lowest lookback MAE per group and day, and its realized MAE."""
    daily_errors = (
        _compute_daily_errors(tables)
        .groupBy(*GROUP_PROVIDER, "utc_day")
        .agg(
            F.expr("sum(n_hours) FILTER (WHERE is_evidence) AS n_known"),
            F.expr("sum(error) FILTER (WHERE is_evidence) AS known_error"),
            F.expr("sum(n_hours) FILTER (WHERE NOT is_evidence) AS n_hours"),
            F.expr("sum(error) FILTER (WHERE NOT is_evidence) AS error"),
        )
    )
    active_providers = daily_errors.where("n_hours IS NOT NULL")
    candidates = active_providers.where(
        F.col("n_known") >= MIN_HISTORY_HOURS
    ).selectExpr(
        "*", "known_error / n_known AS known_mae", "try_divide(error, n_hours) AS mae"
    )
    output_cols = ("id_pr", "known_mae", "n_hours", "mae")
    selected_provider = F.min(F.struct(F.round("known_mae", 6), *output_cols))
    return candidates.groupBy(*GROUP_DAY).agg(
        F.count("*").alias("n_candidates"),
        *(selected_provider[name].alias(name) for name in output_cols),
        F.min("mae").alias("best_mae"),
    )


def _compute_daily_errors(tables: Tables) -> DataFrame:
    """Compute daily hour counts and absolute errors, both final and as of each later selection.

    Hourly production has one as-of column per selection, so the forecasts are joined only once.
    """
    arrival_lag_days = day_number("last_m") - day_number("ts_h")
    as_of_cols = {days_ahead: f"known_{days_ahead}" for days_ahead in DAYS_AHEAD}
    production = load_group_production(
        tables,
        *(
            F.sum(
                F.when(arrival_lag_days <= days_ahead - DAYS_AHEAD.start, F.col("v"))
            ).alias(name)
            for days_ahead, name in as_of_cols.items()
        ),
    )
    error_structs = (
        F.struct(
            F.lit(days_ahead).alias("ahead"),
            F.count(name).alias("n_hours"),
            F.expr(f"sum(abs(v_at - {name})) AS error"),
        )
        for days_ahead, name in {0: "v_metered", **as_of_cols}.items()
    )
    return (
        skew_join(
            get_day_ahead_forecasts(tables.forecasts, [MEDIAN]),
            production,
            GROUP_HOUR,
            "left",
        )
        .groupBy(*GROUP_PROVIDER, utc_day("ts_h").alias("delivered"))
        .agg(F.array(*error_structs).alias("records"))
        .select(*GROUP_PROVIDER, "delivered", F.inline("records"))
        .selectExpr(
            "*", "date_add(delivered, ahead) AS utc_day", "ahead > 0 AS is_evidence"
        )
    )
