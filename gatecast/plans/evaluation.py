"""Score tradable forecasts against metered production."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gatecast.domain import FORECAST_KEY, VARIANTS, TimingQuirks
from gatecast.operators.joins import SALT_COLUMN
from gatecast.plans.conditions import with_conditions
from gatecast.plans.forecasts import (
    filter_median_forecasts,
    join_forecasts_salted,
    with_adjusted_forecasts,
    with_capped_forecasts,
)
from gatecast.plans.metered import load_group_production
from gatecast.sources.schemas import forecast_metrics_schema
from gatecast.sources.tables import Tables

# SQL expression templates for the forecast error metrics.
_ERROR_EXPRESSIONS = {
    "error": "{forecast} - v_metered",
    "abserror": "abs({forecast} - v_metered)",
    "errorcap": "try_divide({forecast} - v_metered, capacity)",
}
_HOURLY_METRICS = ("v_metered", "capacity", "grid_limit", "v_av")


def _metric_columns() -> list[str]:
    names = list(_HOURLY_METRICS)
    for variant in VARIANTS:
        names += [
            *variant.columns,
            *(f"{error}_{variant.name}" for error in _ERROR_EXPRESSIONS),
        ]
    return names


SCHEMA = forecast_metrics_schema(_metric_columns())


def evaluate(
    tables: Tables,
    clocks: TimingQuirks = TimingQuirks(),
    counts: Observation | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Run the full evaluation, scoring the stored forecasts for all metered hours."""
    return score_forecasts(
        tables.forecasts,
        load_metered_hours(tables, clocks),
        counts=counts,
        census=census,
    )


def load_metered_hours(
    tables: Tables, clocks: TimingQuirks = TimingQuirks()
) -> DataFrame:
    """Load production per group and hour, joined with its trading conditions."""
    return with_conditions(
        load_group_production(tables, clocks=clocks, by_day=True), tables, clocks
    )


def score_forecasts(
    forecasts: DataFrame,
    hourly_df: DataFrame,
    *extra_cols: str,
    counts: Observation | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Score forecasts against `hourly_df`, returning distinct `SCHEMA` rows plus its `extra_cols`.

    The first action on the result reports `rows_scored` and `rows_distinct` to `counts`.
    Pass materialized `count_daily_forecasts` output as `census` to avoid a second forecast scan.
    """
    joined = join_forecasts_salted(
        filter_median_forecasts(forecasts), hourly_df, census
    )
    volumes = with_capped_forecasts(with_adjusted_forecasts(joined))

    # Errors are derived from the other columns, so they can be left out of the deduplication key.
    dedup_cols = [
        *_HOURLY_METRICS,
        *(column for variant in VARIANTS for column in variant.columns),
    ]
    row_count = F.count("*").alias("copies")
    deduped = volumes.groupBy(
        *FORECAST_KEY, "origin", SALT_COLUMN, *dedup_cols, *extra_cols
    ).agg(row_count)
    if counts is not None:
        deduped = deduped.observe(
            counts,
            F.expr("coalesce(sum(copies), 0) AS rows_scored"),
            F.expr("count(*) AS rows_distinct"),
        )

    error_exprs = (
        f"{template.format(forecast=variant.forecast)} AS {error}_{variant.name}"
        for variant in VARIANTS
        for error, template in _ERROR_EXPRESSIONS.items()
    )
    return deduped.selectExpr("*", *error_exprs).select(
        *FORECAST_KEY, *_metric_columns(), *extra_cols
    )
