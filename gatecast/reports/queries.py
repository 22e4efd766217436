"""Entry points that run each report against a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gatecast.domain import MEDIAN, MEDIAN_TYPES
from gatecast.functions.ranges import utc
from gatecast.plans.capacity import load_group_capacity, compute_point_capacity
from gatecast.plans.clocks import evaluate_published_and_corrected
from gatecast.plans.evaluation import evaluate
from gatecast.plans.forecasts import get_day_ahead_forecasts, load_forecast_pairs
from gatecast.plans.metered import load_group_production
from gatecast.plans.outages import point_events
from gatecast.plans.series import compute_group_grid_limit
from gatecast.reports import accuracy, outages, plants, providers, selection, settlement
from gatecast.sources.tables import Tables
from gatecast.sources.workspace import new_scratch_folder, write_and_reload

LAST_PUBLICATION = utc(2024, 4, 5)


def accuracy_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report bias and error magnitude per group, provider and forecast variant."""
    return accuracy.build_scorecard(evaluate(Tables(spark, folder)))


def accuracy_by_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Report day-ahead accuracy overall and by country, client and plant class."""
    tables = Tables(spark, folder)
    return accuracy.compute_accuracy_by_label(evaluate(tables), tables.meter_points)


def intraday_gain_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Report the accuracy gain of intraday over day-ahead forecasts by local hour of day."""
    tables = Tables(spark, folder)
    return accuracy.compute_intraday_gain(evaluate(tables), tables.planned_series)


def error_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Report the effects of availability, the grid limit and hindsight on each provider's error."""
    return accuracy.compute_error_attribution(Tables(spark, folder))


def worst_hours_per_group(
    spark: SparkSession, folder: str, top_n: int = 10
) -> DataFrame:
    """Return each group's largest day-ahead errors for review."""
    return accuracy.find_worst_hours(evaluate(Tables(spark, folder)), top_n)


def evaluation_restatement_diff(
    spark: SparkSession, folder: str, published_at: datetime = LAST_PUBLICATION
) -> DataFrame:
    """Return the group-hours added or restated by meter data that arrived after publication."""
    return accuracy.find_restatements(Tables(spark, folder), published_at)


def evaluation_clock_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each group's day-ahead error under the published and corrected time handling."""
    return accuracy.compare_by_group(
        *evaluate_published_and_corrected(Tables(spark, folder))
    )


def imbalance_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Report the daily cost of each provider's day-ahead errors at the short and long prices."""
    return settlement.compute_provider_costs(Tables(spark, folder))


def client_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Report each plant owner's daily revenue and share of the imbalance cost after netting."""
    return settlement.build_client_statements(Tables(spark, folder))


def provider_selection_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each group's daily provider selection against the best candidate in hindsight."""
    return selection.backtest(Tables(spark, folder))


def provider_weekly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each group's providers by weekly MAE."""
    return providers.rank_providers_weekly(
        load_forecast_pairs(Tables(spark, folder), [MEDIAN])
    )


def rolling_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feed's daily and trailing seven-day error for drift detection."""
    return providers.compute_rolling_errors(
        load_forecast_pairs(Tables(spark, folder), MEDIAN_TYPES)
    )


def portfolio_netting(spark: SparkSession, folder: str) -> DataFrame:
    """Report each provider's daily imbalance before and after netting across groups."""
    return providers.compute_imbalance_netting(
        load_forecast_pairs(Tables(spark, folder), MEDIAN_TYPES)
    )


def persistence_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each provider with a 48-hour persistence baseline."""
    tables = Tables(spark, folder)
    forecasts = get_day_ahead_forecasts(tables.forecasts, [MEDIAN])
    return providers.compare_with_persistence(forecasts, load_group_production(tables))


def quantile_forecast_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report coverage, width and pinball loss of each provider's P10-P90 prediction intervals."""
    tables = Tables(spark, folder)
    return providers.score_prediction_intervals(
        tables.forecasts, load_group_production(tables)
    )


def ramp_detection_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many production ramps each provider predicted."""
    tables = Tables(spark, folder)
    forecasts = get_day_ahead_forecasts(tables.forecasts, [MEDIAN])
    return providers.compute_ramp_skill(
        forecasts, load_group_production(tables), load_group_capacity(tables)
    )


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the P50, P90 and P99 of each provider's absolute day-ahead error."""
    return providers.estimate_error_quantiles(
        load_forecast_pairs(Tables(spark, folder), MEDIAN_TYPES)
    )


def stratified_audit_sample(
    spark: SparkSession, folder: str, size: int = 20
) -> DataFrame:
    """Draw a reproducible audit sample of up to `size` scored hourly forecasts per group."""
    return providers.draw_audit_sample(
        load_forecast_pairs(Tables(spark, folder), [MEDIAN]), size
    )


def availability_surprise(spark: SparkSession, folder: str) -> DataFrame:
    """Report unavailability not announced by day-ahead gate closure, per group and day."""
    return plants.compute_unannounced_shortfall(Tables(spark, folder))


def capacity_weighted_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Report hourly group availability weighted by plant capacity."""
    tables = Tables(spark, folder)
    return plants.compute_weighted_availability(
        tables.planned_series, tables.raw_series
    )


def curtailment_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the periods in which a forecast exceeds the grid limit, and the excess energy."""
    tables = Tables(spark, folder)
    forecasts = get_day_ahead_forecasts(tables.forecasts, [MEDIAN])
    return plants.find_curtailment_periods(
        forecasts, compute_group_grid_limit(tables.planned_series)
    )


def capacity_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store hourly capacity as a history table with one row per change."""
    history = plants.build_capacity_history(
        compute_point_capacity(Tables(spark, folder).raw_series)
    )
    return write_and_reload(history, new_scratch_folder(spark, "capacity-history"))


def local_day_production(spark: SparkSession, folder: str) -> DataFrame:
    """Report production and capacity factor per group and local market day."""
    return plants.aggregate_production_by_local_day(Tables(spark, folder))


def approx_power_duration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each group's duration curve of telemetry power."""
    return plants.compute_duration_curves(Tables(spark, folder).raw_series)


def outage_merged_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all outages ever announced for each meter point into non-overlapping periods."""
    return outages.merge_outage_periods(_load_point_events(spark, folder))


def outage_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """List the versions of each outage plan with their lead times and schedule changes."""
    return outages.build_version_history(Tables(spark, folder).outage_events)


def outage_effective_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Build each meter point's availability timeline from the latest announcements."""
    return outages.build_effective_timeline(_load_point_events(spark, folder))


def concurrent_outage_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each group's peak number of concurrent point outages and total time with any outage."""
    timeline = outage_effective_timeline(spark, folder)
    return outages.compute_peak_concurrency(
        timeline, Tables(spark, folder).meter_points
    )


def approx_revised_points(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate from stored daily sketches how many points had outage plans filed or revised."""
    sketches = outages.build_daily_revision_sketches(_load_point_events(spark, folder))
    return outages.estimate_revised_points(
        write_and_reload(sketches, new_scratch_folder(spark, "revision-sketches"))
    )


def _load_point_events(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return point_events(tables.outage_events, tables.series_definitions)
