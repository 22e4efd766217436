"""Query entry points that run each stage of the evaluation against a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.domain import NO_TIMING_QUIRKS
from gatecast.functions.ranges import utc
from gatecast.plans import (
    availability,
    capacity,
    conditions,
    evaluation,
    forecasts,
    gates,
    metered,
    outages,
    points,
    series,
    spine,
)
from gatecast.sources.tables import Tables

CHANGED_SINCE = utc(2024, 3, 30)


def raw_series_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten raw documents into timestamped values using each document's granularity."""
    return series.explode_raw_slots(Tables(spark, folder).raw_series)


def grid_limit_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten grid-limit documents into slots spaced evenly within each hour."""
    return series.explode_grid_limit_slots(Tables(spark, folder).stamped_planned_series)


def metered_changed_slots(
    spark: SparkSession, folder: str, since: datetime = CHANGED_SINCE
) -> DataFrame:
    """Incrementally read meter values from documents modified since the given timestamp."""
    return metered.get_changed_slots(Tables(spark, folder).metered_series, since)


def metered_point_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deduplicated hourly series per meter point, keeping the latest reading."""
    return metered.get_latest_readings(Tables(spark, folder).stamped_metered_series)


def metered_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly production of each group's active meter points."""
    return metered.load_group_production(Tables(spark, folder))


def capacity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the installed capacity per meter point and hour."""
    return capacity.compute_point_capacity(Tables(spark, folder).raw_series)


def capacity_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly installed capacity of each group's valid meter points."""
    return capacity.load_group_capacity(Tables(spark, folder))


def availability_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual availability per group and hour."""
    return series.compute_actual_availability(Tables(spark, folder).planned_series)


def grid_limit_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each group's hourly feed-in limit and its last-modified timestamp."""
    planned = Tables(spark, folder).stamped_planned_series
    return series.compute_group_grid_limit(planned, F.max("m").alias("modified"))


def group_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct combinations of country, client and class in each group."""
    return points.get_group_labels(Tables(spark, folder).meter_points)


def availability_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Return every reported meter point hour with its gate closure times."""
    return spine.build_hourly_closures(Tables(spark, folder).planned_series)


def outage_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Return each outage event with its meter point and its plan's overall time range."""
    tables = Tables(spark, folder)
    return outages.build_outage_envelopes(
        tables.outage_events, tables.series_definitions
    )


def outage_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Join meter point hours to the outage events that may apply to them."""
    reported_days = spine.build_reported_days(Tables(spark, folder).planned_series)
    return outages.find_candidate_events(reported_days, outage_envelope(spark, folder))


def asof_point_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest outage announcement as of each gate closure, per meter point and hour."""
    reported_days = spine.build_reported_days(Tables(spark, folder).planned_series)
    return gates.compute_asof_point_availability(
        reported_days, outage_envelope(spark, folder)
    )


def gate_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the availability per group and hour as of each gate closure."""
    return gates.unpivot_gates(
        availability.load_gate_availability(Tables(spark, folder))
    )


def availability_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the availability at all six gates into columns alongside the actual availability."""
    asof_availability = availability.load_gate_availability(Tables(spark, folder))
    return availability.pivot_gates(
        asof_availability, availability_actual(spark, folder)
    )


def session_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the availability curves for markets with one to four trading sessions a day."""
    return availability.load_market_availability(Tables(spark, folder))


def forecast_adjust(spark: SparkSession, folder: str) -> DataFrame:
    """Scale median forecasts by each market's availability as of gate closure."""
    tables = Tables(spark, folder)
    return forecasts.adjust_forecasts(
        tables.forecasts, availability.load_market_availability(tables)
    )


def grid_limit_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Return tradable volumes (adjusted forecasts capped at the grid limit) and group capacity."""
    tables = Tables(spark, folder)
    return forecasts.compute_tradable_forecasts(
        tables.forecasts, conditions.load_conditions(tables)
    )


def day_ahead_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join each provider's unadjusted day-ahead forecast to the metered production."""
    return forecasts.load_forecast_pairs(Tables(spark, folder))


def consensus_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the agreement between provider forecasts per group and hour."""
    return forecasts.compute_consensus(Tables(spark, folder).forecasts)


def evaluation_corrected_clocks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the evaluation with availability and sub-hourly readings assigned to the correct hour."""
    return evaluation.evaluate(Tables(spark, folder), NO_TIMING_QUIRKS)
