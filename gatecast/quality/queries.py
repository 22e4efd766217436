"""Query entry points that run the data quality checks against a data folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.functions.ranges import TimeRange, utc
from gatecast.plans.capacity import load_group_capacity
from gatecast.plans.metered import load_group_production, get_latest_readings
from gatecast.quality import blind_spots, deliveries, master_data, meters, shapes
from gatecast.sources.tables import Tables

REPORTING_PERIOD = TimeRange(utc(2024, 3, 18), utc(2024, 4, 7, 23))


def evaluation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count forecast rows by outcome: scored, or the reason for exclusion."""
    tables = Tables(spark, folder)
    return deliveries.compute_scoring_coverage(
        tables.forecasts, load_group_production(tables), load_group_capacity(tables)
    )


def forecast_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate forecasts, distinguishing exact duplicates from conflicting values."""
    return deliveries.find_duplicate_deliveries(Tables(spark, folder).forecasts)


def forecast_delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of hours for which an active feed delivered no day-ahead value."""
    return deliveries.find_missing_hours(Tables(spark, folder).forecasts)


def unserved_outage_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Report announced outage hours treated as available because no day-ahead gate covers them."""
    return blind_spots.find_unserved_outages(Tables(spark, folder))


def document_shape_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents with null headers, unexpected array sizes, no values or duplicate keys."""
    tables = Tables(spark, folder)
    violations = {
        "planned_series": shapes.validate_documents(tables.planned_series),
        "raw_series": shapes.validate_documents(tables.raw_series),
        "metered_series": shapes.validate_documents(
            tables.metered_series, slot_value="v.v"
        ),
    }
    tagged_dfs = (
        df.select(F.lit(name).alias("source_table"), "*")
        for name, df in violations.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def reference_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs in fact tables and documents that have no master row."""
    return master_data.find_orphan_ids(Tables(spark, folder))


def validity_overlaps_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find validity period overlaps and gaps that double-count or drop a meter point's capacity."""
    return master_data.find_overlaps_and_gaps(Tables(spark, folder).meter_point_details)


def linked_group_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups connected by reassigned meter points, which must be restated together."""
    tables = Tables(spark, folder)
    return master_data.find_connected_groups(tables.metered_series, tables.meter_points)


def metered_gaps(
    spark: SparkSession, folder: str, period: TimeRange = REPORTING_PERIOD
) -> DataFrame:
    """Find gaps in each active meter point's readings within the reporting period."""
    tables = Tables(spark, folder)
    return meters.find_reading_gaps(
        get_latest_readings(tables.stamped_metered_series), tables.meter_points, period
    )


def metered_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Report meter document delays per group, which determine the required lookback window."""
    return meters.compute_arrival_delays(Tables(spark, folder).metered_series)


def metered_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return each meter point's hourly series with short gaps interpolated."""
    return meters.interpolate_gaps(
        get_latest_readings(Tables(spark, folder).stamped_metered_series)
    )


def metered_flatlines(spark: SparkSession, folder: str) -> DataFrame:
    """Find potentially stuck meters that report the same positive value for several hours."""
    tables = Tables(spark, folder)
    return meters.find_flatlines(
        get_latest_readings(tables.stamped_metered_series), tables.raw_series
    )


def metered_telemetry_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile meter readings with plant telemetry, per meter point and day."""
    tables = Tables(spark, folder)
    return meters.compare_with_telemetry(
        get_latest_readings(tables.stamped_metered_series), tables.raw_series
    )
