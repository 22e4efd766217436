"""Export text files for downstream systems. Each export reads back and returns its output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import GROUP_LEVEL, METERED_ENERGY
from gatecast.functions.instants import utc_day, utc_hour, utc_midnight
from gatecast.functions.ranges import TimeRange
from gatecast.operators.documents import all_slots, with_reading_totals
from gatecast.operators.hoursets import hourly_list
from gatecast.sources import schemas, text

_GROUP_DOCUMENTS_SCHEMA = f"""
    id_fg bigint, id_mp bigint, id_mt int, ts timestamp, gr int,
    vals {schemas.nested_values_type("v: struct<v: double>")}
"""


def export_forecasts(forecasts: DataFrame, period: TimeRange, path: str) -> DataFrame:
    """Write the forecasts in a time range as CSV, partitioned by UTC day."""
    export_df = forecasts.where(period.contains("ts_h")).withColumn(
        "utc_day", utc_day("ts_h")
    )
    export_df.hint("rebalance", "utc_day").write.partitionBy("utc_day").options(
        **text.CSV_OPTIONS
    ).csv(path)
    reader = forecasts.sparkSession.read.schema(schemas.FORECASTS).options(
        **text.CSV_OPTIONS
    )
    return reader.csv(path, mode="FAILFAST", enforceSchema=False).drop("utc_day")


def export_group_documents(production: DataFrame, path: str) -> DataFrame:
    """Write production as JSON: one meter document per group and day, with hourly slots."""
    slots_expr = (
        "transform(hourly, kwh -> struct(array(struct(struct(kwh AS v) AS v)) AS v))"
    )
    documents = (
        production.withColumn("hour_of_day", utc_hour("ts_h"))
        .groupBy("id_fg", utc_midnight("ts_h").alias("ts"))
        .agg(hourly_list(F.sum, "v_metered").alias("hourly"))
        .selectExpr(
            "id_fg",
            f"{GROUP_LEVEL} AS id_mp",
            f"{METERED_ENERGY} AS id_mt",
            "ts",
            "60 AS gr",
            f"struct({slots_expr} AS v) AS vals",
        )
    )
    documents.write.options(**text.JSON_OPTIONS).json(path, ignoreNullFields=False)
    reader = production.sparkSession.read.schema(_GROUP_DOCUMENTS_SCHEMA).options(
        **text.JSON_OPTIONS
    )
    return reader.json(path, mode="FAILFAST")


def hourly_totals(group_documents: DataFrame) -> DataFrame:
    """Flatten each group document to an array of 24 hourly values, with their count and sum."""
    return with_reading_totals(group_documents).select(
        "id_fg",
        "ts",
        all_slots()["v"]["v"].alias("hourly"),
        F.col("n_values").cast("int").alias("n_hours"),
        "total_kwh",
    )
