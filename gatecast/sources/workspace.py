"""Scratch folders on storage shared by all executors."""

import tempfile
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Measurements are high-cardinality: dictionary encoding slows writes by a third and saves little.
PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_folder()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path on shared storage."""
    return f"{get_shared_folder(spark)}/gatecast/{prefix}-{uuid4().hex}"


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet table and read it back."""
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to shared storage to truncate its lineage. The result survives executor loss."""
    return write_and_reload(df, new_scratch_folder(df.sparkSession, prefix))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it schedules no tasks."""
    return spark.createDataFrame([], schema).where("false")


@cache
def _local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="gatecast-")).as_uri()
