"""Input, output and log locations for scheduled runs.

An environment, such as "test", is configured by Spark properties under `spark.gatecast.<name>.`:

    input       directory containing the Parquet tables
    output      directory for the result table and the logs
    jdbc.url    optional: a database that holds the flat tables and the result table instead
    jdbc.*      additional JDBC properties, such as user and password
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from gatecast.jobs.publish import result_table
from gatecast.jobs.runlog import RunLog
from gatecast.jobs.scheduled import Results
from gatecast.sources.database import Database, DatabaseResults, DatabaseTables
from gatecast.sources.tables import Tables

RESULT_TABLE = "evaluation"


@dataclass(frozen=True)
class Environment:
    """The input tables, result table and run log used by scheduled runs."""

    tables: Tables
    results: Results
    run_log: RunLog

    @classmethod
    def in_folders(cls, spark: SparkSession, input_dir: str, output_dir: str) -> Self:
        """Create an environment backed entirely by Parquet and JSON files."""
        results = result_table(spark, f"{output_dir}/{RESULT_TABLE}")
        return cls(
            Tables(spark, input_dir), results, RunLog(spark, f"{output_dir}/log")
        )

    @classmethod
    def in_database(cls, database: Database, input_dir: str, output_dir: str) -> Self:
        """Use a database for the flat tables and the result table (created on the first run)."""
        spark = database.spark
        results = DatabaseResults(database, RESULT_TABLE)
        return cls(
            DatabaseTables(spark, input_dir, database),
            results,
            RunLog(spark, f"{output_dir}/log"),
        )

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str) -> Self:
        """Create the named environment from the Spark session configuration."""
        prefix = f"spark.gatecast.{name}"
        paths = spark.conf.get(f"{prefix}.input"), spark.conf.get(f"{prefix}.output")
        jdbc_options = {
            key.removeprefix(f"{prefix}.jdbc."): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(f"{prefix}.jdbc.")
        }
        if not jdbc_options:
            return cls.in_folders(spark, *paths)
        return cls.in_database(
            Database(spark, jdbc_options.pop("url"), jdbc_options), *paths
        )
