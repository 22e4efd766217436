"""Batch jobs exposed as queries over a data directory.

Each query starts in a new directory under `spark.checkpoint.dir`, simulates a typical job
lifecycle, including reruns and interruptions, and returns the final persisted output.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.domain import TimingQuirks
from gatecast.functions.ranges import TimeRange, utc
from gatecast.jobs import exports, requests
from gatecast.jobs.backfill import Backfill
from gatecast.jobs.environment import Environment
from gatecast.operators.joins import filter_hot_keys
from gatecast.plans.conditions import with_conditions
from gatecast.plans.evaluation import score_forecasts
from gatecast.plans.forecasts import count_daily_forecasts
from gatecast.plans.metered import load_group_production, production_as_of
from gatecast.sources.schemas import DOCUMENT_TABLES
from gatecast.sources.tables import Tables
from gatecast.sources.workspace import new_scratch_folder, materialize

FIRST_PUBLICATION = utc(2024, 4, 1)
REPUBLISHED_PERIOD = TimeRange(utc(2024, 3, 27, 6), utc(2024, 4, 3, 18))
LOAD_DEADLINES = (utc(2024, 3, 28), utc(2024, 4, 4))
ARRIVAL_TIME_COLUMNS = {
    **dict.fromkeys(DOCUMENT_TABLES, "last_m"),
    "outage_events": "modified",
    "forecasts": "ts_h",
}


def evaluation_entry_point(spark: SparkSession, folder: str) -> DataFrame:
    """Process the queued scheduler requests and return the run log."""
    environment = Environment.in_folders(
        spark, folder, new_scratch_folder(spark, "requests")
    )
    requests.handle_queue(environment)
    return environment.run_log.runs().drop("started", "ended")


def evaluation_backfill_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt and resume a weekly backfill, and return daily control totals.

    Simulates the worst case: a failure after a week is written but before it is marked finished.
    """
    tables = Tables(spark, folder)
    path = new_scratch_folder(spark, "backfill")
    interrupted = Backfill(tables, path, attempt=1)
    for weeks_done, week in enumerate(interrupted.pending_weeks()):
        interrupted.write(week)
        if weeks_done == 1:
            break
        interrupted.mark_finished(week)

    resumed = Backfill(tables, path, attempt=2)
    resumed.run()
    return resumed.control_totals()


def forecast_range_extract(
    spark: SparkSession,
    folder: str,
    start: str = "2024-03-20T06:00:00.750Z",
    end: str = "2024-04-05T18:00:00.000Z",
) -> DataFrame:
    """Export forecasts between two timestamps, truncated to seconds, as daily CSV files."""
    period = TimeRange.parse(start, end).whole_seconds()
    path = new_scratch_folder(spark, "forecast-extract")
    return exports.export_forecasts(Tables(spark, folder).forecasts, period, path)


def metered_group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Export hourly group production as one nested JSON document per group and day."""
    production = load_group_production(Tables(spark, folder))
    path = new_scratch_folder(spark, "group-documents")
    return exports.hourly_totals(exports.export_group_documents(production, path))


def _assign_load_number(timestamp_col: str, deadlines: tuple[datetime, ...]) -> Column:
    """Assign each row to the first load whose deadline it meets, or else to an extra final load."""
    load_cases = (
        F.when(F.col(timestamp_col) < deadline, load)
        for load, deadline in enumerate(deadlines, start=1)
    )
    return F.coalesce(*load_cases, F.lit(len(deadlines) + 1))


def _load_numbers_with_replay(deadlines: tuple[datetime, ...]) -> list[int]:
    """Return the load numbers, repeating the last one to simulate a replay."""
    return [*range(1, len(deadlines) + 2), len(deadlines) + 1]
