"""Backfill history in weekly batches, so an interruption loses at most one batch."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.functions.instants import utc_day, utc_hour
from gatecast.functions.ranges import TimeRange
from gatecast.jobs.publish import evaluation_tasks, result_table
from gatecast.operators.hoursets import aggregate_by_day, has_hour
from gatecast.operators.joins import join_copartitioned
from gatecast.plans import conditions
from gatecast.plans.evaluation import load_metered_hours, score_forecasts
from gatecast.plans.forecasts import filter_median_forecasts
from gatecast.sources import files
from gatecast.sources.tables import Tables
from gatecast.sources.versioned import DailyTable

_HOURLY_SCHEMA = f"{conditions.SCHEMA}, v_metered double"


class Backfill:
    """One attempt of a resumable backfill with state under `path`. Weeks are keyed by Monday.

    Documents and outages span week boundaries, so the first attempt computes and persists the
    hourly group values once. Only the forecasts, which make up most of the data, are batched.
    """

    def __init__(self, tables: Tables, path: str, attempt: int = 1) -> None:
        self._tables = tables
        self._attempt = attempt
        self._finished = f"{path}/finished"
        self._hours = DailyTable(
            tables.spark, f"{path}/hours", _HOURLY_SCHEMA, bulk=True
        )
        self.results = result_table(tables.spark, f"{path}/results", "attempt int")

    def run(self) -> None:
        """Publish all pending weeks."""
        for week in self.pending_weeks():
            self.write(week)
            self.mark_finished(week)

    def pending_weeks(self) -> list[date]:
        """Return the unfinished weeks that have data, in chronological order."""
        if not self._hours.version():
            with evaluation_tasks(self._tables):
                self._hours.fill_once(self._forecast_hours)
        days = map(date.fromisoformat, self._hours.partitions())
        finished_weeks = map(
            date.fromisoformat, files.list_names(self._tables.spark, self._finished)
        )
        return sorted(
            {day - timedelta(days=day.weekday()) for day in days} - set(finished_weeks)
        )

    def write(self, week: date) -> None:
        """Publish a pending week, overwriting any output for it from an earlier attempt."""
        period = TimeRange.of_days(week, week + timedelta(days=6))
        forecasts = self._tables.forecasts.where(period.contains("ts_h"))
        scored_df = score_forecasts(forecasts, self._hours.read_range(period))
        self.results.replace_range(
            period, scored_df.withColumn("attempt", F.lit(self._attempt))
        )

    def mark_finished(self, week: date) -> None:
        """Write a completion marker so that later attempts skip the week."""
        marker_text = f"attempt {self._attempt}\n"
        files.create_text(self._tables.spark, f"{self._finished}/{week}", marker_text)

    def control_totals(self) -> DataFrame:
        """Return control totals per day and attempt for reconciling the result table."""
        return (
            self.results.read()
            .groupBy(utc_day("ts_h").alias("utc_day"), "attempt")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("id_fg").alias("n_groups"),
                F.sum("abserror_da").alias("sum_abserror_da"),
            )
        )

    def _forecast_hours(self) -> DataFrame:
        coverage_df = aggregate_by_day(
            filter_median_forecasts(self._tables.forecasts), ["id_fg"]
        )
        hourly_df = join_copartitioned(
            [load_metered_hours(self._tables), coverage_df],
            ["id_fg", "origin"],
            "inner",
        )
        return hourly_df.withColumn("hour_of_day", utc_hour("ts_h")).where(
            has_hour("hours")
        )
