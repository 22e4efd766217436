"""Tests for the operators used by scheduled runs, which avoid shuffling new and retained rows."""

import logging

import pytest
from gatecast.operators import sizing
from gatecast.operators.hoursets import hourly_sums
from gatecast.operators.joins import join_hourly
from tests.rows import at_hour, collect_sorted


@pytest.mark.parametrize("how", ["left", "full", "semi"])
def test_sum_and_join_results_match_for_daily_and_hourly_partitioning(spark, how):
    def build_sums(hours, name, by_day):
        rows = [
            (key, at_hour(hour), hour or None)
            for key in (1, None)
            for hour in map(float, hours)
        ]
        readings_df = spark.createDataFrame(rows, "id int, ts_h timestamp, v double")
        return hourly_sums(readings_df, ["id"], "v", name, by_day=by_day)

    sides = {
        "a": [-500_000.25, -1, 0, 0.5, 1, 1, 23, 24],
        "b": [-500_000.25, 0, 1, 1.5, 24, 25],
    }
    daily_dfs, hourly_dfs = (
        [build_sums(sides[name], name, by_day) for name in sides]
        for by_day in (True, False)
    )
    expected_df = hourly_dfs[0].join(hourly_dfs[1], ["id", "ts_h"], how)
    assert collect_sorted(
        join_hourly(daily_dfs, ["id"], how), *expected_df.columns
    ) == collect_sorted(expected_df)


def test_bounded_tasks_sets_and_restores_spark_conf(spark, tables, monkeypatch):
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1MB")
    df = session.read.parquet(*tables.forecasts.inputFiles())
    original_conf = session.conf.getAll
    with pytest.raises(OSError), sizing.bounded_tasks(df):
        conf_overrides = dict(session.conf.getAll.items() - original_conf.items())
        raise OSError("made-up failure")
    assert conf_overrides == {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(sizing.MAX_TASK_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            sizing.estimate_task_count(df)
        ),
    }
    assert session.conf.getAll == original_conf
