"""Test scheduled runs, run logging, restarts and exports."""

import logging
from datetime import date
from pathlib import Path

import pytest

from gatecast import cli
from gatecast.functions.ranges import TimeRange
from gatecast.jobs import exports, queries, requests
from gatecast.jobs.backfill import Backfill
from gatecast.jobs.environment import Environment
from tests.compare import assert_same_rows
from tests.rows import (
    make_job_args,
    at_hour,
    forecast,
    collect_sorted,
    make_master_data,
    make_meter_document,
)


@pytest.fixture(scope="module")
def tables(make_tables):
    """Build two days of forecasts with one duplicate row and late-arriving meter data for day two."""
    request_args = [
        make_job_args(0, 47),
        make_job_args(0, 47)[:11],
        make_job_args(10 + 0.75 / 3600, 35, 100, "TRUE"),
        [*make_job_args(0, 47)[:11], "2024-02-30T00:00:00.000Z", "1"],
        [],
        make_job_args(40, 35, 0, None),
        [None] * 4 + ["0001-01-01T00:00:00.000Z", "9999-12-31T23:59:59.999Z"] * 4,
    ]
    return make_tables(
        forecasts=[forecast(hour, 10) for hour in (0, *range(48))],
        metered_series=[
            make_meter_document([[4]] * 24),
            make_meter_document([[4]] * 24, ts=at_hour(24), last_m=at_hour(100)),
        ],
        job_requests=[
            {"request_id": n, "args": args} for n, args in enumerate(request_args, 1)
        ][::-1],
        **make_master_data(1),
    )


def test_requests_are_handled_in_order_and_logged(spark, tables, caplog):
    with caplog.at_level(logging.INFO, "gatecast"):
        runs_df = queries.evaluation_entry_point(spark, tables.folder)
    assert collect_sorted(runs_df.drop("error_text")) == [
        (1, "nightly", False, "ok", 0, 48, 48),
        (2, "nightly", False, "failed", 0, 0, 48),
        (3, "nightly", True, "ok", 24, 12, 36),
        (4, "nightly", True, "failed", 0, 0, 36),
        (5, None, False, "failed", 0, 0, 36),
        (6, "nightly", False, "ok", 0, 0, 36),
        (7, None, False, "ok", 36, 0, 0),
    ]
    assert collect_sorted(runs_df.where("error_text != ''"), "request_id") == [
        (2,),
        (4,),
        (5,),
    ]
    assert "26 forecasts, 26 of them medians" in caplog.messages
    assert "26 forecasts adjusted, 26 capped" in caplog.messages
    assert caplog.text.count("Row(") == 10


def test_failure_is_logged_and_reraised(spark, tmp_path, monkeypatch):
    environment = Environment.in_folders(
        spark, f"{tmp_path}/input", f"{tmp_path}/output"
    )

    def failing_run(*_):
        assert collect_sorted(environment.run_log.runs(), "status", "ended") == [
            ("running", None)
        ]
        raise OSError("made-up failure")

    monkeypatch.setattr(requests, "run", failing_run)
    with pytest.raises(OSError):
        requests.handle_request(environment, 7, make_job_args(0, 5))
    assert collect_sorted(
        environment.run_log.runs().where("ended >= started"), "status"
    ) == [("failed",)]
    assert collect_sorted(environment.run_log.errors(), "request_id", "message") == [
        (7, "made-up failure")
    ]


def test_cli_runs_evaluation_in_named_environment(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    spark.conf.set("spark.gatecast.test.input", tables.folder)
    spark.conf.set("spark.gatecast.test.output", str(tmp_path))
    cli.main(["evaluate", *make_job_args(3, 5)])
    with pytest.raises(requests.InvalidRequest):
        cli.main(["evaluate", "nightly", "test"])

    environment = Environment.from_settings(spark, "test")
    assert collect_sorted(environment.results.read(), "ts_h", "error_da") == [
        (3, 6),
        (4, 6),
        (5, 6),
    ]
    assert collect_sorted(environment.run_log.runs(), "status") == [
        ("failed",),
        ("ok",),
    ]


def test_cli_lists_queries_and_writes_results(
    spark, tables, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["list"])
    assert "forecast_conflicts" in capsys.readouterr().out
    cli.main(
        ["query", "forecast_conflicts", tables.folder, "--output", f"{tmp_path}/out"]
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out"), "ts_h", "n_rows") == [
        (0, 2)
    ]


def test_restarted_backfill_skips_weeks_marked_finished(make_tables, tmp_path):
    hours = [0, 167, 168, 600]
    tables = make_tables(
        forecasts=[forecast(hour, 10) for hour in hours],
        metered_series=[
            make_meter_document([[4]], ts=at_hour(hour)) for hour in (-5, *hours)
        ],
        **make_master_data(1),
    )
    first_attempt = Backfill(tables, str(tmp_path), attempt=1)
    weeks = first_attempt.pending_weeks()
    assert weeks == [date(2024, 3, 25), date(2024, 4, 1), date(2024, 4, 15)]
    first_attempt.write(weeks[0])
    first_attempt.mark_finished(weeks[0])
    first_attempt.write(weeks[1])

    second_attempt = Backfill(tables, str(tmp_path), attempt=2)
    second_attempt.run()
    attempts = collect_sorted(second_attempt.results.read(), "ts_h", "attempt")
    assert attempts == [(0, 1), (167, 1), (168, 2), (600, 2)]
    assert second_attempt.pending_weeks() == []


def test_csv_export_preserves_precision(make_tables, tmp_path):
    values = [0.1 + 0.2, 1e-300, -1.7976931348623157e308, None, None]
    rows = [forecast(23.999999999, value, id_pr=None) for value in values] + [
        forecast(24, 1)
    ]
    forecasts_df = make_tables(forecasts=rows).forecasts
    exported_df = exports.export_forecasts(
        forecasts_df, TimeRange(at_hour(0), at_hour(24)), f"{tmp_path}/out"
    )
    assert collect_sorted(exported_df) == collect_sorted(forecasts_df)
    assert_same_rows(exported_df, forecasts_df)

    csv_files = list(Path(tmp_path, "out").glob("*/*.csv"))
    assert {file.parent.name for file in csv_files} == {
        "utc_day=2024-03-25",
        "utc_day=2024-03-26",
    }
    assert all(file.read_text().startswith("id_fg,ts_h,") for file in csv_files)


def test_extract_rejects_malformed_parameters(spark, tables):
    with pytest.raises(ValueError, match="not written like"):
        queries.forecast_range_extract(spark, tables.folder, start="25/03/2024")
