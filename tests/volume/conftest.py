"""Fixtures that provide small input tables and capture the scans and shuffles of Parquet writes."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.rows import (
    make_job_args,
    at_hour,
    forecast,
    make_hourly_forecasts,
    make_master_data,
    message,
    make_message_body,
    make_hourly_meter_document,
)
from tests.volume.plans import Shuffle, get_scanned_tables, get_shuffles


@pytest.fixture(scope="session")
def tables(make_tables):
    return make_tables(
        forecasts=make_hourly_forecasts([10, 20]) * 2,
        metered_series=[make_hourly_meter_document([4, 5])],
        metered_feed=[message(1, make_message_body([7], last_m=30))],
        job_requests=[{"request_id": 1, "args": make_job_args(0, 5)}],
        **make_master_data(1),
    )


@pytest.fixture(scope="session")
def crowded_tables(make_tables):
    """Build skewed tables: 3,000 providers in hour 0, a null provider in hour 1, null keys and duplicates."""
    null_key_rows = [
        forecast(1, None, id_pr=None),
        forecast(0, 1, id_fg=None),
        forecast(0, 1, ts_h=None),
    ]
    return make_tables(
        forecasts=[forecast(0, 10, id_pr=id_pr) for id_pr in range(3000)]
        + null_key_rows * 2,
        metered_series=[
            make_hourly_meter_document([4, 5]),
            make_hourly_meter_document([2], last_m=at_hour(100)),
            make_hourly_meter_document([1], id_fg=None),
        ],
        **make_master_data(1),
    )


@pytest.fixture
def scans(monkeypatch) -> list[str]:
    captured = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **options):
        captured.extend(get_scanned_tables(writer._df))
        return original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured


@pytest.fixture
def shuffles(monkeypatch) -> list[Shuffle]:
    captured = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **options):
        captured.extend(get_shuffles(writer._df))
        return original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured
