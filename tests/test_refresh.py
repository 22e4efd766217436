"""Test that long-running jobs pick up corrections and changes to their non-streaming inputs."""

from datetime import date
from pathlib import Path

import pytest
from gatecast.sources.schemas import TABLES
from gatecast.streaming.outages import DayAheadAvailability
from tests.rows import (
    at_hour,
    make_document,
    event,
    forecast,
    collect_sorted,
    make_master_data,
    message,
    make_hourly_meter_document,
    write_tables,
)

SECOND_DAY = date(2024, 3, 26)
BASE_TABLES = {
    "metered_series": [
        make_hourly_meter_document([30]),
        make_hourly_meter_document([60], ts=at_hour(24)),
    ],
    "forecasts": [forecast(0, 100), forecast(24, 100)],
    **make_master_data(1),
}
# Adds availability and capacity documents, an outage and a grid limit for the second day.
EXTENDED_TABLES = BASE_TABLES | {
    "planned_series": [
        make_document(9, [[100]], ts=at_hour(24)),
        make_document(10, [[40]], ts=at_hour(24)),
    ],
    "raw_series": [make_document(16, [[200]], ts=at_hour(24))],
    "outage_events": [event(24, 30, 50)],
}


@pytest.fixture
def tables(make_tables):
    return make_tables(**BASE_TABLES)


def test_refresh_applies_previously_ingested_outages_to_new_day(make_tables, tmp_path):
    tables = make_tables(
        outage_events=EXTENDED_TABLES["outage_events"], **make_master_data(1)
    )
    job = DayAheadAvailability(tables, str(tmp_path))
    job.apply(tables.outage_events, 0)
    write_tables(Path(tables.folder), EXTENDED_TABLES)
    job.refresh(SECOND_DAY)
    assert collect_sorted(job.result(), "ts_h", "availability") == [(24, 50)]
