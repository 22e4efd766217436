"""Tests for how streaming jobs handle late batches, replayed batches and mid-batch crashes."""

import pytest
from gatecast.sources.versioned import VersionedTable
from gatecast.streaming.outages import DayAheadAvailability
from tests.rows import (
    at_hour,
    make_document,
    event,
    forecast,
    collect_sorted,
    make_master_data,
    window,
)


class SimulatedFailure(Exception):
    """A made-up failure."""


@pytest.fixture
def crash_after_each_write(monkeypatch):
    """Crash the job each time it commits a new batch to one of its tables."""
    original_write = VersionedTable.replace_partitions

    def write_and_crash(table, partitions, rows, batch=None):
        is_new_batch = batch is not None and not table.has_batch(batch)
        original_write(table, partitions, rows, batch)
        if is_new_batch:
            raise SimulatedFailure

    monkeypatch.setattr(VersionedTable, "replace_partitions", write_and_crash)


def test_later_event_retracts_earlier_matches_for_same_plan(make_tables, tmp_path):
    tables = make_tables(
        planned_series=[make_document(9, [[100]] * 24)],
        outage_events=[
            event(4, 5, 50, **window(0, 6)),
            event(1, 2, 0, filed=9, **window(0, 6)),
        ],
        **make_master_data(1),
    )
    job = DayAheadAvailability(tables, str(tmp_path))
    job.apply(tables.outage_events.where("event_id = 1"), 0)
    assert collect_sorted(job.result(), "ts_h") == [(hour,) for hour in range(7)]
    job.apply(tables.outage_events.where("event_id = 2"), 1)
    assert collect_sorted(job.result(), "ts_h", "availability") == [
        (0, 50),
        (4, 50),
        (5, 50),
        (6, 50),
    ]
