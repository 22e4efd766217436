"""Test that incremental reads and writes scale with the batch rather than the stored data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gatecast.sources.versioned import VersionedTable
from gatecast.streaming.feed import FeedHealth, FeedRevisions
from gatecast.streaming.outages import DayAheadAvailability
from tests.rows import (
    at_hour,
    make_document,
    event,
    make_hourly_forecasts,
    make_master_data,
    message,
    make_message_body,
    make_hourly_meter_document,
)

GROUPS = range(1, 1001)


@pytest.fixture(scope="module")
def tables(make_tables):
    """Build one day of data for 1,000 groups. The last document and message are late arrivals for group 1."""
    bodies = [make_message_body([30] * 24, last_m=30, idFG=n, idMP=n) for n in GROUPS]
    bodies.append(make_message_body([9] * 24, last_m=40))
    return make_tables(
        forecasts=[
            row for n in GROUPS for row in make_hourly_forecasts([10] * 24, id_fg=n)
        ],
        metered_series=[
            make_hourly_meter_document([20] * 24, id_fg=n, id_mp=n)
            for n in (*GROUPS, 1)
        ],
        planned_series=[
            make_document(10, [[10]] * 24, id_fg=n, id_mp=n) for n in GROUPS
        ],
        metered_feed=[message(n, body) for n, body in enumerate(bodies, 1)],
        **make_master_data(*GROUPS),
    )


def count_parquet_rows(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


@pytest.mark.parametrize(
    "job_type, source, rows_written",
    [
        (FeedRevisions, lambda t: t.metered_feed, 1 + 1),
        (FeedHealth, lambda t: t.metered_feed, 1 + 6),
    ],
)
def test_late_document_writes_only_affected_rows(
    tables, tmp_path, job_type, source, rows_written
):
    job = job_type(tables, str(tmp_path))
    source_df = source(tables)
    is_late = f"{'doc_id' if 'doc_id' in source_df.columns else 'message_id'} <=> {len(GROUPS) + 1}"
    job.apply(source_df.where(f"NOT {is_late}"), 0)
    initial_count = count_parquet_rows(tmp_path)
    job.apply(source_df.where(is_late), 1)
    assert (
        initial_count >= len(GROUPS)
        and count_parquet_rows(tmp_path) - initial_count == rows_written
    )


def test_reads_only_day_partitions_overlapping_events(
    make_tables, tmp_path, monkeypatch
):
    tables = make_tables(
        planned_series=[
            make_document(9, [[100]] * 24, ts=at_hour(24 * day)) for day in range(6)
        ],
        outage_events=[event(25, 26, 50), event(97, 98, 0)],
        **make_master_data(1),
    )
    original_read = VersionedTable.read
    scanned_partitions = set()

    def spy_read(table, partitions=None):
        df = original_read(table, partitions)
        scanned_partitions.update(
            Path(file).parent.name for file in df.inputFiles() if "/days/" in file
        )
        return df

    monkeypatch.setattr(VersionedTable, "read", spy_read)
    DayAheadAvailability(tables, str(tmp_path)).apply(tables.outage_events, 0)
    assert scanned_partitions == {"part=2024-03-26", "part=2024-03-29"}
