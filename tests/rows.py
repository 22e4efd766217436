"""Builders for small test input tables. Times are given as hour offsets from `START`."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatecast.sources import schemas

START = datetime(2024, 3, 25, tzinfo=UTC)
HOUR_MS = 3_600_000


def at_hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def spelled(instant: datetime) -> str:
    return instant.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Document and event IDs default to the 1-based row number."""
    for name, schema in schemas.TABLES.items():
        indexed_rows = enumerate(rows_by_table.get(name, []), start=1)
        rows_with_ids = [{"doc_id": n, "event_id": n} | row for n, row in indexed_rows]
        table = pa.Table.from_pylist(
            rows_with_ids, to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, converting timestamps to hour offsets from `START`."""
    records = df.select(*columns or "*").toArrow().to_pylist()
    rows = [tuple(map(_to_hour_offset, record.values())) for record in records]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def forecast(hour: float, value: float | None, **fields) -> dict:
    values = dict.fromkeys(["v_at", "v_iint2", "v_iint3", "v_iint4", "v_baf"], value)
    return {"id_fg": 1, "ts_h": at_hour(hour), "id_pr": 1, "id_ft": 3} | values | fields


def make_hourly_forecasts(
    values: Iterable[float | None], start: int = 0, **fields
) -> list[dict]:
    return [forecast(hour, value, **fields) for hour, value in enumerate(values, start)]


def make_document(id_mt: int, hours: list[list], **fields) -> dict:
    """Build a document from per-hour slot values. Day-ahead gate closure defaults to noon."""
    vals = {
        "v": [{"v": [{"v": value, "m": START} for value in slots]} for slots in hours]
    }
    time_fields = {
        "ts": START,
        "gr": 15,
        "lat_fg": 12 * HOUR_MS,
        "offset_ms": 0,
        "last_m": at_hour(24),
    }
    return {"id_fg": 1, "id_mp": 1, "id_mt": id_mt, "vals": vals} | time_fields | fields


def make_meter_document(hours: list[list], **fields) -> dict:
    return make_document(
        2, [[{"v": value} for value in slots] for slots in hours], **fields
    )


def make_hourly_meter_document(kwh: Iterable[float | None], **fields) -> dict:
    """Build a meter document with one slot per hour."""
    return make_meter_document([[value] for value in kwh], **fields)


def point(id_mp: int, **fields) -> dict:
    return {"id_mp": id_mp, "id_fg": 1, "id_status": 1} | fields


def price(
    price_id: int,
    hour: float,
    short_price: float | None,
    published: float = 30,
    **fields,
) -> dict:
    """Build a price row. The day-ahead price defaults to 50 and the long-position price to 20."""
    prices = {"price_day_ahead": 50, "price_short": short_price, "price_long": 20}
    metadata = {
        "price_id": price_id,
        "country": "es",
        "ts_h": at_hour(hour),
        "published_at": at_hour(published),
    }
    return metadata | prices | fields


def event(
    start: float, end: float, pct: float | None, filed: float = -100, **fields
) -> dict:
    """Build an outage event. It has no reference window unless `fields` provides one."""
    outage = {
        "start_validity": at_hour(start),
        "end_validity": at_hour(end),
        "pct": pct,
    }
    return {"id_series": 1, "modified": at_hour(filed)} | outage | fields


def window(start: float, end: float) -> dict:
    return {"start_reference": at_hour(start), "end_reference": at_hour(end)}


def make_master_data(*point_ids: int) -> dict[str, list[dict]]:
    """Build active, always-valid meter points, each with an outage series that shares its ID."""
    validity = {"start_validity": at_hour(-9999), "end_validity": at_hour(9999)}
    return {
        "meter_points": [point(n) for n in point_ids],
        "series_definitions": [
            {"id_series": n, "id_mp": n, "id_mt": 11} for n in point_ids
        ],
        "meter_point_details": [{"id_mp": n} | validity for n in point_ids],
    }


def make_message_body(
    kwh: list[float | None], day_start: float = 0, last_m: float = 24, **fields
) -> str:
    """Build the JSON body of a synthetic broker message with one slot per hour."""
    modified_at = {"$date": spelled(at_hour(last_m))}
    values = {"v": [{"v": [{"v": {"v": value}, "m": modified_at}]} for value in kwh]}
    data = {
        "idFG": 1,
        "idMP": 1,
        "idMT": 2,
        "ts": {"$date": spelled(at_hour(day_start))},
        "lastM": modified_at,
    }
    return json.dumps({"data": {"values": values} | data | fields})


def message(message_id: int, body: str | None, published: float = 25) -> dict:
    return {"message_id": message_id, "published_at": at_hour(published), "body": body}


def make_job_args(
    start: float, end: float, since: float = 0, *flags: str | None
) -> list[str | None]:
    """Build scheduler arguments for an hour range. The document range starts one day earlier."""
    hour_range = (at_hour(start), at_hour(end))
    document_range = (at_hour(start - 24), at_hour(end))
    unused_args = ["-"] * 3
    launch_args = ["nightly", "test", "local", "client"]
    return [
        *launch_args,
        *map(spelled, hour_range + document_range),
        *unused_args,
        spelled(at_hour(since)),
        *flags,
    ]


def _to_hour_offset(value: object) -> object:
    return (
        (value - START) / timedelta(hours=1) if isinstance(value, datetime) else value
    )
