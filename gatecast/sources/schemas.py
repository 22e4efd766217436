"""Declared schemas of the input tables."""

from collections.abc import Iterable

FORECASTS = """
    id_fg bigint, ts_h timestamp, hour_no int, id_pr bigint, id_ft int,
    v_at double, v_iint2 double, v_iint3 double, v_iint4 double, v_baf double
"""
OUTAGE_EVENTS = """
    event_id bigint, id_series bigint, start_validity timestamp, end_validity timestamp,
    pct double, start_reference timestamp, end_reference timestamp,
    created timestamp, modified timestamp, remark string
"""
SERIES_DEFINITIONS = "id_series bigint, id_mp bigint, id_mt int"
METER_POINTS = """
    id_mp bigint, id_fg bigint, id_status int, country string, client string, mp_class string
"""
METER_POINT_DETAILS = "id_mp bigint, start_validity timestamp, end_validity timestamp"
METERED_FEED = "message_id bigint, published_at timestamp, body string"
JOB_REQUESTS = "request_id bigint, args array<string>"
IMBALANCE_PRICES = """
    price_id bigint, country string, ts_h timestamp, price_day_ahead double, price_short double,
    price_long double, published_at timestamp
"""


def forecast_metrics_schema(metrics: Iterable[str]) -> str:
    """Return a DDL schema with the forecast key and one double column per metric."""
    key_fields = "id_fg bigint, ts_h timestamp, id_pr bigint, id_ft int"
    return ", ".join([key_fields, *(f"{metric} double" for metric in metrics)])


def nested_values_type(slot_fields: str) -> str:
    """Return the DDL type of a document's values: an array of hours, each with an array of slots."""
    return f"struct<v: array<struct<v: array<struct<{slot_fields}>>>>>"


def _document_schema(slot_fields: str) -> str:
    return f"""
        doc_id bigint, id_fg bigint, id_mp bigint, id_mt int, ts timestamp, gr int,
        lat_fg bigint, offset_ms bigint, last_m timestamp, vals {nested_values_type(slot_fields)}
    """


# Every slot has a modification timestamp `m`, which few jobs need. Spark cannot prune fields in
# doubly nested arrays, so the default schemas omit it and the STAMPED_* schemas include it.
SERIES = _document_schema("v: double")
STAMPED_SERIES = _document_schema("v: double, m: timestamp")
METERED_SERIES = _document_schema("v: struct<v: double>")
STAMPED_METERED_SLOT = "v: struct<v: double>, m: timestamp"
STAMPED_METERED_SERIES = _document_schema(STAMPED_METERED_SLOT)

# Full schema of each input table.
TABLES = {
    "forecasts": FORECASTS,
    "planned_series": STAMPED_SERIES,
    "raw_series": STAMPED_SERIES,
    "metered_series": STAMPED_METERED_SERIES,
    "metered_feed": METERED_FEED,
    "outage_events": OUTAGE_EVENTS,
    "series_definitions": SERIES_DEFINITIONS,
    "meter_points": METER_POINTS,
    "meter_point_details": METER_POINT_DETAILS,
    "job_requests": JOB_REQUESTS,
    "imbalance_prices": IMBALANCE_PRICES,
}
DOCUMENT_TABLES = ("planned_series", "raw_series", "metered_series")
