"""Tests that captures are classified by the blocklist and allowlist entries valid at fetch time."""

from datetime import UTC, datetime, timedelta
from random import Random

import duckdb
from pyspark.sql import functions as F

from gatecast import definitions
from gatecast.llm.url_filter import classify_captures, build_validity_intervals

ENTRIES_SCHEMA = """
    list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp
"""
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp"


def day(epoch_days: float | None) -> datetime | None:
    return (
        None
        if epoch_days is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(days=epoch_days)
    )


def make_entries_df(spark, rows):
    return spark.createDataFrame(
        [(*row[:3], day(row[3]), day(row[4])) for row in rows], ENTRIES_SCHEMA
    )


def make_captures_df(spark, rows):
    return spark.createDataFrame(
        [(i, row[0], day(row[1])) for i, row in enumerate(rows)], CAPTURES_SCHEMA
    )


HISTORY = [
    ("spam", "Bad.example", "block", 10, None),
    ("spam", "bad.example", "block", 10, None),
    ("spam", "bad.example", "remove", 10, None),
    ("spam", "https://bad.example/", "remove", 20, None),
    ("spam", "bad.example", "block", 300, 400),
    ("appeals", "bad.example/news", "allow", 12, 15),
    (None, "ok.bad.example", "allow", 0, 1000),
    ("spam", None, "block", 1, None),
    ("spam", "/path", "block", 1, None),
    ("spam", "other.example", "ponder", 1, None),
    ("spam", "other.example", "block", None, None),
    ("spam", "other.example", "block", 9, 3),
]


def test_builds_validity_intervals_from_entries(spark):
    intervals = build_validity_intervals(make_entries_df(spark, HISTORY))
    day_columns = (F.unix_seconds(name) / 86_400 for name in ("valid_from", "valid_to"))
    assert sorted(
        intervals.select("list_name", "pattern", "action", *day_columns).collect()
    ) == [
        ("", "ok.bad.example", "allow", 0, 1000),
        ("appeals", "bad.example/news", "allow", 12, 15),
        ("spam", "bad.example", "block", 10, 20),
        ("spam", "bad.example", "block", 300, 400),
    ]


def test_classifies_captures_by_url_and_fetch_time(spark):
    cases = [
        ("http://bad.example/", 9.999, "unlisted"),
        ("http://bad.example/", 10, "block"),
        ("http://bad.example/", 10, "block"),
        ("http://bad.example/", 20, "unlisted"),
        ("HTTPS://me:pw@WWW.Bad.Example.:8080?q=1", 399.9, "block"),
        ("bad.example/news/today", 13, "allow"),
        ("http://bad.example/news/today", 15, "block"),
        ("http://bad.example/newsletter", 13, "block"),
        ("http://a.ok.bad.example/x", 13, "allow"),
        ("http://notbad.example/bad.example", 13, "unlisted"),
        ("http://bad.example@other.example/", 13, "unlisted"),
        (f"http://{'a.' * 5000}bad.example{'/b' * 5000}", 13, "block"),
        ("http://bad.example/", None, "undated"),
        ("", 13, "invalid"),
        (None, 13, "invalid"),
    ]
    conflicting_columns = dict.fromkeys(
        ["verdict", "pattern", "kept", "action", "valid_to"], F.lit("mine")
    )
    captures = make_captures_df(spark, cases).withColumns(conflicting_columns)
    classified = classify_captures(captures, make_entries_df(spark, HISTORY))
    rows = sorted(classified.select("page_id", "verdict", "kept", "action").collect())
    assert [row[1:] for row in rows] == [
        (v, v in ("allow", "unlisted"), "mine") for *_, v in cases
    ]


def test_handles_empty_tables(spark):
    classified = classify_captures(
        make_captures_df(spark, [("http://a.example", 1)]), make_entries_df(spark, [])
    )
    assert [row.verdict for row in classified.collect()] == ["unlisted"]
    assert (
        classify_captures(
            make_captures_df(spark, []), make_entries_df(spark, HISTORY)
        ).collect()
        == []
    )


def test_random_histories_match_reference_sql(spark):
    rng = Random(1)
    hosts = ["a.example", "x.a.example", "b.example", "example"]
    paths = ["", "/p", "/p/q", "/r"]

    def make_url() -> str:
        return rng.choice(hosts) + rng.choice(paths)

    def make_entry(listed_at: int) -> tuple:
        action = rng.choice(["block", "allow", "remove"])
        expires_at = rng.choice([None, listed_at + 20])
        return rng.choice("lm"), make_url(), action, listed_at, expires_at

    entries = make_entries_df(spark, map(make_entry, range(0, 400, 3)))
    captures = make_captures_df(
        spark, [(f"http://{make_url()}", n / 2) for n in range(900)]
    )
    conn = duckdb.connect()
    conn.register("entries", entries.toArrow())
    conn.register("captures", captures.toArrow())
    columns = ["page_id", "verdict", "kept", "list_name", "pattern"]
    expected = (
        conn.sql(definitions.render_sql("capture_verdicts")).select(*columns).fetchall()
    )
    assert sorted(
        classify_captures(captures, entries).select(columns).collect()
    ) == sorted(expected)
