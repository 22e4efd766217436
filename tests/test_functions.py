"""Test time arithmetic, parameter parsing and measures."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from gatecast.functions import instants
from gatecast.functions.measures import clip_upper
from gatecast.functions.ranges import TimeRange, parse_instant
from tests.rows import at_hour, collect_sorted

INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-03-18",
    "2024-03-18T00:00:00Z",
    "2024-03-18T00:00:00.000+00:00",
    "2024-03-18T00:00:00.000Z\n",
    "2024-03-18t00:00:00.000z",
    "2024-02-30T00:00:00.000Z",
    "2023-02-29T00:00:00.000Z",
    "2024-13-01T00:00:00.000Z",
    "2024-03-18T24:00:00.000Z",
    "2024-03-18T23:59:60.000Z",
]


@pytest.mark.parametrize("text", INVALID_TIMESTAMPS)
def test_parse_instant_rejects_invalid_timestamps(text):
    with pytest.raises(ValueError):
        parse_instant(text)


def test_column_and_parameter_parsers_accept_same_timestamps(spark):
    valid_text = "2024-03-25T01:30:00.000Z"
    df = spark.createDataFrame(
        [(text,) for text in (valid_text, *INVALID_TIMESTAMPS)], "text string"
    )
    parsed_df = df.withColumn(
        "instant", instants.try_parse_instant(F.col("text"))
    ).dropna()
    assert collect_sorted(parsed_df) == [(valid_text, 1.5)]
    assert parse_instant(valid_text) == at_hour(1.5)


def test_range_truncates_to_whole_seconds():
    period = TimeRange.parse("2024-03-25T00:00:00.750Z", "2024-03-25T01:00:00.999Z")
    assert period.whole_seconds() == TimeRange(at_hour(0), at_hour(1))


def test_range_requires_timezone():
    with pytest.raises(ValueError, match="zone"):
        TimeRange(datetime(2024, 1, 1), at_hour(0))


def test_interior_excludes_bounds(spark):
    df = spark.createDataFrame(
        [(at_hour(n),) for n in range(5)] + [(None,)], "ts timestamp"
    )
    period = TimeRange(at_hour(1), at_hour(3))
    assert collect_sorted(df.where(period.contains("ts"))) == [(1,), (2,), (3,)]
    assert collect_sorted(df.where(period.interior().contains("ts"))) == [(2,)]


def test_date_parts_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        at_hour(-0.5),
        at_hour(0),
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "ts timestamp")
    date_parts_df = df.select(
        instants.utc_day("ts"), instants.utc_hour("ts"), instants.utc_week("ts")
    )
    assert collect_sorted(date_parts_df.toDF("day", "hour", "week")) == [
        (date(1969, 12, 31), 23, date(1969, 12, 29)),
        (date(2024, 3, 24), 23, date(2024, 3, 18)),
        (date(2024, 3, 25), 0, date(2024, 3, 25)),
    ]


def test_clip_upper_preserves_null_values_and_ignores_null_limits(spark):
    df = spark.createDataFrame(
        [(9, 7), (5, 7), (9, None), (None, 7)], "value int, most int"
    )
    result = df.select(clip_upper(F.col("value"), F.col("most")).alias("capped"))
    assert collect_sorted(result) == [(5,), (7,), (9,), (None,)]
