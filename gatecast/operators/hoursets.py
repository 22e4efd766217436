"""Represent sets of hours within a day as bitmasks in the low 24 bits of an integer.

One row with a bitmask replaces up to 24 hourly rows, so range joins and point-in-time lookups can
shuffle days instead of hours. Each such row has an `origin` column, the timestamp of hour 0. This
is midnight UTC, except in series whose timestamps are not aligned to the hour.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatecast.functions.instants import DAY, HOUR, shift, utc_hour

HOURS_PER_DAY = 24


def day_origin(ts_col: str) -> Column:
    """Return a timestamp's `origin`: midnight UTC plus its offset within the hour."""
    micros = f"unix_micros({ts_col})"
    return F.expr(
        f"timestamp_micros({micros} - pmod({micros}, {DAY}) + pmod({micros}, {HOUR}))"
    )


def hours_between(start: str, end: str, bounds: str = "[]") -> Column:
    """Return the bitmask of the day's hours from `start` to `end`, or 0 if either is null.

    `bounds` uses interval notation: "[)" includes the start but not the end.
    """
    start_mask = _hours_before(start, inclusive=bounds[0] == "(")
    end_mask = _hours_before(end, inclusive=bounds[1] == "]")
    return F.expr(f"coalesce({end_mask} & ~{start_mask}, 0)")


def collect_hours() -> Column:
    """Aggregate `hour_of_day` values into a bitmask."""
    return F.expr("bit_or(shiftleft(1, hour_of_day))")


def hourly_list(agg_func: Callable[[Column], Column], value_sql: str) -> Column:
    """Aggregate a SQL expression into a 24-element array indexed by `hour_of_day`."""
    hourly_exprs = (
        f"if(hour_of_day = {hour}, {value_sql}, NULL)" for hour in range(HOURS_PER_DAY)
    )
    return F.array(*(agg_func(F.expr(expr)) for expr in hourly_exprs))


def explode_hours(daily_df: DataFrame, hours: str = "hours") -> DataFrame:
    """Explode to one row per hour in the bitmask, adding `hour_of_day` and `ts_h`."""
    return (
        daily_df.selectExpr(
            "*", f"explode(sequence(0, {HOURS_PER_DAY - 1})) AS hour_of_day"
        )
        .where(has_hour(hours))
        .withColumn("ts_h", shift("origin", F.col("hour_of_day"), HOUR))
    )


def with_origin(hours: DataFrame) -> DataFrame:
    """Add `origin`, derived from `ts_h`, unless the column already exists."""
    return (
        hours
        if "origin" in hours.columns
        else hours.withColumn("origin", day_origin("ts_h"))
    )


def aggregate_by_day(
    df: DataFrame, key: Sequence[str], *hourly_aggs: Column
) -> DataFrame:
    """Aggregate by key and day of `ts_h` into an `hours` bitmask and any `hourly_list` arrays."""
    hourly_df = with_origin(df).withColumn("hour_of_day", utc_hour("ts_h"))
    return hourly_df.groupBy(*key, "origin").agg(
        collect_hours().alias("hours"), *hourly_aggs
    )


def hourly_sums(
    df: DataFrame,
    key: Sequence[str],
    value_sql: str,
    output_col: str,
    *extra_aggs: Column,
    by_day: bool,
) -> DataFrame:
    """Sum a SQL expression per key and `ts_h`, along with any extra aggregates.

    With `by_day` and no extra aggregates, sums are shuffled as one array per day, which greatly
    reduces shuffle size. The result keeps `origin`, so `join_hourly` needs no further shuffle;
    a join on `ts_h` would need one.
    """
    if extra_aggs or not by_day:
        return df.groupBy(*key, "ts_h").agg(
            F.sum(F.expr(value_sql)).alias(output_col), *extra_aggs
        )
    hourly_df = explode_hours(
        aggregate_by_day(df, key, hourly_list(F.sum, value_sql).alias("sums"))
    )
    return hourly_df.selectExpr(
        *key, "ts_h", f"sums[hour_of_day] AS {output_col}", "origin"
    )


def assign_hours_by_priority(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign each hour to the first row per key with it in `hours`; drop rows left with none."""
    preceding = (
        Window.partitionBy(*key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_taken", F.bit_or("hours").over(preceding))
        .withColumn("hours", F.expr("hours & ~coalesce(_taken, 0)"))
        .where("hours != 0")
        .drop("_taken")
    )


def has_hour(hours: str) -> Column:
    """Check whether the row's `hour_of_day` is set in the `hours` bitmask."""
    return F.expr(f"getbit({hours}, hour_of_day) = 1")


def _hours_before(ts_col: str, inclusive: bool) -> str:
    elapsed = f"unix_micros({ts_col}) - unix_micros(origin) + {int(inclusive)}"
    n_hours = f"int(least(greatest(ceil(({elapsed}) / {HOUR}), 0), {HOURS_PER_DAY}))"
    return f"if({ts_col} IS NULL, NULL, shiftleft(1, {n_hours}) - 1)"
