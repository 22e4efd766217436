"""Joins in which every input scales with data volume.

Spark estimates the size of unnested documents from their compressed files, which is far too
low. These joins therefore prevent automatic broadcasts based on that estimate.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.functions.instants import day_number
from gatecast.operators.hoursets import with_origin
from gatecast.operators.sizing import repartition_by_key, estimate_task_count

_UNLIMITED_PARTITIONS = 2**31 - 1

# Maximum number of bins per interval in `join_intervals_by_day`.
_MAX_BINS = 16

SALT_COLUMN = "_salt"

# Limits for `salted_join`: hot keys to salt, target fact rows per salt, and salts per key.
_MAX_SALTED_KEYS = 10_000
_FACTS_PER_SALT = 1_000
_MAX_SALTS = 100_000


def join_copartitioned(
    dfs: Sequence[DataFrame], key: Sequence[str], how: str
) -> DataFrame:
    """Join aggregates that were grouped by `key`, reusing the partitioning they already share."""
    return reduce(
        lambda left, right: left.join(right.hint("merge"), list(key), how), dfs
    )


def join_hourly(dfs: Sequence[DataFrame], key: Sequence[str], how: str) -> DataFrame:
    """Join hourly DataFrames on `key` and `ts_h`, partitioned by day. The result keeps `origin`.

    A day has at most 24 timestamps, so matching the hour within it takes bounded work per row.
    """
    day_key = [*key, "origin"]
    aliases = {name: f"_other_{name}" for name in (*day_key, "ts_h")}
    conditions = [
        *(F.col(name) == F.col(aliases[name]) for name in day_key),
        _equals_as_range("ts_h", aliases["ts_h"]),
    ]

    def join_pair(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = left.join(
            right.withColumnsRenamed(aliases).hint("merge"), conditions, how
        )
        if how == "full":
            joined = joined.withColumns(
                {name: F.coalesce(name, aliases[name]) for name in aliases}
            )
        return joined.drop(*aliases.values())

    return reduce(join_pair, map(with_origin, dfs))


def skew_join(
    facts: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with few rows per key.

    Adaptive query execution splits a skewed partition only if both join sides come directly from
    a shuffle, which a lookup just grouped by the key would not. The `coalesce` merges no
    partitions; it discards the lookup's known partitioning so that Spark adds a separate shuffle.
    """
    lookup = lookup.coalesce(_UNLIMITED_PARTITIONS)
    return facts.join(lookup.hint("merge"), list(key), how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    secondary_key: str,
    salt_by: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table in one salted shuffle that a downstream aggregation can reuse.

    Rows match on `key` and `secondary_key`, but the latter is excluded from partitioning so that
    adjacent rows stay colocated and compress well. It must have low cardinality per key, like the
    hours of a day.

    Spark does not split skewed partitions of a join whose partitioning an aggregation reuses.
    Hot keys are therefore salted here with a hash of the `salt_by` columns; include `SALT_COLUMN`
    in the downstream grouping. The hot key list is broadcast, so its size is capped. A key
    excluded by that cap holds at most 1/10,000 of the fact rows.

    Finding hot keys takes a second scan of the facts, unless precomputed `key_counts` provides one
    row per key with its `count`. It only affects partitioning, so stale counts do not change
    the join result.
    """
    if key_counts is None:
        key_counts = facts.groupBy(*key).count()
    n_salts = F.least(
        F.ceil(F.col("count") / _FACTS_PER_SALT), F.lit(_MAX_SALTS)
    ).alias("_salts")
    hot_keys = (
        filter_hot_keys(key_counts)
        .orderBy(F.desc("count"), *key)
        .limit(_MAX_SALTED_KEYS)
    )
    salts_per_key = F.broadcast(hot_keys.select(*key, n_salts))
    n_buckets = F.coalesce("_salts", F.lit(1))
    n_tasks = estimate_task_count(facts)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        df = (
            df.join(salts_per_key, list(key), "left")
            .withColumn(SALT_COLUMN, salt)
            .drop("_salts")
        )
        return repartition_by_key(df, [*key, SALT_COLUMN], n_tasks)

    salted_facts = salt_and_repartition(facts, F.pmod(F.xxhash64(*salt_by), n_buckets))
    salted_lookup = salt_and_repartition(
        lookup, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    joined = salted_facts.join(
        salted_lookup.withColumnRenamed(secondary_key, "_place").hint("merge"),
        [*key, SALT_COLUMN],
    )
    return joined.where(_equals_as_range(secondary_key, "_place")).drop("_place")


def filter_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Keep the keys with enough rows to need salting. `salted_join` only needs these counts."""
    return key_counts.where(F.col("count") > _FACTS_PER_SALT)


def find_new_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `existing`, using null-safe equality.

    This takes one shuffle; `subtract` would take three.
    """
    combined = df.selectExpr("*", "true AS _new").unionByName(
        existing.selectExpr("*", "false AS _new")
    )
    # Spark normalizes doubles in grouping keys, so it would not reuse a shuffle on the raw values.
    hashed = combined.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(*df.columns), F.lit(_MAX_SALTS))
    )
    grouped = repartition_by_key(
        hashed, [SALT_COLUMN], estimate_task_count(df, existing)
    ).groupBy(SALT_COLUMN, *df.columns)
    return grouped.agg(F.every("_new").alias("_new")).where("_new").select(*df.columns)


def join_intervals_by_day(
    df: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    ts_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each row to the intervals with the same key that overlap its timestamp's UTC day.

    Joining on key and day avoids comparing a key's entire history with itself and distributes hot
    keys. Intervals too long to explode into daily bins, such as open-ended ones, are replicated
    to a fixed set of cyclic bins instead. Each row probes both its daily and its cyclic bin.
    """
    binned_rows = df.withColumn("_day", day_number(ts_col)).selectExpr(
        "*", f"stack(2, false, _day, true, pmod(_day, {_MAX_BINS})) AS (_cyclic, _bin)"
    )
    bins_sql = (
        f"if(_cyclic, sequence(0, {_MAX_BINS - 1}), sequence(_first_day, _last_day))"
    )
    binned_intervals = (
        intervals.withColumns(
            {"_first_day": day_number(start), "_last_day": day_number(end)}
        )
        .where("_first_day <= _last_day")
        .withColumn("_cyclic", F.expr(f"_last_day - _first_day >= {_MAX_BINS}"))
        .withColumn("_bin", F.explode(F.expr(bins_sql)))
    )
    return (
        binned_rows.join(binned_intervals.hint("merge"), [*key, "_cyclic", "_bin"])
        .where("_day BETWEEN _first_day AND _last_day")
        .drop("_day", "_first_day", "_last_day", "_cyclic", "_bin")
    )


def _equals_as_range(left_col: str, right_col: str) -> Column:
    """Express equality as a range predicate so that Spark does not partition the join by it."""
    return F.col(left_col).between(F.col(right_col), F.col(right_col))
