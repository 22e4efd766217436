"""Ordered window functions for heavily skewed keys.

A standard window sorts each key in a single task. Here each key is split into contiguous blocks.
One window runs within each block and a second runs over per-block aggregates. The resulting
carry-over values are then joined back to the rows of each block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Values share a block only if they match to about six digits.
_BLOCKS_PER_E_FOLD = 2**20


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function decomposed into steps that can be evaluated per block."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function within a single block."""
    summary: Callable[[str], Column]
    """Builds the per-block aggregate, given the name of the ordering column."""
    carried: Callable[[str, WindowSpec], Column]
    """Computes a block's carry-over value from the per-block aggregates."""
    combine: Callable[[Column, Column], Column]
    """Combines the block-local value and the carry-over value into the final result."""


def running_sum(value: Column | str) -> BlockWindowFunction:
    """Return the cumulative sum up to and including the current row."""
    return BlockWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        summary=lambda order_col: F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def running_max(value: Column | str) -> BlockWindowFunction:
    """Return the maximum non-null value up to and including the current row."""
    return BlockWindowFunction(
        within=lambda window: F.max(value).over(_cumulative_frame(window, 0)),
        summary=lambda order_col: F.max(value),
        carried=lambda summary, window: F.max(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=F.greatest,
    )


def lead(value: str) -> BlockWindowFunction:
    """Return the next row's value, or null for the last row. The column must not contain nulls."""
    return BlockWindowFunction(
        within=lambda window: F.lead(value).over(window),
        summary=lambda order_col: F.min_by(value, order_col),
        carried=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


def lag(value: str) -> BlockWindowFunction:
    """Return the previous row's value, or null for the first row."""
    wrapped = F.struct(value)  # Distinguishes a null value from a missing row.
    return BlockWindowFunction(
        within=lambda window: F.lag(wrapped).over(window),
        summary=lambda order_col: F.max_by(value, order_col),
        carried=lambda summary, window: F.lag(summary).over(window),
        combine=lambda local, carry: F.when(local.isNull(), carry).otherwise(
            local[value]
        ),
    )


def rank() -> BlockWindowFunction:
    """Return 1 plus the number of rows that sort strictly earlier. Ties are allowed."""
    return replace(running_sum(F.lit(1)), within=lambda window: F.rank().over(window))


def partition_sum(value: Column | str) -> BlockWindowFunction:
    """Return the sum over all rows with the same key."""
    return BlockWindowFunction(
        within=lambda window: F.lit(None),
        summary=lambda order_col: F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        combine=lambda local, carry: carry,
    )


def log_scale_block(value: str) -> Column:
    """Bucket an ordering column of unknown range into narrow log-scale blocks."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BLOCKS_PER_E_FOLD)


def apply_blocked_window(
    df: DataFrame,
    key: Sequence[str],
    order_col: str,
    block: Column,
    **functions: BlockWindowFunction
) -> DataFrame:
    """Add a column per window function, partitioned by `key` and sorted by ascending `order_col`.

    `key` and `order_col` must be non-null and jointly unique, and `block` must be non-decreasing
    in `order_col`. The input is read twice, so materialize it if it is expensive to compute or
    contains sums subject to rounding.
    """
    block_key = [*key, "_block"]
    df = df.withColumn("_block", block)
    block_window = Window.partitionBy(*block_key).orderBy(order_col)
    key_window = Window.partitionBy(*key).orderBy("_block")

    local_df = df.withColumns(
        {name: f.within(block_window) for name, f in functions.items()}
    )
    summaries = df.groupBy(*block_key).agg(
        *(f.summary(order_col).alias(name) for name, f in functions.items())
    )
    carry = F.struct(
        *(f.carried(name, key_window).alias(name) for name, f in functions.items())
    )
    combined = {
        name: f.combine(F.col(name), F.col("_carried")[name])
        for name, f in functions.items()
    }
    return (
        local_df.join(
            summaries.select(*block_key, carry.alias("_carried")).hint("merge"),
            block_key,
        )
        .withColumns(combined)
        .drop("_block", "_carried")
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
