"""Scale shuffle partition counts with the input to keep task size constant.

Adaptive query execution coalesces partitions by compressed size. Hourly data expands tenfold or
more in a sort or hash table, so coalesced tasks exceed their memory and spill.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame

from gatecast.sources import files

# About half a million hourly rows in Parquet.
FILE_BYTES_PER_TASK = 4 * 2**20

# Target maximum of compressed bytes read per task inside a `bounded_tasks` block.
MAX_TASK_BYTES = 16 * 2**20

_TASK_SIZE_CONFIGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_CONFIG = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimate_task_count(*inputs: DataFrame) -> int:
    """Estimate the task count from input file sizes, or fall back to the session's setting."""
    spark = inputs[0].sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = sum(files.estimate_size(spark, df.inputFiles()) for df in inputs)
    if not size:
        return shuffle_partitions
    min_tasks = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return max(min_tasks, ceil(size / FILE_BYTES_PER_TASK))


def repartition_by_key(
    df: DataFrame, key: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition by `key` for later steps. `num_partitions` defaults to `estimate_task_count`."""
    return df.repartition(num_partitions or estimate_task_count(df), *key)


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Limit scan and aggregation task sizes for actions run on these inputs within the block.

    `repartition_by_key` cannot size an aggregation without first shuffling every input row.
    Instead, this overrides session settings that allow oversized tasks and restores them on exit.
    """
    conf = inputs[0].sparkSession.conf
    overrides = {
        key: MAX_TASK_BYTES
        for key in _TASK_SIZE_CONFIGS
        if _parse_bytes(conf.get(key)) > MAX_TASK_BYTES
    }
    num_tasks = estimate_task_count(*inputs)
    if num_tasks > int(
        conf.get(_INITIAL_PARTITIONS_CONFIG, None)
        or conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[_INITIAL_PARTITIONS_CONFIG] = num_tasks
    original_conf = {key: conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def _parse_bytes(size: str) -> int:
    """Parse a size string such as "64MB" into bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
