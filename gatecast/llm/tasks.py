"""Helpers for running vectorized functions in Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatecast.sources import files
from gatecast.sources.workspace import new_scratch_folder

Columns = Mapping[str, Any]
"""Equal-length columns keyed by name. Each is an Arrow array, a NumPy array or a list."""

# Word arrays use about 20x the memory of their text. A row above this limit gets its own slice.
SLICE_BYTES = 2 << 20

_contexts_with_library = WeakSet()


def add_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    func: Callable[..., Columns],
    schema_ddl: str,
) -> DataFrame:
    """Add or replace the columns in `schema_ddl` by applying `func` to arrays of `input_cols`.

    `func` must return one row per input row. Only the input columns are sent to Python workers.
    """
    ship_library(df.sparkSession)
    result_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(result_type)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _slice_batch(pa.RecordBatch.from_struct_array(batch)):
                yield _to_record_batch(func(*chunk.columns), schema).to_struct_array()

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF in downstream filters.
    result_struct = F.arrow_udf(compute, result_type).asNondeterministic()(
        F.struct(*input_cols)
    )
    temp_col = f"_{uuid4().hex}"
    output_cols = {name: F.col(temp_col)[name] for name in result_type.names}
    return (
        df.withColumn(temp_col, result_struct).withColumns(output_cols).drop(temp_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each Arrow batch. It may return any number of rows."""
    return _map_arrow_chunks(
        df, func, schema_ddl, lambda batches: _slice_batches(batches, slice_bytes)
    )


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Like `map_batches`, but each batch holds complete groups, sorted by the integer `key_col`.

    Unlike `applyInArrow`, one call handles many small groups. The caller must bound group size.
    """
    partitioned_df = df.repartition(key_col).sortWithinPartitions(key_col)
    return _map_arrow_chunks(
        partitioned_df,
        func,
        schema_ddl,
        lambda batches: _rebatch_by_group(batches, key_col),
    )


def _map_arrow_chunks(
    df: DataFrame, func: Callable, schema_ddl: str, rebatch: Callable
) -> DataFrame:
    ship_library(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(func(chunk), schema) for chunk in rebatch(batches))

    return df.mapInArrow(compute, schema_ddl)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )


def _slice_batch(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    # The per-row overhead accounts for fixed-size outputs, even for rows without text.
    row_sizes = np.full(len(batch), 128)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // slice_bytes, prepend=-1))
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _slice_batch(batch, slice_bytes)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    buffered_key = None
    for batch in _slice_batches(batches, SLICE_BYTES):
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if keys[-1] != buffered_key and (buffer or last_group_start):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
        buffered_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def ship_library(spark: SparkSession) -> None:
    """Distribute the package source to the executors, unless it was imported from an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_folder(spark, 'library')}.zip"
    files.create_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)
