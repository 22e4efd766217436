"""Compare query results with each other and with their reference SQL, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gatecast import definitions

TOLERANCE = 1e-9


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each Parquet table in `folder`."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_glob}')"
            )
        return pa.table(connection.sql(sql))


def run_reference_query(folder: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL and return the result."""
    return run_sql(folder, definitions.render_sql(query_name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, including duplicates. Floats are compared with a tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=TOLERANCE, atol=TOLERANCE, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to Arrow and normalize engine-specific time zone labels and nullability."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype) and dtype.tz:
        return pa.timestamp("us", "UTC")
    return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot change the order."""
    fields = [field for field in table.schema if not pa.types.is_nested(field.type)]
    keys = {f.name: table[f.name] for f in fields if not pa.types.is_floating(f.type)}
    keys |= {
        f.name: _round_values(table[f.name])
        for f in fields
        if pa.types.is_floating(f.type)
    }
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def _round_values(values: pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().clip(-1e300, 1e300).round(7)
