"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import SparkSession

from gatecast.catalog import QUERIES
from gatecast.session import build_session
from gatecast.sources.tables import Tables
from tests.awkward import generate_edge_case_rows
from tests.rows import START, collect_sorted, make_master_data, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        "gatecast-tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a large, fractional UTC offset to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_folder() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session", params=["sample_folder", "awkward_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def make_tables(spark, tmp_path_factory) -> Callable[..., Tables]:
    """Return a factory that writes rows keyed by table name. All other tables are empty."""
    return lambda **table_rows: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), table_rows)
    )


@pytest.fixture(scope="session")
def ask(spark, make_tables) -> Callable[..., list[tuple]]:
    """Return a function that runs a query on the given rows plus master data for meter point 1.

    Floats are rounded, and dates are converted to day offsets from `START`.
    """

    def normalize_value(value: object) -> object:
        if isinstance(value, date):
            return (value - START.date()).days
        return round(value, 6) if isinstance(value, float) else value

    def run_query(query_name: str, **table_rows: list[dict]) -> list[tuple]:
        result_df = QUERIES[query_name](
            spark, make_tables(**make_master_data(1) | table_rows).folder
        )
        return [tuple(map(normalize_value, row)) for row in collect_sorted(result_df)]

    return run_query


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
