"""Tests for the new-row detection used to write new forecasts without an extra shuffle."""

from gatecast.operators.joins import find_new_rows
from tests.rows import collect_sorted


def test_find_new_rows_treats_signed_zeros_as_equal(spark):
    incoming_df, existing_df = (
        spark.createDataFrame([(zero,)], "v double") for zero in (0.0, -0.0)
    )
    assert collect_sorted(find_new_rows(incoming_df, existing_df)) == []
