"""Tests that hourly meter point data is shuffled into partitions of bounded size."""

from gatecast.reports.plants import compute_weighted_availability
from tests.volume.plans import shuffles_with_column, get_shuffles


def test_availability_and_capacity_each_shuffle_once_with_explicit_partition_count(
    tables,
):
    df = compute_weighted_availability(tables.planned_series, tables.raw_series)
    assert [
        shuffle.is_sized for shuffle in shuffles_with_column(get_shuffles(df), "id_mp")
    ] == [True, True]
