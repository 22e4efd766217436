"""Tests that a requested run writes its results without a shuffle after scoring."""

from gatecast.jobs.environment import Environment
from gatecast.jobs.queries import evaluation_entry_point
from gatecast.jobs.requests import handle_request
from tests.rows import make_job_args, collect_sorted
from tests.volume.plans import assert_minimal_scoring_shuffles, shuffles_with_column


def test_requested_run_does_not_shuffle_results(spark, tables, shuffles):
    runs_df = evaluation_entry_point(spark, tables.folder)
    assert collect_sorted(runs_df, "status", "rows_written") == [("ok", 2)]
    assert_minimal_scoring_shuffles(shuffles, times=1)


def test_debug_run_partitions_conditions_by_day(spark, tables, tmp_path, shuffles):
    environment = Environment.in_folders(spark, tables.folder, str(tmp_path))
    handle_request(environment, 1, make_job_args(0, 5, 0, "true"))
    assert collect_sorted(environment.results.read(), "ts_h", "error_da") == [
        (0, 6),
        (1, 15),
    ]
    assert {
        "ts_h" in shuffle.partitioning
        for shuffle in shuffles_with_column(shuffles, "capacity")
    } == {False}
