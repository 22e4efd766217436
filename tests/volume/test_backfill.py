"""Tests that a backfill writes each week's results without a shuffle after scoring."""

from gatecast.jobs.backfill import Backfill
from tests.rows import collect_sorted
from tests.volume.plans import assert_minimal_scoring_shuffles, shuffles_with_column


def test_backfill_does_not_shuffle_results(tables, tmp_path, shuffles):
    backfill = Backfill(tables, str(tmp_path))
    backfill.run()
    assert collect_sorted(backfill.control_totals(), "n_rows", "sum_abserror_da") == [
        (2, 21)
    ]
    assert_minimal_scoring_shuffles(shuffles, times=1)


def test_hourly_aggregates_are_written_without_shuffle_after_join(
    tables, tmp_path, shuffles
):
    assert len(Backfill(tables, str(tmp_path)).pending_weeks()) == 1
    assert shuffles and shuffles_with_column(shuffles, "v_metered") == []
