"""Test that approximate reports stay within their stated error bounds."""

from datetime import timedelta

import numpy as np

from gatecast.reports import queries
from tests.compare import run_reference_query


def quantile_rank_error(values, estimate: float, quantile: float) -> float:
    """Return the distance from the estimate's rank to the target rank. `estimate` must be in `values`."""
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    return np.abs(ranks - quantile * len(values)).min()


def test_approx_error_quantiles_are_within_rank_tolerance(spark, folder):
    pairs = (
        run_reference_query(folder, "day_ahead_pairs")
        .to_pandas()
        .query("id_ft in (3, 6)")
    )
    errors = {
        key: group_pdf.error_kwh.abs()
        for key, group_pdf in pairs.groupby(["id_pr", "id_ft"])
    }
    result = queries.approx_error_quantiles(spark, folder).collect()
    assert sorted((row.id_pr, row.id_ft) for row in result) == sorted(errors)
    for row in result:
        values = errors[row.id_pr, row.id_ft]
        assert row.n_rows == len(values)
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert (
                quantile_rank_error(values, estimate, quantile)
                <= 0.001 * len(values) + 1
            )


def test_approx_revised_point_counts_are_within_tolerance(spark, folder):
    events = (
        run_reference_query(folder, "point_events")
        .to_pandas()
        .dropna(subset=["id_mp", "modified"])
    )
    days = events.modified.dt.tz_convert("UTC").dt.date
    result = queries.approx_revised_points(spark, folder).collect()
    assert sorted(row.utc_day for row in result) == sorted(set(days))
    for row in result:
        assert row.n_events == (days == row.utc_day).sum()
        for estimate, lookback_days in ((row.points_day, 0), (row.points_week, 6)):
            window_start = row.utc_day - timedelta(days=lookback_days)
            exact_count = events.id_mp[
                days.between(window_start, row.utc_day)
            ].nunique()
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
