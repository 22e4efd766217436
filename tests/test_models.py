"""Test models that have no SQL equivalent against dense reference solutions and on held-out hours."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector

from gatecast import definitions
from gatecast.models import blending, queries
from gatecast.models.misses import fit_classifier
from gatecast.models.profiles import with_clusters
from gatecast.plans.metered import load_group_production
from tests.compare import run_reference_query, run_sql
from tests.rows import forecast, collect_sorted, make_master_data, make_meter_document


def load_reference_pdf(folder: str, name: str) -> pd.DataFrame:
    return run_reference_query(folder, name).to_pandas()


def load_median_feeds(folder: str):
    return (
        load_reference_pdf(folder, "day_ahead_pairs")
        .query("id_ft == 3")
        .groupby(["id_fg", "id_pr"])
    )


def load_consensus_with_capacity(folder: str) -> pd.DataFrame:
    query_names = ("consensus_forecast", "metered_by_group", "capacity_by_group")
    join_sql = " NATURAL JOIN ".join(
        f"({definitions.render_sql(name)})" for name in query_names
    )
    return run_sql(
        folder, f"FROM {join_sql} WHERE capacity > 0 ORDER BY id_fg, ts_h"
    ).to_pandas()


def compute_daily_profiles(readings: pd.DataFrame) -> pd.DataFrame:
    hours = readings.ts_h.dt.tz_convert("UTC").dt.hour
    means = (
        readings.v.clip(lower=0)
        .groupby([readings.id_mp, hours])
        .mean()
        .unstack(fill_value=0)
    )
    return means.div(means.sum(axis=1), axis=0).dropna()


def huber_loss(pdf: pd.DataFrame, delta: float, factor: float) -> float:
    abs_error = (pdf.v_metered - factor * pdf.v_at).abs()
    return np.where(
        abs_error <= delta, abs_error**2 / 2, delta * (abs_error - delta / 2)
    ).mean()


def test_fair_ratings_match_ridge_regression_solution(spark, folder):
    scores = {
        key: min(feed_pdf.error_kwh.abs().sum() / feed_pdf.v_metered.abs().sum(), 1)
        for key, feed_pdf in load_median_feeds(folder)
        if feed_pdf.v_metered.any()
    }
    edges = [{("group", group), ("provider", provider)} for group, provider in scores]
    nodes = sorted(set().union(*edges))
    design_matrix = np.array(
        [[node in edge for node in nodes] for edge in edges], dtype=float
    )
    observed = np.array(list(scores.values()))
    normal_matrix = design_matrix.T @ design_matrix + np.eye(len(nodes))
    ratings = observed.mean() + np.linalg.solve(
        normal_matrix, design_matrix.T @ (observed - observed.mean())
    )

    result = collect_sorted(queries.provider_fair_rating(spark, folder))
    assert [row[:3] for row in result] == [
        (*node, degree) for node, degree in zip(nodes, design_matrix.sum(axis=0))
    ]
    assert [row[3] for row in result] == pytest.approx(ratings, abs=1e-9)


def test_market_weights_minimize_mse(spark, folder):
    value_cols = ["v_at", "v_iint2", "v_iint3", "v_iint4"]
    medians = run_sql(folder, "FROM forecasts WHERE id_ft = 3").to_pandas()
    deduplicated_pdf = (
        medians[["id_fg", "ts_h", "id_pr", *value_cols]].dropna().drop_duplicates()
    )
    by_provider = deduplicated_pdf.merge(
        load_reference_pdf(folder, "metered_by_group")
    ).groupby("id_pr")

    result = queries.variant_blend_weights(spark, folder).collect()
    assert {row.id_pr: row.n_rows for row in result} == {
        provider: len(provider_pdf)
        for provider, provider_pdf in by_provider
        if len(provider_pdf) >= 24
    }
    for row in result:
        provider_pdf = by_provider.get_group(row.id_pr)
        errors = provider_pdf[value_cols].sub(provider_pdf.v_metered, axis=0).to_numpy()
        weights = np.array([row.w_at, row.w_i2, row.w_i3, row.w_i4])
        blended_errors = errors @ weights
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        assert row.mse == pytest.approx(np.mean(blended_errors**2))
        assert row.mse_day_ahead == pytest.approx(np.mean(errors[:, 0] ** 2))
        # At the optimum, shifting weight towards any single forecast does not lower the error.
        assert (errors.T @ blended_errors / len(provider_pdf)).min() >= row.mse * (
            1 - 1e-9
        )


def test_market_weights_handle_identical_forecasts_and_zero_error_blends(make_tables):
    offsetting_values = {"v_at": 7, "v_iint2": 19, "v_iint3": 19, "v_iint4": 19}
    tables = make_tables(
        forecasts=[
            forecast(hour, value, id_pr=provider, **fields)
            for hour in range(24)
            for provider, value, fields in [
                (1, 12, {}),
                (2, 0, offsetting_values),
                (3, 10, {}),
            ]
        ],
        metered_series=[make_meter_document([[10]] * 24)],
        **make_master_data(1),
    )
    weights_df = blending.fit_market_weights(
        tables.forecasts, load_group_production(tables)
    )
    identical_fit, offsetting_fit, exact_fit = weights_df.orderBy("id_pr").collect()
    assert (identical_fit.mse, offsetting_fit.mse, exact_fit.mse) == pytest.approx(
        (4, 0, 0), abs=1e-9
    )
    assert offsetting_fit.w_at == pytest.approx(0.75)


def test_each_point_is_assigned_to_nearest_centroid(spark, folder):
    readings = load_reference_pdf(folder, "metered_point_hours")
    profiles = compute_daily_profiles(readings)

    result = queries.production_profile_clusters(spark, folder).toPandas()
    result = result.set_index("id_mp").sort_index()
    assert list(result.index) == list(profiles.index)
    assert list(result.n_hours) == list(
        readings.groupby("id_mp").size()[profiles.index]
    )
    centroids = profiles.groupby(result.cluster_id).mean()
    assert list(centroids.index) == [
        cluster_pdf.index.min() for _, cluster_pdf in result.groupby("cluster_id")
    ]
    assert len(centroids) == 4
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result.distance) == pytest.approx(distances.min(axis=1), abs=1e-9)


def test_cluster_inertia_is_at_most_twice_brute_force_optimum(spark, awkward_folder):
    profiles = compute_daily_profiles(
        load_reference_pdf(awkward_folder, "metered_point_hours")
    ).to_numpy()
    assignments = np.eye(4)[list(product(range(4), repeat=len(profiles)))]
    cluster_sums = np.einsum("dpc,ph->dch", assignments, profiles)
    explained_sum_squares = (
        (cluster_sums**2).sum(axis=2) / assignments.sum(axis=1).clip(min=1)
    ).sum(axis=1)
    min_inertia = (profiles**2).sum() - explained_sum_squares.max()

    result = queries.production_profile_clusters(spark, awkward_folder).toPandas()
    assert (result.distance**2).sum() <= 2 * min_inertia


@pytest.mark.parametrize(
    "peaks, clusters", [([3, 3], [0, 0]), ([3, 9, 3, 9, 5], [0, 1, 0, 1, 4])]
)
def test_fewer_than_k_distinct_profiles_form_one_cluster_each(
    spark, make_tables, peaks, clusters
):
    documents = [
        make_meter_document([[0]] * peak + [[n + 1]], id_mp=n)
        for n, peak in enumerate(peaks)
    ]
    tables = make_tables(
        metered_series=[*documents, make_meter_document([[-1]], id_mp=99)]
    )
    result = queries.production_profile_clusters(spark, tables.folder)
    assert collect_sorted(result, "id_mp", "cluster_id") == list(enumerate(clusters))


def test_fitting_raises_when_not_converged(spark):
    points_df = spark.range(200).selectExpr(
        "array(sin(id), cos(3 * id)) AS profile", "sin(id) > 0 AS is_large"
    )
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_classifier(
            points_df.withColumn("features", array_to_vector(points_df.profile)),
            max_passes=2,
        )
    with pytest.raises(ArithmeticError, match="not settled"):
        with_clusters(points_df, 5, max_passes=1)
