"""Test the generic operators against brute-force reference implementations."""

import operator
import random
import statistics
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gatecast.functions.ranges import TimeRange
from gatecast.operators import hoursets, intervals, joins, ordered, runs
from gatecast.operators.components import find_connected_components
from gatecast.operators.documents import may_overlap
from gatecast.operators.linear import solve_conjugate_gradient
from gatecast.plans.forecasts import compute_consensus
from tests.compare import assert_same_rows
from tests.rows import at_hour, collect_sorted, make_meter_document


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_blocked_window_matches_native_window(spark, dice, block_size):
    rows = [
        (key, n, dice.randrange(-5, 9), dice.choice([None, n]))
        for key in (1, 2)
        for n in range(60)
    ]
    df = spark.createDataFrame(
        dice.sample(rows, 80), "key int, n int, value int, maybe int"
    )
    blocked_df = ordered.apply_blocked_window(
        df,
        ["key"],
        "n",
        F.floor(F.col("n") / block_size),
        so_far=ordered.running_sum("value"),
        highest=ordered.running_max("maybe"),
        after=ordered.lead("value"),
        before=ordered.lag("maybe"),
        total=ordered.partition_sum("value"),
    )
    window_spec = Window.partitionBy("key").orderBy("n")
    expected_cols = {
        "so_far": F.sum("value").over(window_spec),
        "highest": F.max("maybe").over(window_spec),
        "after": F.lead("value").over(window_spec),
        "before": F.lag("maybe").over(window_spec),
        "total": F.sum("value").over(Window.partitionBy("key")),
    }
    assert_same_rows(blocked_df, df.withColumns(expected_cols))


def test_rank_handles_ties_and_wide_value_range(spark):
    values = [-1e9, -2.0, 0.0, 0.0, 1e-9, 3.0, 3.0, 3.0000001, 1e12]
    df = spark.createDataFrame(
        [(1, value) for value in values], "key int, value double"
    )
    ranked_df = ordered.apply_blocked_window(
        df, ["key"], "value", ordered.log_scale_block("value"), place=ordered.rank()
    )
    assert collect_sorted(ranked_df, "value", "place") == [
        (v, values.index(v) + 1) for v in values
    ]


def test_consensus_is_exact_and_lazy_for_many_near_equal_forecasts(spark):
    providers_df = spark.range(120_002).selectExpr(
        "1L AS id_fg", "timestamp_seconds(0) AS ts_h", "id AS id_pr", "3 AS id_ft"
    )
    forecasts_df = providers_df.withColumn("v_at", 1000 + F.col("id_pr") / 2**20)
    spark.sparkContext.setJobGroup("building", "the consensus")
    consensus_df = compute_consensus(forecasts_df)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    assert collect_sorted(consensus_df, "n_providers", "median_kwh") == [
        (120_002, 1000 + 60_000.5 / 2**20)
    ]
    block_counts_df = forecasts_df.groupBy(ordered.log_scale_block("v_at")).count()
    assert block_counts_df.agg(F.max("count")).first()[0] < 2000


@pytest.mark.parametrize("bounds", ["[]", "[)", "(]", "()"])
def test_hour_sets_match_direct_comparisons(spark, bounds):
    endpoints = [None, -700_000, -1, 0, 0.5, 1e-9, 7, 23, 23.5, 24, 700_000]
    cases = list(product([0, 0.5], endpoints, endpoints))
    df = spark.createDataFrame(
        [
            (n, *(None if h is None else at_hour(h) for h in case))
            for n, case in enumerate(cases)
        ],
        "n int, origin timestamp, since timestamp, till timestamp",
    )
    hour_sets_df = df.withColumn(
        "hours", hoursets.hours_between("since", "till", bounds)
    )

    lower_op, upper_op = (
        operator.le if bound in "[]" else operator.lt for bound in bounds
    )
    assert collect_sorted(hoursets.explode_hours(hour_sets_df), "n", "ts_h") == [
        (n, origin + hour)
        for n, (origin, start, end) in enumerate(cases)
        for hour in range(24)
        if None not in (start, end)
        and lower_op(start, origin + hour)
        and upper_op(origin + hour, end)
    ]


def test_join_intervals_by_day_returns_each_overlap_once(spark, dice):
    days = [(key, 24 * day + 5) for key in (1, 2, None) for day in range(-20, 40)]
    durations = [-30, 0, 7, 24 * 15, 24 * 16, 24 * 17, 700_000]
    interval_rows = [
        (n, dice.choice([1, 2, None]), dice.randrange(-600, 600)) for n in range(70)
    ]
    interval_rows = [
        (n, key, start, start + durations[n % 7]) for n, key, start in interval_rows
    ]
    joined_df = joins.join_intervals_by_day(
        spark.createDataFrame(
            [(key, at_hour(hour)) for key, hour in days], "key int, ts timestamp"
        ),
        spark.createDataFrame(
            [
                (n, key, at_hour(start), at_hour(end))
                for n, key, start, end in interval_rows
            ]
            + [(99, 1, at_hour(0), None)],
            "n int, key int, since timestamp, till timestamp",
        ),
        ["key"],
        "ts",
        "since",
        "till",
    )
    assert collect_sorted(joined_df, "n", "ts") == [
        (n, hour)
        for n, key, start, end in interval_rows
        for day_key, hour in days
        if key is not None and key == day_key and start // 24 <= hour // 24 <= end // 24
    ]


def test_may_overlap_accounts_for_hour_and_slot_counts(make_tables):
    document_values = [[[1]] * 24, [[1]] * 31, [[1] * 31], []]
    documents = [make_meter_document(hours) for hours in document_values]
    documents += [make_meter_document([[1]], ts=at_hour(start)) for start in (40, 41)]
    documents_df = make_tables(metered_series=documents).metered_series
    overlapping_df = documents_df.where(
        may_overlap(TimeRange(at_hour(30), at_hour(40)))
    )
    assert collect_sorted(overlapping_df, "doc_id") == [(2,), (3,), (5,)]


def test_find_new_rows_uses_null_safe_equality(spark):
    incoming_df = spark.createDataFrame(
        [(1, None), (1, 2), (1, 2), (None, None)], "a int, b int"
    )
    existing_df = spark.createDataFrame([(1, None), (2, 2)], "a int, b int")
    assert collect_sorted(joins.find_new_rows(incoming_df, existing_df)) == [
        (1, 2),
        (None, None),
    ]


def test_flatten_by_priority_matches_hourly_brute_force(spark, dice):
    starts = [dice.randrange(400) for _ in range(90)]
    interval_rows = [
        (start, start + dice.choice([1, 2, 5, 9, 70]), dice.randrange(3))
        for start in starts
    ]
    interval_rows += [(500 + n, 600 - n, n % 2) for n in range(40)]
    hourly_values = [None] * 600
    for start, end, value in interval_rows:
        hourly_values[start:end] = [value] * (end - start)
    expected_runs = [
        (value, list(hours))
        for value, hours in groupby(range(600), hourly_values.__getitem__)
    ]

    df = spark.createDataFrame(
        [
            (1, at_hour(start), at_hour(end), n, value)
            for n, (start, end, value) in enumerate(interval_rows)
        ],
        "key int, since timestamp, till timestamp, layer int, value int",
    )
    assert collect_sorted(
        intervals.flatten_by_priority(df, ["key"], "since", "till", ["layer"], "value")
    ) == [
        (1, hours[0], hours[-1] + 1, value)
        for value, hours in expected_runs
        if value is not None
    ]


def test_sweep_line_treats_adjacent_intervals_as_non_overlapping(spark):
    df = spark.createDataFrame(
        [
            (1, at_hour(start), at_hour(end))
            for start, end in [(0, 2), (2, 5), (3, 4), (3, 4), (7, 7)]
        ],
        "key int, since timestamp, till timestamp",
    )
    segments_df = intervals.sweep_line(df, ["key"], "since", "till")
    assert collect_sorted(segments_df, "at", "until", "cover") == [
        (0, 2, 1),
        (2, 3, 1),
        (3, 4, 3),
        (4, 5, 1),
        (5, 7, 0),
        (7, None, 0),
    ]


def test_groups_hours_into_consecutive_runs_and_sessions(spark):
    rows = [(1, at_hour(hour)) for hour in (0, 0.5, 1, 2, 5, 9)]
    df = spark.createDataFrame(rows, "key int, ts_h timestamp")
    columns = ("first_hour", "last_hour", "n_hours")
    consecutive_df = runs.aggregate_consecutive_hours(df, ["key"])
    assert collect_sorted(consecutive_df, *columns) == [
        (0, 2, 3),
        (0.5, 0.5, 1),
        (5, 5, 1),
        (9, 9, 1),
    ]
    assert collect_sorted(runs.sessionize_hours(df, ["key"], 3), *columns) == [
        (0, 5, 5),
        (9, 9, 1),
    ]


def test_connected_components_handle_long_chain_star_and_self_loop(spark, dice):
    chain = dice.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((250, n) for n in range(200, 240)), (300, 300)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    expected_star = [(n, 200) for n in (*range(201, 240), 250)]
    assert (
        collect_sorted(components_df) == [(n, 0) for n in range(1, 100)] + expected_star
    )


def test_conjugate_gradient_solves_tridiagonal_system(spark):
    targets = [3.0, -1.0, 0.0, 8.0, 2.5]
    equations_df = spark.createDataFrame(
        [(0, n, target, 3.0) for n, target in enumerate(targets)],
        "chain int, n int, target double, scale double",
    )
    window_spec = Window.partitionBy("chain").orderBy("n")
    neighbour_sum = F.lag("direction", 1, 0).over(window_spec) + F.lead(
        "direction", 1, 0
    ).over(window_spec)

    def apply_matrix(state_df):
        return state_df.withColumn("image", 3 * F.col("direction") - neighbour_sum)

    solution_df = solve_conjugate_gradient(equations_df, apply_matrix)
    matrix = 3 * np.eye(5) - np.eye(5, k=1) - np.eye(5, k=-1)
    solution = [value for _, value in collect_sorted(solution_df, "n", "solution")]
    assert solution == pytest.approx(np.linalg.solve(matrix, targets), abs=1e-9)
    with pytest.raises(ArithmeticError):
        solve_conjugate_gradient(equations_df, apply_matrix, max_passes=1)
