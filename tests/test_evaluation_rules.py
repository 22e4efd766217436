"""Test the evaluation rules against hand-calculated cases.

Each case has its own group, with a single meter point and outage series that share the group's ID.
"""

import pytest

from gatecast.domain import GATES, NO_TIMING_QUIRKS
from gatecast.plans import queries
from gatecast.plans.evaluation import evaluate
from gatecast.sources.workspace import materialize
from tests.rows import (
    HOUR_MS,
    at_hour,
    make_document,
    event,
    forecast,
    collect_sorted,
    make_master_data,
    make_meter_document,
    window,
)

SECOND = 1 / 3600
DAY_AHEAD_CLOSURE = -12

CASES = {
    "window around an outage": {"events": [event(10, 14, 50, **window(8, 16))]},
    "gap within a plan": {
        "events": [event(4, 6, 20, **window(0, 24)), event(10, 12, 20, **window(0, 24))]
    },
    "filed around the closure": {
        "events": [
            event(0, 23, 10, filed=-50),
            event(0, 23, 20, filed=DAY_AHEAD_CLOSURE + 0.9 * SECOND),
            event(0, 23, 30, filed=DAY_AHEAD_CLOSURE + SECOND),
        ]
    },
    "filed in the same second": {
        "events": [event(1, 9, 10), event(0, 9, 30), event(0, 9, 20)]
    },
    "news at every gate": {
        "events": [
            event(0, 23, 90),
            *(event(0, 23, h, filed=h) for h in (6, 8, 12, 16, 18)),
        ]
    },
    "known only intraday": {"events": [event(0, 23, 40, filed=3)]},
    "withdrawn intraday": {"events": [event(0, 23, 80), event(0, 23, None, filed=10)]},
    "next local day": {
        "events": [event(0, 23, 80), event(0, 23, 30, filed=10)],
        "clock": {"offset_ms": HOUR_MS},
    },
    "between two local days": {
        "events": [event(0, 23, 80)],
        "clock": {"offset_ms": HOUR_MS // 2},
    },
    "hourly availability": {
        "events": [event(0, 23, 80), event(0, 23, 30, filed=10)],
        "clock": {"gr": 60},
    },
}


@pytest.fixture(scope="module")
def case_tables(make_tables):
    cases_by_id = dict(enumerate(CASES.values()))
    return make_tables(
        forecasts=[
            forecast(hour, 10, id_fg=n) for n in cases_by_id for hour in range(24)
        ],
        metered_series=[
            make_meter_document([[4]] * 24, id_fg=n, id_mp=n) for n in cases_by_id
        ],
        planned_series=[
            make_document(9, [[70]] * 24, id_fg=n, id_mp=n, **case.get("clock", {}))
            for n, case in cases_by_id.items()
        ],
        outage_events=[
            outage | {"id_series": n}
            for n, case in cases_by_id.items()
            for outage in case["events"]
        ],
        **make_master_data(*cases_by_id),
    )


@pytest.fixture(scope="module")
def published(case_tables):
    return materialize(evaluate(case_tables), "cases")


@pytest.fixture(scope="module")
def corrected(case_tables):
    return materialize(evaluate(case_tables, NO_TIMING_QUIRKS), "cases")


def get_availability_curve(evaluation_df, case: str, market: str = "at") -> list[float]:
    case_df = evaluation_df.where(f"id_fg = {list(CASES).index(case)}")
    return [
        value for _, value in collect_sorted(case_df, "ts_h", f"availability_{market}")
    ]


def test_event_applies_to_entire_reference_window(published):
    assert (
        get_availability_curve(published, "window around an outage")
        == [100] * 8 + [50] * 9 + [100] * 7
    )


def test_gap_between_outages_in_same_plan_is_fully_available(published):
    assert (
        get_availability_curve(published, "gap within a plan")
        == [20] * 7 + [100] * 3 + [20] * 14
    )


def test_uses_latest_event_as_of_gate_closure_at_second_precision(published):
    assert get_availability_curve(published, "filed around the closure") == [20] * 24


def test_breaks_ties_by_earliest_start_then_lowest_value(published):
    assert (
        get_availability_curve(published, "filed in the same second")
        == [20] * 10 + [100] * 14
    )


def test_each_market_uses_its_own_gate_closures(published):
    case = "news at every gate"
    assert get_availability_curve(published, case, "at") == [90] * 24
    assert get_availability_curve(published, case, "i2") == [90] * 12 + [12] * 12
    assert (
        get_availability_curve(published, case, "i3") == [90] * 8 + [8] * 8 + [16] * 8
    )
    assert (
        get_availability_curve(published, case, "i4")
        == [90] * 6 + [6] * 6 + [12] * 6 + [18] * 6
    )


def test_ignores_intraday_updates_without_day_ahead_availability(published):
    assert get_availability_curve(published, "known only intraday", "i4") == [100] * 24


def test_null_intraday_value_defaults_to_full_availability(published):
    assert (
        get_availability_curve(published, "withdrawn intraday", "i2")
        == [80] * 12 + [100] * 12
    )


def test_hours_in_next_local_day_use_next_gate_closure(published):
    assert get_availability_curve(published, "next local day") == [80] * 23 + [30]


def test_hour_starting_at_2330_local_time_matches_no_gate(published):
    assert get_availability_curve(published, "between two local days") == [80] * 23 + [
        100
    ]


def test_hourly_documents_shift_one_hour_only_with_timing_quirks(published, corrected):
    case = "hourly availability"
    assert get_availability_curve(published, case, "i2") == [80] * 11 + [30] * 12 + [80]
    assert get_availability_curve(corrected, case, "i2") == [80] * 12 + [30] * 12


def test_disabling_timing_quirks_leaves_other_cases_unchanged(published, corrected):
    other_cases_filter = f"id_fg != {list(CASES).index('hourly availability')}"
    assert collect_sorted(published.where(other_cases_filter)) == collect_sorted(
        corrected.where(other_cases_filter)
    )


def test_adjusts_caps_and_scores_forecasts(make_tables):
    tables = make_tables(
        forecasts=[
            *(forecast(0, 10, id_ft=forecast_type) for forecast_type in (3, 3, 6, 5)),
            forecast(1, 40),
            forecast(2, 10),
            forecast(3, None),
            forecast(9, 10),
        ],
        planned_series=[
            make_document(9, [[70]] * 4),
            make_document(10, [[], [3, 4], [None], [7]]),
        ],
        raw_series=[make_document(16, [[1, 8, None], [8], [0]])],
        metered_series=[make_meter_document([[6]] * 4)],
        outage_events=[event(0, 23, 50)],
        **make_master_data(1),
    )
    columns = (
        "ts_h",
        "id_ft",
        "grid_limit",
        "forecast_at",
        "error_da",
        "errorcap_da",
        "error_baf",
    )
    assert collect_sorted(evaluate(tables), *columns) == [
        (0, 3, None, 5, -1, -0.125, 4),
        (0, 6, None, 10, 4, 0.5, 4),
        (1, 3, 7, 7, 1, 0.125, 34),
        (2, 3, 0, 0, -6, None, 4),
        (3, 3, 7, None, None, None, None),
    ]


def test_capacity_is_counted_once_per_validity_period(spark, make_tables):
    periods = [(1, 3), (2, 4)]
    tables = make_tables(
        raw_series=[make_document(16, [[5]] * 5), make_document(16, [[5]] * 5)],
        meter_point_details=[
            *(
                {
                    "id_mp": 1,
                    "start_validity": at_hour(start),
                    "end_validity": at_hour(end),
                }
                for start, end in periods
            ),
            {"id_mp": 1, "start_validity": at_hour(0), "end_validity": None},
        ],
    )
    capacity_df = queries.capacity_by_group(spark, tables.folder)
    assert collect_sorted(capacity_df, "ts_h", "capacity") == [(1, 5), (2, 10), (3, 5)]


def test_metered_by_group_shifts_second_slot_one_hour_and_excludes_inactive_points(
    spark, make_tables
):
    tables = make_tables(
        metered_series=[
            make_meter_document([[1, 2], [10], [None]]),
            make_meter_document([[99]], id_mp=2),
        ],
        meter_points=[{"id_mp": 1, "id_status": 4}, {"id_mp": 2, "id_status": 3}],
    )
    assert collect_sorted(queries.metered_by_group(spark, tables.folder)) == [
        (1, 0, 1),
        (1, 1, 12),
    ]


def test_modified_since_filter_is_inclusive(spark, make_tables):
    modified_times = [at_hour(5 - SECOND), at_hour(5), None]
    tables = make_tables(
        metered_series=[make_meter_document([[1]], last_m=ts) for ts in modified_times]
    )
    assert collect_sorted(
        queries.metered_changed_slots(spark, tables.folder, at_hour(5)), "doc_id"
    ) == [(2,)]


def test_point_with_many_groups_and_events_avoids_join_explosion(spark, make_tables):
    """A cross join of these documents, events and gate closures would produce 12 billion rows."""
    tables = make_tables(
        planned_series=[make_document(9, [[]] * 2, id_fg=n) for n in range(10_000)],
        outage_events=[event(0, 1, n, filed=-13 - n * SECOND) for n in range(100_000)],
        **make_master_data(1),
    )
    availability_df = queries.gate_availability(spark, tables.folder)
    assert collect_sorted(availability_df.groupBy("availability").count()) == [
        (0, 10_000 * 2 * len(GATES))
    ]
