"""Tests for data quality checks and simple models, using small inputs and hand-computed results.

Timestamps are expressed in hours, and dates in days, since Monday 2024-03-25. Models train on data before hour 168.
"""

from tests.rows import (
    HOUR_MS,
    at_hour,
    make_document,
    event,
    forecast,
    make_hourly_forecasts,
    make_master_data,
    make_meter_document,
    make_hourly_meter_document,
    point,
)


def test_evaluation_coverage_assigns_first_matching_outcome(ask):
    extra_forecasts = [
        forecast(0, 1),
        forecast(9, 1, id_ft=1),
        forecast(0, 1, id_fg=None, id_ft=1),
    ]
    assert ask(
        "evaluation_coverage",
        forecasts=make_hourly_forecasts([1, 1, None, None]) + extra_forecasts,
        metered_series=[make_hourly_meter_document([1, 1, 1])],
        raw_series=[make_document(16, [[5], [0]])],
    ) == [
        (1, "no_capacity", 1, 1),
        (1, "no_metered", 1, 1),
        (1, "null_forecast", 1, 1),
        (1, "null_key", 1, 0),
        (1, "other_type", 1, 1),
        (1, "scored", 2, 1),
    ]


def test_distinguishes_duplicate_from_conflicting_forecasts(ask):
    forecasts = (
        make_hourly_forecasts([2, 1, 9])
        + make_hourly_forecasts([2, 3], hour_no=7)
        + [forecast(1, None)]
    )
    conflicts = ask("forecast_conflicts", forecasts=forecasts)
    assert conflicts == [
        (1, 0, 1, 3, 2, 1, False, 2, 2),
        (1, 1, 1, 3, 3, 3, True, 1, 3),
    ]


def test_shape_audit_flags_malformed_and_duplicate_documents(ask):
    documents = [
        *[make_hourly_meter_document([1] * 24, gr=60)] * 2,
        make_hourly_meter_document([None] * 23, gr=60, id_mp=2),
        make_meter_document([[1, 1]] * 24, gr=60, id_fg=None),
    ]
    assert [
        row[1:] for row in ask("document_shape_audit", metered_series=documents)
    ] == [
        (2, "repeated_key"),
        (3, "hour_count"),
        (3, "no_values"),
        (4, "null_header"),
        (4, "slot_count"),
    ]


def test_integrity_audit_reports_ids_missing_from_master_data(ask):
    assert ask(
        "reference_integrity_audit",
        forecasts=[forecast(0, 1), forecast(0, 1, id_fg=4)],
        metered_series=[
            make_hourly_meter_document([], id_mp=id_mp) for id_mp in (1, 9, 9, -1, None)
        ],
        outage_events=[event(0, 1, 0, id_series=5)],
    ) == [
        ("forecasts", 4, "id_fg", 1),
        ("metered_series", 9, "id_mp", 2),
        ("outage_events", 5, "id_series", 1),
    ]


def test_detects_validity_overlaps_and_gaps(ask):
    periods = [(0, 4), (2, 6), (3, 5), (6, 8), (10, 12), (20, 15)]
    details = [
        {"id_mp": 1, "start_validity": at_hour(start), "end_validity": at_hour(end)}
        for start, end in periods
    ]
    intervals = ask("validity_overlaps_gaps", meter_point_details=details)
    assert intervals == [(1, 2, 5, "overlap", 3), (1, 8, 10, "gap", 0)]


def test_groups_sharing_meter_points_form_connected_components(ask):
    memberships = [(2, 1), (2, 2), (3, 2), (4, 4), (5, -1)]
    documents = [
        make_hourly_meter_document([], id_fg=id_fg, id_mp=id_mp)
        for id_fg, id_mp in memberships
    ]
    components = ask("linked_group_components", metered_series=documents)
    assert components == [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 1)]


def test_metered_gaps_include_leading_and_trailing_gaps(ask):
    gaps = ask(
        "metered_gaps",
        metered_series=[make_hourly_meter_document([0, None, None, 5])],
        **make_master_data(1, 2)
    )
    assert gaps == [
        (1, -168, -1, 168),
        (1, 1, 2, 2),
        (1, 4, 335, 332),
        (2, -168, 335, 504),
    ]


def test_gap_fill_interpolates_only_short_gaps(ask):
    rows = ask(
        "metered_gap_fill",
        metered_series=[make_hourly_meter_document([0, None, None, 9, *[None] * 7, 1])],
    )
    expected = [
        (0, 0, False),
        (1, 3, True),
        (2, 6, True),
        (3, 9, False),
        (11, 1, False),
    ]
    assert [row[1:] for row in rows] == expected


def test_flatlines_require_consecutive_positive_values(ask):
    assert ask(
        "metered_flatlines",
        metered_series=[
            make_hourly_meter_document([5] * 6 + [0] * 6 + [7] * 5 + [None] + [7] * 6)
        ],
        raw_series=[make_document(16, [[5]])],
    ) == [(1, 0, 5, 6, 5, True), (1, 18, 23, 6, 7, False)]


def test_telemetry_reconciliation_compares_only_matched_hours(ask):
    assert ask(
        "metered_telemetry_reconcile",
        metered_series=[
            make_hourly_meter_document([7, 2]),
            make_hourly_meter_document([1], id_mp=2),
        ],
        raw_series=[make_document(1, [[4, 6], [None], [3]])],
    ) == [(1, 0, 1, 1, 1, 7, 5, 2)]


def test_early_outage_hours_are_unserved_with_negative_utc_offset(ask):
    assert ask(
        "unserved_outage_hours",
        planned_series=[make_document(9, [[100]] * 24, offset_ms=-3 * HOUR_MS)],
        outage_events=[event(0, 5, 40)],
    ) == [(1, 0, "previous_day", 3, 40)]


def test_document_is_late_when_delay_exceeds_one_day(ask):
    documents = [
        make_hourly_meter_document([], last_m=ts)
        for ts in (at_hour(30), at_hour(48), at_hour(84), None)
    ]
    assert ask("metered_arrival_delay", metered_series=documents) == [
        (1, 4, 1, 1, 30, 60)
    ]


def test_null_forecasts_count_as_delivery_gaps(ask):
    gaps = ask(
        "forecast_delivery_gaps",
        forecasts=[*make_hourly_forecasts([1, None, None, 1, 1]), forecast(7, 1)],
    )
    assert gaps == [(1, 1, 3, 1, 2, 2), (1, 1, 3, 5, 6, 2)]


def test_power_curve_pools_non_monotonic_bins(ask):
    assert ask(
        "wind_power_curve",
        raw_series=[make_document(4, [[1], [1, 1.4], [2], [3]])],
        metered_series=[make_hourly_meter_document([10, 8, 3, 20])],
    ) == [(1, 2, 2, 9, 7), (1, 4, 1, 3, 7), (1, 6, 1, 20, 20)]
