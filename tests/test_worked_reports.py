"""Tests for reports, using small inputs and hand-computed results.

Timestamps are expressed in hours, and dates in days, since Monday 2024-03-25.
"""

from hashlib import sha256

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
    price,
    window,
)


def test_accuracy_scorecard(ask):
    null_columns = dict.fromkeys(["v_iint2", "v_iint3", "v_iint4", "v_baf"])
    assert ask(
        "accuracy_scorecard",
        forecasts=make_hourly_forecasts([13, 6], **null_columns),
        metered_series=[make_hourly_meter_document([10, 10])],
        raw_series=[make_document(16, [[20]])],
    ) == [(1, 1, 3, "da", 2, -0.5, 3.5, 3.535534, 0.15)]


def test_group_is_counted_once_per_attribute_value(ask):
    assert ask(
        "accuracy_by_attributes",
        forecasts=[forecast(0, 13), forecast(0, 5, id_fg=2)],
        metered_series=[
            make_hourly_meter_document([10]),
            make_hourly_meter_document([10], id_fg=2, id_mp=3),
        ],
        meter_points=[
            point(1, country=" ES", mp_class="wind"),
            point(2, country="es", mp_class="solar"),
            point(3, id_fg=2, country="ES", client="", mp_class="wind"),
        ],
    ) == [
        ("all", "all", 3, 2, 2, 4, None),
        ("client", "unknown", 3, 2, 2, 4, None),
        ("country", "es", 3, 2, 2, 4, None),
        ("mp_class", "solar", 3, 1, 1, 3, None),
        ("mp_class", "wind", 3, 2, 2, 4, None),
    ]


def test_intraday_gain_groups_by_local_hour(ask):
    assert ask(
        "intraday_gain_by_hour",
        forecasts=make_hourly_forecasts(
            [14, 14], 23, v_iint2=12, v_iint3=11, v_iint4=13
        ),
        metered_series=[make_hourly_meter_document([10] * 25)],
        planned_series=[make_document(9, [], offset_ms=2 * HOUR_MS)],
    ) == [(3, 1, 1, 4, 2, 1, 3, 0.25)]


def test_error_attribution(ask):
    assert ask(
        "error_attribution",
        forecasts=[*make_hourly_forecasts([100, 10]), forecast(0, 100)],
        metered_series=[make_hourly_meter_document([30, 10])],
        planned_series=[make_document(9, [[25]]), make_document(10, [[40]])],
        outage_events=[event(0, 0, 50)],
    ) == [(1, 1, 2, 35, 10, 5, 2.5)]


def test_worst_hours_break_ties_by_time(ask):
    rows = ask(
        "worst_hours_per_group",
        forecasts=make_hourly_forecasts([5, 9, 9, 1, 2, 3, 4, 6, 7, 8, 0, -10]),
        metered_series=[make_hourly_meter_document([0] * 12)],
    )
    assert [row[1:3] for row in rows] == list(
        enumerate([11, 1, 2, 9, 8, 7, 0, 6, 5, 4], 1)
    )


def test_late_documents_add_or_restate_hours(ask):
    assert ask(
        "evaluation_restatement_diff",
        forecasts=make_hourly_forecasts([20, 20, 20]),
        metered_series=[
            make_hourly_meter_document([10, None, 7]),
            make_hourly_meter_document([2, 4, 0], last_m=at_hour(264)),
        ],
    ) == [(1, 0, "restated", 10, 12, 10, 8), (1, 1, "added", None, 4, None, 16)]


def test_clock_impact_of_second_meter_slot(ask):
    assert ask(
        "evaluation_clock_impact",
        forecasts=make_hourly_forecasts([10, 10]),
        metered_series=[make_meter_document([[4, 6]])],
    ) == [(1, 2, 5, 1, 0)]


def test_weekly_ranking_allows_ties_and_reports_previous_week_rank(ask):
    week1_values = [(1, [2] * 24), (2, [-2] * 24), (3, [1] * 24), (4, [0] * 23)]
    week2_rows = [
        *make_hourly_forecasts([1] * 24, 168),
        *make_hourly_forecasts([5] * 24, 168, id_pr=4),
    ]
    assert ask(
        "provider_weekly_ranking",
        forecasts=[
            row
            for id_pr, values in week1_values
            for row in make_hourly_forecasts(values, id_pr=id_pr)
        ]
        + week2_rows,
        metered_series=[make_hourly_meter_document([0] * 192)],
    ) == [
        (1, 0, 1, 24, 2, 2, None),
        (1, 0, 2, 24, 2, 2, None),
        (1, 0, 3, 24, 1, 1, None),
        (1, 7, 1, 24, 1, 1, 2),
        (1, 7, 4, 24, 5, 2, None),
    ]


def test_rolling_accuracy_uses_seven_day_window(ask):
    assert ask(
        "rolling_accuracy",
        forecasts=[
            *make_hourly_forecasts([12, 6]),
            forecast(144, 13),
            forecast(168, 9),
        ],
        metered_series=[make_hourly_meter_document([10] * 169)],
    ) == [
        (1, 1, 3, 0, 2, 3, 2, 3, -1),
        (1, 1, 3, 6, 1, 3, 3, 3, 0.333333),
        (1, 1, 3, 7, 1, 1, 2, 2, 1),
    ]


def test_portfolio_errors_are_netted_only_within_same_hour(ask):
    assert ask(
        "portfolio_netting",
        forecasts=make_hourly_forecasts([3, -1])
        + make_hourly_forecasts([-1, -2], id_fg=2),
        metered_series=[
            make_hourly_meter_document([0, 0]),
            make_hourly_meter_document([0, 0], id_fg=2),
        ],
    ) == [(1, 3, 0, 2, 7, 2, 3, 0.714286)]


def test_persistence_skill_requires_reading_at_two_day_lag(ask):
    assert ask(
        "persistence_skill",
        forecasts=make_hourly_forecasts([13, 99], 48),
        metered_series=[
            make_hourly_meter_document([4]),
            make_hourly_meter_document([10, 10], ts=at_hour(48)),
        ],
    ) == [(1, 1, 1, 3, 6, 0.5)]


def test_quantile_scores_include_crossed_quantiles(ask):
    quantiles_by_provider = {1: ([0, 12, 9], [10, 20, 5]), 2: ([8], [14]), 3: ([8], [])}
    assert ask(
        "quantile_forecast_scores",
        forecasts=[
            row
            for id_pr, (low, high) in quantiles_by_provider.items()
            for row in make_hourly_forecasts(low, id_pr=id_pr, id_ft=1)
            + make_hourly_forecasts(high, id_pr=id_pr, id_ft=5)
        ],
        metered_series=[make_hourly_meter_document([10, 10, 7])],
    ) == [
        (1, 1, 3, 1, 0.333333, 4.666667, 1.533333, 0.933333),
        (1, 2, 1, 0, 1, 6, 0.2, 0.4),
    ]


def test_ramp_detection_allows_one_hour_lag_but_requires_same_direction(ask):
    assert ask(
        "ramp_detection_skill",
        forecasts=make_hourly_forecasts([0, 0, 10, 10, 10, 30, 30]),
        metered_series=[make_hourly_meter_document([0, 10, 10, 10, 0, 0, 9])],
        raw_series=[make_document(16, [[50]] * 7)],
    ) == [(1, 1, 6, 2, 2, 1, 1)]


def test_audit_sample_is_reproducible_from_key_hashes(ask):
    keys = (f"1|1|{at_hour(hour).timestamp():.0f}000000" for hour in range(30))
    hashes = {hour: sha256(key.encode()).hexdigest() for hour, key in enumerate(keys)}
    sampled_hours = sorted(sorted(hashes, key=hashes.get)[:20])
    assert ask(
        "stratified_audit_sample",
        forecasts=make_hourly_forecasts([3] * 30),
        metered_series=[make_hourly_meter_document([1] * 30)],
    ) == [(1, hour, 1, hashes[hour], 2, 1.5) for hour in sampled_hours]


def test_availability_surprise_counts_only_unannounced_unavailability(ask):
    assert ask(
        "availability_surprise",
        planned_series=[make_document(9, [[40], [100], [90]])],
        outage_events=[event(0, 1, 50)],
        raw_series=[make_document(16, [[200]])],
    ) == [(1, 0, 3, 66.666667, 76.666667, 2, 20)]


def test_availability_is_weighted_by_capacity(ask):
    plants = {1: ([0, 100], 10), 2: ([100], 30), 3: ([0], 0)}
    assert ask(
        "capacity_weighted_availability",
        planned_series=[
            make_document(9, [slots], id_mp=id_mp)
            for id_mp, (slots, _) in plants.items()
        ],
        raw_series=[
            make_document(16, [[kw]], id_mp=id_mp) for id_mp, (_, kw) in plants.items()
        ],
    ) == [(1, 0, 2, 40, 35, 87.5)]


def test_curtailment_episode_ends_when_within_limit_or_data_is_missing(ask):
    assert ask(
        "curtailment_episodes",
        forecasts=make_hourly_forecasts([11, 15, 10, 12, None, 13, 14, 99]),
        planned_series=[make_document(10, [[10]] * 7)],
    ) == [(1, 1, 0, 1, 2, 6, 5), (1, 1, 3, 3, 1, 2, 2), (1, 1, 5, 6, 2, 7, 4)]


def test_missing_hour_does_not_start_new_capacity_period(ask):
    assert ask(
        "capacity_change_history",
        raw_series=[make_document(16, [[5], [5], [None], [5], [8], [5]])],
    ) == [(1, 1, 0, 4, 5, None, 3), (1, 1, 4, 5, 8, 5, 1), (1, 1, 5, None, 5, 8, 1)]


def test_daily_production_uses_local_day_boundaries(ask):
    assert ask(
        "local_day_production",
        metered_series=[
            make_hourly_meter_document([1] * 20 + [3, 3, 5], offset_ms=2 * HOUR_MS)
        ],
        raw_series=[make_document(16, [[4], [4], [0]])],
    ) == [(1, 0, 22, 26, 3, 20, 0.25), (1, 1, 1, 5, 5, 22, None)]


def test_merges_adjacent_outages_and_ignores_cancellations(ask):
    events = [
        event(0, 2, 50),
        event(2, 5, 20),
        event(1, 3, 70),
        event(6, 7, 0),
        event(5, 6, 100),
    ]
    assert ask("outage_merged_periods", outage_events=events) == [
        (1, 0, 5, 3, 20),
        (1, 6, 7, 1, 0),
    ]


def test_outage_version_history(ask):
    plan = [(4, 6, 50, -10), (8, 9, 20, -10), (5, 6, 100, 7)]
    events = [event(*segment, **window(0, 24)) for segment in plan]
    assert ask("outage_version_history", outage_events=events) == [
        (1, 0, 24, 1, -10, 7, 2, 4, 9, 20, 50_400, None),
        (1, 0, 24, 2, 7, None, 1, 5, 6, 100, -7200, 3600),
    ]


def test_effective_timeline_uses_latest_announcement(ask):
    events = [
        event(0, 10, 50, 1),
        event(3, 5, 100, 2),
        event(10, 12, 50, 0),
        event(13, 14, 50),
    ]
    intervals = ask("outage_effective_timeline", outage_events=events)
    assert intervals == [(1, 0, 3, 50), (1, 3, 5, 100), (1, 5, 12, 50), (1, 13, 14, 50)]


def test_adjacent_outages_are_not_concurrent(ask):
    events = [
        event(0, 4, 0),
        event(4, 6, 0, id_series=2),
        event(5, 7.5, 0, id_series=3),
    ]
    peaks = ask(
        "concurrent_outage_peaks", outage_events=events, **make_master_data(1, 2, 3)
    )
    assert peaks == [(1, 3, 2, 5, 7.5)]


def test_imbalance_cost_uses_spread_of_latest_complete_prices(ask):
    assert ask(
        "imbalance_cost",
        forecasts=[*make_hourly_forecasts([3100, 0, 5]), forecast(0, 1100)],
        metered_series=[make_hourly_meter_document([100, 500, 0])],
        meter_points=[
            point(1, country=" ES"),
            point(2, country="pt"),
            point(3, country=""),
        ],
        imbalance_prices=[
            price(9, 0, 80, published=1),
            price(2, 0, 90, published=2),
            price(3, 0, None, published=3),
            price(4, 1, 80),
            price(5, 2, 80, country="pt"),
        ],
    ) == [(1, 3, 0, 3, 1, 3000, 500, 120, 15, 135)]


def test_long_group_settles_at_short_price_when_country_is_short(ask):
    assert ask(
        "client_settlement",
        forecasts=[forecast(0, 1000), forecast(0, 1400, id_pr=2)],
        metered_series=[
            make_hourly_meter_document([300]),
            make_hourly_meter_document([-100], id_mp=2),
            make_hourly_meter_document([400], id_mp=3, id_fg=2),
        ],
        meter_points=[
            point(1, country="es", client="A"),
            point(2),
            point(3, id_fg=2, country="ES", client="a "),
        ],
        imbalance_prices=[price(1, 0, 80)],
    ) == [("a", "es", 0, 2, 700, 35, 10.5), ("unknown", "es", 0, 1, -100, -5, 7.5)]


def test_backtest_defers_meter_data_at_or_after_cutoff_to_next_selection(ask):
    values_by_provider = {1: ([11] * 24, 5), 2: ([18] * 24, 9), 3: ([10] * 23, 10)}
    assert ask(
        "provider_selection_backtest",
        forecasts=[
            row | {"id_pr": id_pr}
            for id_pr, (history, test_value) in values_by_provider.items()
            for row in (
                *make_hourly_forecasts(history),
                forecast(48, test_value),
                forecast(72, 0),
            )
        ],
        metered_series=[
            make_hourly_meter_document([10] * 24, last_m=at_hour(23)),
            make_hourly_meter_document([10] * 24, last_m=at_hour(24)),
            make_hourly_meter_document([10], ts=at_hour(48), last_m=None),
        ],
    ) == [(1, 2, 2, 1, 1, 1, 5, 1), (1, 3, 2, 2, 2, 0, None, None)]
