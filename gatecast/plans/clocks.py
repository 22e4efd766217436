"""Evaluate forecasts with and without timing quirks, computing the shared inputs once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import GATES, GROUP_HOUR, NO_TIMING_QUIRKS, TimingQuirks
from gatecast.operators.joins import join_copartitioned
from gatecast.plans.availability import pivot_gates, compute_market_curves
from gatecast.plans.conditions import load_plant_limits
from gatecast.plans.evaluation import score_forecasts
from gatecast.plans.gates import aggregate_outcomes_by_group, compute_point_outcomes
from gatecast.plans.metered import load_group_production
from gatecast.plans.outages import build_outage_envelopes
from gatecast.plans.series import compute_actual_availability
from gatecast.plans.spine import get_closures, build_reported_days
from gatecast.sources.tables import Tables
from gatecast.sources.workspace import materialize


def evaluate_published_and_corrected(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the published and corrected evaluations.

    Capacity, grid limits, actual availability and the selected outage events are materialized
    once and reused by both.
    """
    closures = get_closures(*GATES)
    planned = tables.planned_series
    envelopes = build_outage_envelopes(tables.outage_events, tables.series_definitions)
    outcomes = materialize(
        compute_point_outcomes(build_reported_days(planned), envelopes, closures),
        "outcomes",
    )
    shared_inputs = [*load_plant_limits(tables), compute_actual_availability(planned)]
    conditions = materialize(
        join_copartitioned(shared_inputs, GROUP_HOUR, "full"), "conditions"
    )

    def build_evaluation(point_outcomes: DataFrame, clocks: TimingQuirks) -> DataFrame:
        asof_df = aggregate_outcomes_by_group(point_outcomes, closures)
        curves = compute_market_curves(
            pivot_gates(asof_df, conditions.select(*GROUP_HOUR, "v_av"))
        )
        inputs = [
            load_group_production(tables, clocks=clocks),
            conditions.drop("v_av"),
            curves,
        ]
        return score_forecasts(
            tables.forecasts, join_copartitioned(inputs, GROUP_HOUR, "left")
        )

    corrected_outcomes = outcomes.withColumn("clock_minutes", F.lit(0))
    return build_evaluation(outcomes, TimingQuirks()), build_evaluation(
        corrected_outcomes, NO_TIMING_QUIRKS
    )
