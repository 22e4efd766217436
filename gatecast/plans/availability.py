"""Availability curves per market, built from the availability as of each gate closure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.domain import (
    DAY_AHEAD,
    GATES,
    GROUP_HOUR,
    INTRADAY_GATE_HOURS,
    MARKET_GATES,
    TimingQuirks,
)
from gatecast.operators.joins import join_copartitioned
from gatecast.plans.gates import compute_asof_group_availability, serves
from gatecast.plans.outages import build_outage_envelopes
from gatecast.plans.series import compute_actual_availability
from gatecast.plans.spine import get_closures, build_reported_days
from gatecast.sources.tables import Tables


def load_gate_availability(
    tables: Tables, gates: Sequence[str] = GATES, clocks: TimingQuirks = TimingQuirks()
) -> DataFrame:
    """Run `compute_asof_group_availability` on the stored documents and events."""
    envelopes = build_outage_envelopes(tables.outage_events, tables.series_definitions)
    return compute_asof_group_availability(
        build_reported_days(tables.planned_series, clocks), envelopes, gates
    )


def load_day_ahead_availability(tables: Tables) -> DataFrame:
    """Return the minimum day-ahead availability `av_da` (nullable) per group and hour."""
    min_expr = f"array_min({_served_values_sql(DAY_AHEAD)}) AS av_da"
    return load_gate_availability(tables, [DAY_AHEAD]).selectExpr(*GROUP_HOUR, min_expr)


def pivot_gates(asof_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return `av_<gate>` per gate and the actual `v_av` for hours served by a day-ahead closure.

    When both closures of a gate serve an hour, the result has one row per combination of closures.
    """
    stack_args = ", ".join(
        f"{c.name}, {c.name}_hour, {serves(c)}" for c in get_closures(DAY_AHEAD)
    )
    df = (
        join_copartitioned([asof_df, actual_df], GROUP_HOUR, "left")
        .selectExpr("*", f"stack(2, {stack_args}) AS (av_da, local_hour, serves)")
        .where("serves")
    )
    for gate in INTRADAY_GATE_HOURS:
        df = df.selectExpr(
            "*", f"explode_outer({_served_values_sql(gate)}) AS av_{gate}"
        )
    return df.select(
        *GROUP_HOUR, "local_hour", *(f"av_{gate}" for gate in GATES), "v_av"
    )


def compute_market_curves(pivoted_df: DataFrame) -> DataFrame:
    """Select `availability_<market>` from each market's latest gate as of the local hour."""
    curves = (
        _market_curve(gates).alias(f"availability_{name}")
        for name, gates in MARKET_GATES.items()
    )
    return pivoted_df.select(*GROUP_HOUR, "v_av", *curves)


def load_market_availability(
    tables: Tables, clocks: TimingQuirks = TimingQuirks()
) -> DataFrame:
    """Run `compute_market_curves` on the stored documents and events."""
    asof_df = load_gate_availability(tables, clocks=clocks)
    return compute_market_curves(
        pivot_gates(asof_df, compute_actual_availability(tables.planned_series))
    )


def _served_values_sql(gate: str) -> str:
    """Build SQL for an array of the serving closures' availability, or null if neither serves."""
    first, second = get_closures(gate)
    return f"""CASE
        WHEN {serves(first)} AND {serves(second)} THEN array({first.name}, {second.name})
        WHEN {serves(first)} THEN array({first.name})
        WHEN {serves(second)} THEN array({second.name})
    END"""


def _market_curve(gates: Sequence[str]) -> Column:
    """Hours before the first intraday gate, or on the next local day, are traded a day ahead."""
    curve = F.col(f"av_{DAY_AHEAD}")
    for gate in gates:
        gate_applies = F.expr(
            f"local_hour >= {INTRADAY_GATE_HOURS[gate]} AND local_hour < 24"
        )
        curve = F.when(gate_applies, F.col(f"av_{gate}")).otherwise(curve)
    return curve
