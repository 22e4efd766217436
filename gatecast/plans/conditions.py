"""Trading conditions per group and hour: availability, capacity and grid limit.

These are joined together at group-hour grain first, so the forecasts, by far the largest input,
need only a single join.
"""

from pyspark.sql import DataFrame

from gatecast.domain import GROUP_HOUR, TimingQuirks
from gatecast.operators.joins import join_hourly, join_copartitioned
from gatecast.plans.availability import load_market_availability
from gatecast.plans.capacity import load_group_capacity
from gatecast.plans.series import compute_group_grid_limit
from gatecast.sources.tables import Tables

SCHEMA = """
    id_fg bigint, ts_h timestamp, v_av double, availability_at double, availability_i2 double,
    availability_i3 double, availability_i4 double, capacity double, grid_limit double
"""


def load_conditions(tables: Tables, clocks: TimingQuirks = TimingQuirks()) -> DataFrame:
    """Return the conditions for every group and hour present in any input."""
    return join_copartitioned(
        _load_condition_inputs(tables, clocks), GROUP_HOUR, "full"
    )


def with_conditions(
    hourly_df: DataFrame, tables: Tables, clocks: TimingQuirks = TimingQuirks()
) -> DataFrame:
    """Left join the conditions onto group-hour rows and add the day's `origin`."""
    return join_hourly(
        [hourly_df, *_load_condition_inputs(tables, clocks, by_day=True)],
        ["id_fg"],
        "left",
    )


def load_plant_limits(tables: Tables, by_day: bool = False) -> list[DataFrame]:
    """Load the hourly capacity and grid limit per group. Timing quirks affect neither."""
    grid_limit = compute_group_grid_limit(tables.planned_series, by_day=by_day)
    return [load_group_capacity(tables, by_day), grid_limit]


def _load_condition_inputs(
    tables: Tables, clocks: TimingQuirks, by_day: bool = False
) -> list[DataFrame]:
    return [
        *load_plant_limits(tables, by_day),
        load_market_availability(tables, clocks),
    ]
