"""Detect data that the evaluation rules silently exclude, even when the inputs are valid."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import DAY_AHEAD, FULLY_AVAILABLE
from gatecast.functions.instants import utc_day
from gatecast.functions.measures import sum_or_zero
from gatecast.functions.ranges import TimeRange
from gatecast.plans.availability import load_gate_availability
from gatecast.plans.gates import serves
from gatecast.plans.metered import load_group_production
from gatecast.plans.spine import get_closures
from gatecast.sources.tables import Tables


def find_unserved_outages(tables: Tables) -> DataFrame:
    """Count outage hours known a day ahead but not covered by any closure, per group and day.

    These hours are traded as fully available. The reason is `previous_day` (a document's first
    hours west of UTC), `between_days` (an hour between market days in time zones with a half-hour
    offset) or `no_clock` (the local hour is null).
    """
    is_served = " OR ".join(map(serves, get_closures(DAY_AHEAD)))
    reason = """CASE
        WHEN da_1_hour IS NULL THEN 'no_clock'
        WHEN da_1_hour < 0 THEN 'previous_day'
        ELSE 'between_days'
    END AS reason"""
    return (
        load_gate_availability(tables, [DAY_AHEAD])
        .where(f"da_1 < {FULLY_AVAILABLE} AND ({is_served}) IS NOT TRUE")
        .groupBy("id_fg", utc_day("ts_h").alias("utc_day"), F.expr(reason))
        .agg(F.count("*").alias("n_hours"), F.avg("da_1").alias("mean_availability"))
    )


def find_missed_production(
    tables: Tables, period: TimeRange, metered_since: datetime
) -> DataFrame:
    """Report the production an incremental run over `period` would miss, per group and day.

    An hour with no changed documents is deleted and not rewritten. An hour with both changed
    and unchanged documents is scored against only part of its production.
    """
    is_skipped = ~(F.col("last_m") >= metered_since).eqNullSafe(True)
    hourly_production = load_group_production(
        tables,
        F.every(is_skipped).alias("is_lost"),
        F.sum(F.when(is_skipped, F.col("v"))).alias("unseen_kwh"),
    )
    return (
        hourly_production.where(period.contains("ts_h"))
        .groupBy("id_fg", utc_day("ts_h").alias("utc_day"))
        .agg(
            F.count("*").alias("n_hours"),
            F.count_if("is_lost").alias("n_lost"),
            F.expr("count(unseen_kwh) - count_if(is_lost) AS n_partial"),
            sum_or_zero("unseen_kwh").alias("unseen_kwh"),
        )
    )
