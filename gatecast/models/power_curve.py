"""Fit each wind plant's output as a non-decreasing function of wind speed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatecast.domain import POINT_HOUR, WIND_SPEED
from gatecast.operators.documents import filter_point_documents
from gatecast.operators.joins import join_copartitioned
from gatecast.plans.series import compute_hourly_mean

BINS_PER_METRE_PER_SECOND = 2

# Pool adjacent violators algorithm (PAVA). A pool stores the cumulative totals at its last bin and
# its mean `level`. Each bin ends a new pool, merged with earlier pools whose level is not lower.
_MEAN_AFTER_POOL = "(bin.energy - pool.energy) / (bin.hours - pool.hours)"
_POOLS_SQL = f"""aggregate(
    bins,
    array(struct(0L AS hours, 0D AS energy, double('-inf') AS level)),
    (pools, bin) -> array_append(
        filter(pools, pool -> pool.level < {_MEAN_AFTER_POOL}),
        struct(
            bin.hours AS hours,
            bin.energy AS energy,
            array_max(transform(pools, pool -> {_MEAN_AFTER_POOL})) AS level
        )
    )
)"""


def speed_bins(raw_series: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the hour count and mean metered output per meter point and hourly wind speed bin."""
    speeds = compute_hourly_mean(
        filter_point_documents(raw_series, WIND_SPEED), POINT_HOUR, "speed"
    )
    return (
        join_copartitioned([speeds, readings], POINT_HOUR, "inner")
        .groupBy(
            "id_mp",
            F.floor(F.col("speed") * BINS_PER_METRE_PER_SECOND).alias("speed_bin"),
        )
        .agg(F.count("*").alias("n_hours"), F.avg("v").alias("mean_kwh"))
    )


def fit_isotonic_curves(bins: DataFrame) -> DataFrame:
    """Add `fitted_kwh`, the isotonic regression of each point's bins, weighted by hour count.

    Collecting a point's bins into an array is safe: there are a few dozen, at most one per hour.
    """
    running_window = Window.partitionBy("id_mp").orderBy("speed_bin")
    running_totals = {
        "hours": F.sum("n_hours").over(running_window),
        "energy": F.sum(F.expr("n_hours * mean_kwh")).over(running_window),
    }
    bin_struct = F.struct("speed_bin", "n_hours", "mean_kwh", *running_totals)
    return (
        bins.withColumns(running_totals)
        .groupBy("id_mp")
        .agg(F.sort_array(F.collect_list(bin_struct)).alias("bins"))
        .withColumn("pools", F.expr(_POOLS_SQL))
        .select("id_mp", "pools", F.inline("bins"))
        .selectExpr(
            *bins.columns, "filter(pools, p -> p.hours >= hours)[0].level AS fitted_kwh"
        )
    )
