"""Model each meter point's typical daily production profile.

`readings` has one row per point and hour, so each (point, hour of day) pair has one row per day.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatecast.domain import POINT_HOUR
from gatecast.functions.instants import utc_hour
from gatecast.operators.hoursets import HOURS_PER_DAY, hourly_list
from gatecast.operators.joins import skew_join

# Number of k-means initializations, since a single run can converge to a poor local optimum.
CLUSTER_STARTS = 3

# Minimum days of history for an hour-of-day baseline, and the lower bound on its median absolute
# deviation (MAD).
MIN_DAYS = 7
MIN_SPREAD_KWH = 1.0

# A reading is an anomaly if it is more than this many MADs from the baseline median.
ANOMALY_THRESHOLD = 10


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Build each producing point's `profile`: every UTC hour's share of its mean daily output."""
    return (
        readings.withColumn("hour_of_day", utc_hour("ts_h"))
        .groupBy("id_mp")
        .agg(
            F.count("*").alias("n_hours"),
            hourly_list(F.avg, "greatest(v, 0)").alias("means"),
        )
        .withColumn(
            "total",
            F.expr("aggregate(means, 0D, (sum, mean) -> sum + coalesce(mean, 0))"),
        )
        .where("total > 0")
        .withColumn(
            "profile", F.expr("transform(means, mean -> coalesce(mean, 0) / total)")
        )
        .select("id_mp", "n_hours", "profile")
    )


def with_clusters(
    profiles: DataFrame, n_clusters: int, max_passes: int = 1000
) -> DataFrame:
    """Add the k-means `cluster` of each profile. `profiles` is scanned many times.

    Raises ArithmeticError if k-means has not converged after `max_passes` iterations.
    """
    n_clusters = min(n_clusters, profiles.select("profile").distinct().count())
    if n_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # The tolerance only covers floating-point error, which varies with task completion order.
    k_means = KMeans(
        k=n_clusters,
        predictionCol="cluster",
        initSteps=n_clusters,
        maxIter=max_passes,
        tol=1e-14,
    )
    models = (k_means.setSeed(seed).fit(vectors) for seed in range(CLUSTER_STARTS))
    best_model = min(
        models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost)
    )
    if best_model.summary.numIter >= max_passes:
        raise ArithmeticError(
            f"the clusters have not settled after {max_passes} passes"
        )
    return best_model.transform(vectors).drop("features")


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's mean profile, using its lowest meter point ID as `cluster_id`."""
    means = (F.expr(f"avg(profile[{hour}])") for hour in range(HOURS_PER_DAY))
    return clustered.groupBy("cluster").agg(
        F.min("id_mp").alias("cluster_id"), F.array(*means).alias("centre")
    )


def distances_to_centres(centres: DataFrame, clustered: DataFrame) -> DataFrame:
    """Return each point's cluster and Euclidean distance to the cluster centre."""
    squares_sql = (
        "zip_with(profile, centre, (own, usual) -> (own - usual) * (own - usual))"
    )
    distance_sql = (
        f"sqrt(aggregate({squares_sql}, 0D, (sum, square) -> sum + square)) AS distance"
    )
    # Safe to broadcast: there is at most one centre per requested cluster.
    joined = clustered.join(F.broadcast(centres), "cluster")
    return joined.selectExpr("id_mp", "n_hours", "cluster_id", distance_sql)


def fit_output_baseline(readings: DataFrame) -> DataFrame:
    """Compute the median output and median absolute deviation per point and UTC hour of day."""
    key = ["id_mp", "hour_of_day"]
    return (
        readings.withColumn("hour_of_day", utc_hour("ts_h"))
        .withColumn("usual_kwh", F.median("v").over(Window.partitionBy(*key)))
        .groupBy(*key, "usual_kwh")
        .agg(
            F.count("*").alias("n_train"),
            F.expr(
                f"greatest(median(abs(v - usual_kwh)), {MIN_SPREAD_KWH}) AS mad_kwh"
            ),
        )
        .where(F.col("n_train") >= MIN_DAYS)
    )


def detect_anomalies(baseline: DataFrame, readings: DataFrame) -> DataFrame:
    """Return readings more than `ANOMALY_THRESHOLD` MADs from their point's hour-of-day median."""
    readings_with_hour = readings.withColumn("hour_of_day", utc_hour("ts_h"))
    score = F.expr("abs(v - usual_kwh) / mad_kwh AS score")
    return (
        skew_join(readings_with_hour, baseline, ["id_mp", "hour_of_day"])
        .select(*POINT_HOUR, "v", "usual_kwh", "mad_kwh", score)
        .where(F.col("score") > ANOMALY_THRESHOLD)
    )
