"""Cluster sensors by the shape of their daily temperature cycle."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.time import DAY, floor_to
from emberline.operators.medians import compute_lower_medians
from emberline.workspace import materialize

BINS = 8
# k-means can converge to a poor local optimum, so it is run with several seeds.
_KMEANS_RUNS = 3
_MAX_ITERATIONS = 200


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Build a mean-centred profile of time-of-day medians for each sensor with data in every bin."""
    time_of_day = F.pmod(F.unix_millis("reading_timestamp"), DAY)
    binned = readings.withColumn("bin", floor_to(time_of_day, DAY // BINS))
    medians = F.col("medians")
    mean = F.aggregate(medians, F.lit(0.0), lambda acc, x: acc + x) / BINS
    return (
        compute_lower_medians(binned, ["sensor_id", "bin"], "reading_value")
        .groupBy("sensor_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("bin", "median")))["median"].alias(
                "medians"
            )
        )
        .filter(F.size(medians) == BINS)
        .select(
            "sensor_id",
            (F.array_max(medians) - F.array_min(medians)).alias("daily_range"),
            F.transform(medians, lambda median: median - mean).alias("profile"),
        )
    )


def with_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a `cluster_id` to each profile using the best of several k-means runs."""
    vectors = materialize(profiles.withColumn("features", array_to_vector("profile")))
    if vectors.isEmpty():
        return vectors.drop("features").withColumn("cluster_id", F.lit(0))
    # An extreme outlier can dominate an initialization step, so use one step per cluster. The
    # default solver fails if there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=_MAX_ITERATIONS,
        solver="row",
        predictionCol="cluster_id",
    )
    models = [kmeans.setSeed(seed).fit(vectors) for seed in range(_KMEANS_RUNS)]
    candidates = [
        model for model in models if all(model.summary.clusterSizes)
    ] or models
    best_model = min(candidates, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")


def mean_profiles(clustered: DataFrame) -> DataFrame:
    """Compute the sensor count (`sensors`) and centroid (`mean_profile`) of each cluster."""
    centroid = F.array(*(F.avg(F.col("profile")[bin_idx]) for bin_idx in range(BINS)))
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("sensors"), centroid.alias("mean_profile")
    )


def compute_centroid_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute the Euclidean distance from each profile to its cluster centroid.

    `centroids` has only one row per cluster, so it is safe to broadcast.
    """
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "sensor_id", "daily_range", "cluster_id", distance.alias("distance")
    )
