"""Clustering of routes across agencies by speed profile, so that each can be compared with its peers."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from timepoint.functions.filters import all_not_null
from timepoint.session import materialize, run_concurrently
from timepoint.spatial.movement import MAX_SPEED_MPS

MIN_REPORTS = 20

# Bounds in metres per second: the lower is exclusive and the upper inclusive.
SPEED_BANDS = {
    "standing_share": (-1, 0),
    "slow_share": (0, 6),
    "medium_share": (6, 12),
    "fast_share": (12, MAX_SPEED_MPS),
}


def build_speed_profiles(positions: DataFrame) -> DataFrame:
    """Compute the share of distinct reports in each speed band, for routes with at least `MIN_REPORTS` reports."""
    report_cols = ["feed_base64", "route_id", "vehicle_id", "timestamp", "speed"]
    speed = col("speed")
    shares = [
        (count_if((speed > lower) & (speed <= upper)) / count("*")).alias(name)
        for name, (lower, upper) in SPEED_BANDS.items()
    ]
    return (
        positions.filter(all_not_null(*report_cols) & speed.between(0, MAX_SPEED_MPS))
        .select(*report_cols)
        .distinct()
        .groupBy("feed_base64", "route_id")
        .agg(count("*").alias("report_count"), *shares)
        .filter(col("report_count") >= MIN_REPORTS)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_restarts: int = 6
) -> DataFrame:
    """Add a `cluster_id` from the best of several k-means runs, since one run can converge to a poor local optimum."""
    shares = array(*SPEED_BANDS)
    profiles = materialize(profiles)
    profile_counts = profiles.groupBy(shares.alias("shares")).count()
    sample = sorted(row.shares for row in profile_counts.take(num_clusters + 1))
    if len(sample) <= num_clusters:
        rank_terms = [(shares > lit(other)).cast("int") for other in sample]
        return profiles.withColumn("cluster_id", sum(rank_terms, lit(0)))

    points = materialize(
        profile_counts.sortWithinPartitions("shares").withColumn(
            "features", array_to_vector("shares")
        )
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            weightCol="count",
            predictionCol="cluster_id",
            maxIter=200,
            tol=1e-6,
        )
        return kmeans.setSeed(seed).fit(points)

    models = run_concurrently(profiles.sparkSession, fit_kmeans, range(num_restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(
        profiles.withColumn("features", array_to_vector(shares))
    ).drop("features")
