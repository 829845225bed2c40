"""Health profiles: k-means clusters of the active accounts, for customer success playbooks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrbook.functions.numbers import total
from arrbook.sources.scratch import materialize

CLUSTER_FEATURES = (
    "utilization_pct",
    "feature_adoption_pct",
    "csat_score",
    "support_tickets",
)

_SEED = 7
_MAX_ITERATIONS = 200
# Convergence threshold: stop once no centroid moves more than this many standard deviations.
_TOLERANCE = 0.005


def cluster_accounts(scored: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Run k-means and return each account with its features, standardized ``point`` and ``cluster_no``."""
    adoption = F.col("feature_adoption_pct")
    cleaned = scored.withColumn(
        "feature_adoption_pct", F.when(adoption.between(0, 1), adoption)
    )
    features = materialize(
        cleaned.select(
            "account_id",
            "arr_usd",
            *(F.col(name).cast("double") for name in CLUSTER_FEATURES),
        )
    )
    feature_stats = features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in CLUSTER_FEATURES)
    ).first()
    z_scores = [
        F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0)) if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(CLUSTER_FEATURES, feature_stats)
    ]
    point = F.array(*z_scores)
    points = features.withColumns({"point": point, "features": array_to_vector(point)})
    if not any(stddev for _, stddev in feature_stats):
        return points.withColumn("cluster_no", F.lit(0))
    kmeans = KMeans(k=num_clusters, seed=_SEED, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE)
    return (
        kmeans.fit(points)
        .transform(points)
        .withColumnRenamed("prediction", "cluster_no")
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size, ARR, unscaled feature means and standardized centroid."""
    centroid = F.array(
        *(F.avg(F.col("point")[i]) for i in range(len(CLUSTER_FEATURES)))
    )
    return clustered.groupBy("cluster_no").agg(
        F.count("*").alias("accounts"),
        total("arr_usd").alias("arr_usd"),
        *(F.avg(name).alias(f"avg_{name}") for name in CLUSTER_FEATURES),
        centroid.alias("centre"),
    )


def compute_centroid_distances(clustered: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each account's Euclidean distance to its cluster centroid. Lower means more typical."""
    squared_diffs = [
        (F.col("point")[i] - F.col("centre")[i]) ** 2
        for i in range(len(CLUSTER_FEATURES))
    ]
    # Safe to broadcast: one row per cluster.
    centroids = F.broadcast(profiles.select("cluster_no", "centre"))
    distance = F.sqrt(sum(squared_diffs)).alias("centre_distance")
    return clustered.join(centroids, "cluster_no").select(
        "account_id", "cluster_no", distance
    )
