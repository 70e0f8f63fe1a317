"""Client segmentation by the mix of categories purchased."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, isnotnull, lit, sqrt

from tillhouse.models.features import (
    MAX_ITERATIONS,
    warn_if_not_converged,
    build_share_vectors,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize

# K-means has converged when no centroid moves farther than this.
_TOLERANCE = 1e-4


def segment_clients(lines: DataFrame, segments: int = 5, seed: int = 1) -> DataFrame:
    """Cluster clients by k-means on their profiles: the share of their lines in each top-level category.

    Returns each client's ``line_count``, its ``segment``, and the Euclidean ``distance`` from its profile to
    the centroid of that segment.
    """
    valid_lines = lines.filter(isnotnull("clientcode") & (col("category_name1") != ""))
    counts = materialize(
        valid_lines.groupBy("clientcode", col("category_name1").alias("token")).count()
    )
    profiles = materialize(
        build_share_vectors(counts, "clientcode").withColumnRenamed(
            "total", "line_count"
        )
    )
    segments = profiles.select("features").distinct().limit(segments).count()
    if segments < 2:
        assignments = profiles.withColumn("segment", lit(0))
    else:
        estimator = KMeans(
            k=segments,
            seed=seed,
            tol=_TOLERANCE,
            maxIter=MAX_ITERATIONS,
            predictionCol="segment",
        )
        model = estimator.fit(profiles)
        warn_if_not_converged("client segments", model.summary.numIter)
        assignments = model.transform(profiles)
    return _with_centroid_distances(counts, materialize(assignments.drop("features")))


def _with_centroid_distances(counts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each client's distance to its centroid over all categories, using only the sparse counts.

    A category that a client never bought contributes the square of its centroid component. Those terms sum to
    the centroid's squared norm minus the squared components of the categories that the client did buy.
    """
    shares = lookup_join(counts, assignments, ["clientcode"]).withColumn(
        "weight", col("count") / col("line_count")
    )
    sizes = assignments.groupBy("segment").agg(count("*").alias("clients"))
    sums = shares.groupBy("segment", "token").agg(F.sum("weight").alias("sum"))
    # Safe to broadcast without a size check, as there is one row per segment.
    centroids = sums.join(broadcast(sizes), "segment").withColumn(
        "mean", col("sum") / col("clients")
    )
    centroids = materialize(centroids.select("segment", "token", "mean"))
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(col("mean") ** 2).alias("length")
    )

    by_client = lookup_join(shares, centroids, ["segment", "token"]).groupBy(
        "clientcode", "line_count", "segment"
    )
    partial_sums = by_client.agg(
        F.sum((col("weight") - col("mean")) ** 2).alias("bought"),
        F.sum(col("mean") ** 2).alias("covered"),
    )
    distance = sqrt(col("bought") + greatest(col("length") - col("covered"), lit(0.0)))
    with_norms = partial_sums.join(broadcast(squared_norms), "segment")
    return with_norms.select(
        "clientcode", "line_count", "segment", distance.alias("distance")
    )
