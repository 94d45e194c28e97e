"""Segment users by the modules they run.

``user_modules`` has distinct ``user_id`` and ``module`` pairs. It is read several times, so it should be materialized.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.models.clustering import UNIT, cluster
from fleetlens.operators.rows import skew_join
from fleetlens.plans.insights.modules import module_users
from fleetlens.policy import USAGE, UsagePolicy
from fleetlens.sources.scratch import materialize


def with_distances(user_modules: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each user's ``module_count``, ``segment`` and exact squared ``distance`` from the segment centroid.

    If ``p`` is the fraction of the segment that runs a module, the distance is the sum of ``p^2`` over all modules plus
    the sum of ``1 - 2p`` over the user's modules, so no dense vector is needed.
    """
    segmented = user_modules.join(segments, "user_id")
    # Both broadcasts have one row per segment.
    sizes = F.broadcast(segments.groupBy("segment").agg(F.count("*").alias("size")))
    centroids = (
        segmented.groupBy("segment", "module")
        .count()
        .join(sizes, "segment")
        .withColumn("p", F.expr("count / size"))
    )
    squared_norms = F.broadcast(
        centroids.groupBy("segment").agg(F.expr("sum(p * p) AS norm"))
    )
    user_terms = skew_join(segmented, centroids, ["segment", "module"]).groupBy(
        "user_id", "segment"
    )
    user_terms = user_terms.agg(
        F.count("*").alias("module_count"), F.expr("sum(1 - 2 * p) AS own")
    )
    distance = F.expr("greatest(norm + own, 0) AS distance")
    return user_terms.join(squared_norms, "segment").select(
        "user_id", "module_count", "segment", distance
    )


def install_segments(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE, count: int = 6
) -> DataFrame:
    """Cluster active users by the modules they run, and compute each user's squared distance from their centroid."""
    user_modules = materialize(module_users(spark, data_dir, policy))
    return with_distances(
        user_modules, cluster(user_modules.withColumn("value", F.lit(UNIT)), count)
    )
