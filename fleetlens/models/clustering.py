"""K-means over sparse vectors, with centroids kept in a DataFrame to support any number of dimensions.

``vectors`` has one row of ``user_id``, ``module`` and ``value`` per nonzero coordinate. Values are fixed-point
multiples of ``1 / UNIT``, so that all sums are exact and the result does not depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.rows import skew_join
from fleetlens.sources.scratch import (
    materialize,
    materialize_iteration,
    release_materialized,
)

UNIT = 2**20
PASSES = 4


def cluster(vectors: DataFrame, num_clusters: int, passes: int = PASSES) -> DataFrame:
    """Assign each user a zero-based ``segment`` and materialize the result.

    Produces ``num_clusters`` clusters if there are at least that many distinct module sets. Initialization repeatedly
    bisects clusters by whether a user runs their highest-variance module. Unlike sampling initial centroids, this
    wastes none on an outlier such as a test rig with hundreds of modules. Users are then reassigned to their nearest
    centroid for ``passes`` iterations, stopping early if a cluster would become empty.
    """
    coordinates = F.sort_array(F.collect_list(F.struct("module", "value"))).alias(
        "vector"
    )
    users = materialize(vectors.groupBy("user_id").agg(coordinates))
    distinct_vectors = users.groupBy("vector").agg(
        F.min("user_id").alias("point"), F.count("*").alias("weight")
    )
    points = materialize(distinct_vectors.withColumn("segment", F.lit(0)))
    sizes = _get_cluster_sizes(points)
    while 0 < len(sizes) < num_clusters and (
        splits := _find_best_splits(points, sizes)[: num_clusters - len(sizes)]
    ):
        segment = F.col("segment")
        for new_id, (parent_id, module) in enumerate(splits, start=len(sizes)):
            should_move = (F.col("segment") == parent_id) & F.array_contains(
                "vector.module", module
            )
            segment = F.when(should_move, new_id).otherwise(segment)
        points = materialize_iteration(points, points.withColumn("segment", segment))
        sizes = _get_cluster_sizes(points)
    for _ in range(passes if len(sizes) > 1 else 0):
        reassigned = _assign_to_nearest_centroid(points, sizes)
        if len(new_sizes := _get_cluster_sizes(reassigned)) < len(sizes):
            break
        release_materialized(points)
        points, sizes = reassigned, new_sizes
    return materialize_iteration(
        users,
        skew_join(users, points.select("vector", "segment"), ["vector"]).drop("vector"),
    )


def _get_cluster_sizes(points: DataFrame) -> list[int]:
    return [
        size for _, size in sorted(points.groupBy("segment").sum("weight").collect())
    ]


def _find_best_splits(points: DataFrame, sizes: Sequence[int]) -> list[tuple[int, str]]:
    """Return each segment's best module to split on, by descending gain, omitting gains below half the maximum."""
    by_module = points.select("segment", "weight", F.inline("vector")).groupBy(
        "segment", "module"
    )
    sums = by_module.agg(
        F.sum("weight").alias("users"), F.expr("double(sum(weight * value)) AS total")
    )
    gain = F.col("total") ** 2 * (
        1 / F.col("users") - 1 / F.lit(sizes)[F.col("segment")]
    )
    best = (
        sums.withColumn("gain", gain)
        .filter("gain > 0")
        .groupBy("segment")
        .agg(F.max(F.struct("gain", "module")))
    )
    ranked = sorted(
        ((-gain, segment, module) for segment, (gain, module) in best.collect())
    )
    return [
        (segment, module)
        for neg_gain, segment, module in ranked
        if 2 * neg_gain <= ranked[0][0]
    ]


def _assign_to_nearest_centroid(points: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Assign each point ``x`` to the centroid ``c`` minimizing ``dot(c, c) - 2 * dot(c, x)``, keeping ``x`` sparse."""
    coordinates = points.select("point", "segment", "weight", F.inline("vector"))
    means = (
        f"sum(IF(segment = {i}, weight * value, 0)) DIV {size}"
        for i, size in enumerate(sizes)
    )
    centroids = materialize(
        coordinates.groupBy("module").agg(F.array(*map(F.expr, means)).alias("centres"))
    )
    cluster_ids = range(len(sizes))
    squared_norms = centroids.selectExpr(
        *(f"sum(centres[{i}] * centres[{i}])" for i in cluster_ids)
    ).first()
    costs = F.array(
        *(
            F.expr(f"{squared_norms[i]} - 2 * sum(value * centres[{i}])")
            for i in cluster_ids
        )
    )
    nearest = (
        (F.array_position(costs, F.array_min(costs)) - 1).cast("int").alias("segment")
    )
    assignments = (
        skew_join(coordinates, centroids, ["module"]).groupBy("point").agg(nearest)
    )
    return materialize_iteration(
        centroids, points.drop("segment").join(assignments, "point")
    )
