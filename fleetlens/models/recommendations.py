"""Recommend modules to each user based on what similar users run.

Users are clustered by module usage, and the full catalogue is ranked once per cluster. Unlike scoring every user
against every module, the cost grows only with the number of observed user-module pairs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import timestamp_ntz_literal
from fleetlens.models.clustering import UNIT, cluster
from fleetlens.operators.checkins import reported_modules
from fleetlens.operators.modules import count_users
from fleetlens.operators.rows import with_global_row_number, skew_join, top_per_group
from fleetlens.policy import USAGE, UsagePolicy
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.scratch import materialize

NUM_CLUSTERS = 10
# Number of pseudo-users used to smooth a cluster's usage rates towards the global rates.
PRIOR_USERS = 20
SCORING_DAY = date(2024, 1, 8)


def recommend(user_modules: DataFrame, top_k: int) -> DataFrame:
    """Return each user's ``top_k`` new modules with ``rank`` and ``score``. Expects materialized ``user_modules``."""
    if user_modules.isEmpty():
        return user_modules.selectExpr("user_id", "1 AS rank", "module", "0D AS score")
    user_clusters = _cluster_users(user_modules)
    # For a user with n modules, the top (n + top_k) ranks always contain enough modules they do not already run.
    depths = (
        user_modules.groupBy("user_id")
        .agg((F.count("*") + top_k).alias("depth"))
        .join(user_clusters, "user_id")
    )
    ranks = depths.selectExpr(
        "user_id", "segment", "explode(sequence(1, depth)) AS place"
    )
    candidates = skew_join(
        ranks,
        _rank_modules_by_cluster(user_modules, user_clusters),
        ["segment", "place"],
    )
    new_candidates = candidates.join(user_modules, ["user_id", "module"], "left_anti")
    return top_per_group(new_candidates, ["user_id"], ["place"], top_k).select(
        "user_id", "rank", "module", "score"
    )


def module_recommendations(
    spark: SparkSession,
    data_dir: str,
    policy: UsagePolicy = USAGE,
    day: date = SCORING_DAY,
    count: int = 5,
) -> DataFrame:
    """Recommend new modules to each user, based on the check-ins seen before ``day``."""
    checkins = ParquetSource(spark, data_dir)["checkins"].filter(
        F.col("seen_at") < timestamp_ntz_literal(day)
    )
    return recommend(
        materialize(
            reported_modules(checkins, policy).select("user_id", "module").distinct()
        ),
        count,
    )


def _cluster_users(user_modules: DataFrame) -> DataFrame:
    """Cluster users by their L2-normalized, IDF-weighted module vectors. Weights are always positive."""
    idf = (
        F.log(
            (user_modules.select("user_id").distinct().count() + 1)
            / (F.col("user_count") + 1)
        )
        + 0.01
    )
    idf_weights = count_users(user_modules).select(
        "module", F.floor(idf * 1000).alias("rarity")
    )
    weighted = materialize(skew_join(user_modules, idf_weights, ["module"]))
    norms = weighted.groupBy("user_id").agg(
        F.expr("sqrt(sum(rarity * rarity)) AS length")
    )
    value = F.ceil(UNIT * F.col("rarity") / F.col("length"))
    return cluster(
        skew_join(weighted, norms, ["user_id"]).withColumn("value", value), NUM_CLUSTERS
    )


def _rank_modules_by_cluster(
    user_modules: DataFrame, user_clusters: DataFrame
) -> DataFrame:
    """Compute every module's ``score`` and rank (``place``) in each cluster.

    The score averages the module's in-cluster and global usage rates. The in-cluster rate alone would overrate a
    cluster's defining modules for exactly those members who have chosen not to run them.
    """
    sizes = dict(user_clusters.groupBy("segment").count().collect())
    size = F.lit([sizes.get(segment, 0) for segment in range(NUM_CLUSTERS)])[
        F.col("segment")
    ]
    global_rate = F.col("user_count") / sum(sizes.values())
    cluster_rate = (F.zeroifnull("count") + PRIOR_USERS * global_rate) / (
        size + PRIOR_USERS
    )
    catalog = count_users(user_modules)
    scores = (
        catalog.withColumn("segment", F.explode(F.lit(list(range(NUM_CLUSTERS)))))
        .join(
            user_modules.join(user_clusters, "user_id")
            .groupBy("segment", "module")
            .count(),
            ["segment", "module"],
            "left",
        )
        .select("segment", "module", ((cluster_rate + global_rate) / 2).alias("score"))
    )
    ranked = with_global_row_number(
        scores, ["segment", F.desc("score"), "module"], "place"
    )
    return ranked.withColumn(
        "place", F.col("place") - F.col("segment").cast("long") * catalog.count()
    )
