"""Exact co-occurrence counts and frequent itemsets for modules. A user's *basket* is the set of modules it runs.

``usage_df`` has distinct rows of ``user_id`` and ``module``. It is read several times, so it should be materialized.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.rows import skew_join, top_per_group
from fleetlens.sources.scratch import materialize

BLOCK_SIZE = 128
PAIR_COLUMNS = ["module_a", "module_b"]


def count_shared_users(
    usage_df: DataFrame, min_users: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``users_both`` for every pair of modules with at least ``min_users`` users in common.

    Pair generation is quadratic in basket size, and a test rig may run the whole catalogue. To limit the cost:

    - modules with too few users are filtered out first;
    - each module excludes its ``min_users - 1`` largest oversized baskets. A qualifying pair still occurs in some
      other basket, so the excluded users are looked up only for those candidate pairs (prefix filtering);
    - remaining oversized baskets are split into blocks of about ``block_size`` modules, counted in separate tasks.
    """
    frequent = _filter_frequent_modules(usage_df, min_users)
    oversized = materialize(
        usage_df.groupBy("user_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > block_size)
    )
    if oversized.isEmpty():
        counts = _count_within_baskets(frequent)
    else:
        oversized_usage = frequent.join(oversized, "user_id")
        excluded = materialize(
            top_per_group(
                oversized_usage, ["module"], [F.desc("size"), "user_id"], min_users - 1
            )
        )
        counts = (
            _count_within_baskets(frequent.join(oversized, "user_id", "left_anti"))
            .unionByName(
                _count_in_blocks(
                    oversized_usage.join(excluded, ["user_id", "module"], "left_anti"),
                    block_size,
                )
            )
            .groupBy(PAIR_COLUMNS)
            .agg(F.sum("users_both").alias("users_both"))
        )
        counts = _add_excluded_user_counts(
            materialize(counts), excluded, oversized_usage, min_users
        )
    return counts.filter(F.col("users_both") >= min_users)


def find_frequent_itemsets(usage_df: DataFrame, min_users: int) -> DataFrame:
    """Return each sorted set of two or more ``modules`` with at least ``min_users`` users, and its ``user_count``.

    Itemsets grow by one module per iteration. Each row holds a frequent prefix, the basket suffix (``rest``) that
    could extend it, and the number of ``users`` who share both. Infrequent extensions are pruned from the suffix, so
    only a large basket's frequent subsets and their direct extensions are ever enumerated.
    """
    baskets = _build_baskets(_filter_frequent_modules(usage_df, min_users))
    prefixes = _extend_itemsets(
        baskets.selectExpr(
            "CAST(array() AS ARRAY<STRING>) AS modules",
            "modules AS rest",
            "1L AS users",
        )
    )
    levels = []
    while True:
        candidates = prefixes.withColumn("next", F.explode("rest")).groupBy(
            "modules", "next"
        )
        frequent = materialize(
            candidates.agg(F.sum("users").alias("user_count")).filter(
                F.col("user_count") >= min_users
            )
        )
        levels.append(
            frequent.selectExpr("array_append(modules, next) AS modules", "user_count")
        )
        extensions = (
            frequent.groupBy("modules")
            .agg(F.collect_list("next").alias("viable"))
            .filter("size(viable) > 1")
        )
        if extensions.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        pruned = skew_join(prefixes, extensions, ["modules"]).withColumn(
            "rest", F.array_intersect("rest", "viable")
        )
        prefixes = _extend_itemsets(pruned)


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix by each module in its suffix except the last, and sum the users of identical rows."""
    candidates = prefixes.selectExpr(
        "*", "posexplode(rest) AS (position, next)"
    ).filter("position + 1 < size(rest)")
    grouped = candidates.groupBy(
        F.expr("array_append(modules, next)"),
        F.expr("slice(rest, position + 2, size(rest))"),
    )
    return materialize(grouped.sum("users").toDF("modules", "rest", "users"))


def _filter_frequent_modules(usage_df: DataFrame, min_users: int) -> DataFrame:
    frequent = usage_df.groupBy("module").count().filter(F.col("count") >= min_users)
    return skew_join(usage_df, frequent, ["module"], "left_semi")


def _build_baskets(usage_df: DataFrame) -> DataFrame:
    baskets = usage_df.groupBy("user_id").agg(
        F.sort_array(F.collect_list("module")).alias("modules")
    )
    return baskets.select("modules").filter("size(modules) > 1")


def _count_within_baskets(usage_df: DataFrame) -> DataFrame:
    exploded = _build_baskets(usage_df).selectExpr(
        "modules", "posexplode(modules) AS (position, module_a)"
    )
    pairs = exploded.selectExpr(
        "module_a", "explode(slice(modules, position + 2, size(modules))) AS module_b"
    )
    return pairs.groupBy(PAIR_COLUMNS).agg(F.count("*").alias("users_both"))


def _count_in_blocks(usage_df: DataFrame, block_size: int) -> DataFrame:
    block_counts = usage_df.groupBy("user_id").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    blocks = (
        skew_join(usage_df, block_counts, ["user_id"])
        .groupBy(
            "user_id", "blocks", F.pmod(F.xxhash64("module"), "blocks").alias("block")
        )
        .agg(F.collect_list("module").alias("modules"))
    )
    left = blocks.selectExpr(
        "user_id",
        "block AS i",
        "explode(sequence(block, blocks - 1)) AS j",
        "modules AS ones",
    )
    right = blocks.selectExpr(
        "user_id", "explode(sequence(0, block)) AS i", "block AS j", "modules AS others"
    )
    return (
        left.hint("merge")
        .join(right, ["user_id", "i", "j"])
        .withColumn("one", F.explode("ones"))
        .withColumn("other", F.explode("others"))
        .filter("i < j OR one < other")
        .groupBy(
            F.least("one", "other").alias("module_a"),
            F.greatest("one", "other").alias("module_b"),
        )
        .agg(F.count("*").alias("users_both"))
    )


def _add_excluded_user_counts(
    counts: DataFrame, excluded: DataFrame, usage_df: DataFrame, min_users: int
) -> DataFrame:
    """Add to each pair's count the users who run both modules but were excluded from either by prefix filtering."""
    excluded_by_module = excluded.groupBy("module").agg(F.collect_list("user_id"))
    pairs = counts
    for side in "ab":
        pairs = skew_join(
            pairs,
            excluded_by_module.toDF(f"module_{side}", f"aside_{side}"),
            [f"module_{side}"],
            "left",
        )
    excluded_users = F.array_distinct(
        F.flatten(F.array_compact(F.array("aside_a", "aside_b")))
    )
    candidates = pairs.filter(F.col("users_both") + F.size(excluded_users) >= min_users)
    shared = candidates.select(
        *PAIR_COLUMNS, F.explode(excluded_users).alias("user_id")
    )
    for column in PAIR_COLUMNS:
        shared = shared.join(
            usage_df.selectExpr("user_id", f"module AS {column}"),
            ["user_id", column],
            "left_semi",
        )
    combined = counts.unionByName(
        shared.select(*PAIR_COLUMNS, F.lit(1).alias("users_both"))
    )
    return combined.groupBy(PAIR_COLUMNS).agg(F.sum("users_both").alias("users_both"))
