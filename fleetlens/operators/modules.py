"""Module usage metrics by version, platform and device, and module co-occurrence.

``module_users`` is the DataFrame of distinct ``user_id`` and ``module`` pairs from ``usage.module_users``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.versions import parse_plain_version
from fleetlens.operators.baskets import find_frequent_itemsets, count_shared_users
from fleetlens.operators.periods import filter_activity_window
from fleetlens.operators.rows import (
    block_join,
    get_latest_rows,
    skew_join,
    top_per_group,
)
from fleetlens.operators.usage import active_installs, join_module_usage
from fleetlens.policy import EcosystemNames, UsagePolicy
from fleetlens.sources.scratch import materialize


def count_users(module_users: DataFrame, output_col: str = "user_count") -> DataFrame:
    """Count the users of each module."""
    return module_users.groupBy("module").agg(F.count("*").alias(output_col))


def with_module_repo(df: DataFrame, names: EcosystemNames) -> DataFrame:
    """Add the ``repo`` that each ``module`` is built from."""
    return df.withColumn("repo", F.concat(F.lit(names.module_repo_prefix), "module"))


def version_distribution(
    known_modules: DataFrame, module_usage: DataFrame, policy: UsagePolicy
) -> DataFrame:
    """Count users by module and most recently used version, flagging versions older than the catalogue's latest."""
    versions = (
        known_modules.filter(F.col("module_type") == policy.module_type)
        .filter("module_name != '' AND module_version != ''")
        .selectExpr(
            "id AS module_id", "module_name AS module", "module_version AS version"
        )
    )
    recent_usage = join_module_usage(
        versions, filter_activity_window(module_usage, "last_seen", policy.as_of)
    )
    latest_usage = get_latest_rows(
        recent_usage, ["module", "user_id"], ["last_seen", "module_id"]
    )
    counts = latest_usage.groupBy("module", "version").agg(
        F.count("*").alias("user_count")
    )
    parsed_version = parse_plain_version(F.col("version"))
    module_stats = (
        counts.unionByName(versions.drop("module_id"), allowMissingColumns=True)
        .groupBy("module")
        .agg(F.sum("user_count").alias("users"), F.max(parsed_version).alias("newest"))
    )
    return skew_join(counts, module_stats, ["module"]).select(
        *counts.columns,
        F.expr("user_count / users AS share"),
        (parsed_version < F.col("newest")).alias("outdated"),
    )


def top_by_platform(
    module_users: DataFrame, installs: DataFrame, policy: UsagePolicy, top_n: int
) -> DataFrame:
    """Return the ``top_n`` most used modules per platform and architecture, with their share of its active installs."""
    group_cols = ["platform", "arch"]
    active = (
        active_installs(installs, policy)
        .select("id", "os_platform", "os_arch")
        .toDF("user_id", *group_cols)
    )
    counts = (
        module_users.join(active, "user_id")
        .groupBy(*group_cols, "module")
        .agg(F.count("*").alias("user_count"))
    )
    top_modules = top_per_group(
        counts, group_cols, [F.desc("user_count"), "module"], top_n
    )
    with_totals = skew_join(
        top_modules,
        active.groupBy(group_cols).agg(F.count("*").alias("installs")),
        group_cols,
    )
    return with_totals.selectExpr(
        *group_cols, "rank", "module", "user_count", "user_count / installs AS share"
    )


def surface_matrix(
    module_users: DataFrame, surface_usage: DataFrame, policy: UsagePolicy
) -> DataFrame:
    """Count users per module and device description, with their share of the module's users."""
    recent_usage = filter_activity_window(surface_usage, "last_seen", policy.as_of)
    devices = materialize(
        recent_usage.selectExpr("user_id", "surface_description AS description")
        .dropna()
        .distinct()
    )
    usage = materialize(module_users)
    counts = (
        block_join(usage, devices, ["user_id"]).groupBy("module", "description").count()
    )
    return skew_join(counts, count_users(usage, "users"), ["module"]).selectExpr(
        "module", "description", "count AS user_count", "count / users AS share"
    )


def pair_affinity(module_users: DataFrame, min_users: int) -> DataFrame:
    """Compute the Jaccard index and lift for each pair of modules with at least ``min_users`` users in common."""
    usage = materialize(module_users)
    pairs = count_shared_users(usage, min_users)
    totals = count_users(usage)
    for side in "ab":
        pairs = skew_join(
            pairs, totals.toDF(f"module_{side}", f"users_{side}"), [f"module_{side}"]
        )
    total_users = usage.agg(F.count_distinct("user_id")).scalar()
    return pairs.withColumns(
        {
            "jaccard": F.expr("users_both / (users_a + users_b - users_both)"),
            "lift": F.expr("double(users_both)")
            * total_users
            / F.expr("double(users_a) * users_b"),
        }
    )


def bundles(module_users: DataFrame, min_users: int, min_percent: int) -> DataFrame:
    """Find sets of two or more modules run by at least ``min_users`` users and ``min_percent`` of all module users."""
    usage = materialize(module_users)
    total_users = usage.select("user_id").distinct().count()
    min_support_count = max(min_users, -(-total_users * min_percent // 100))
    itemsets = find_frequent_itemsets(usage, min_support_count).selectExpr(
        "modules", "size(modules) AS size", "user_count"
    )
    return itemsets.withColumn("support", F.col("user_count") / total_users)
