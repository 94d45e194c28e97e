"""The six usage reports and the transformations that build them.

Raw values are aggregated before labeling, so patterns are evaluated once per distinct value rather than per install.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.builds import (
    parse_build_origin,
    numeric_label,
    release_group,
    stable_label,
)
from fleetlens.functions.text import first_label
from fleetlens.functions.times import PERIODS
from fleetlens.operators.periods import (
    filter_activity_window,
    count_per_period,
    stack_periods,
)
from fleetlens.operators.rows import skew_join
from fleetlens.policy import UsagePolicy
from fleetlens.sources.scratch import materialize

DESCRIPTION_WIDTH = 128


def filter_by_product(df: DataFrame, policy: UsagePolicy) -> DataFrame:
    """Filter installs or check-ins to the application named in the policy."""
    return df.filter(F.col("app_name") == policy.app_name)


def active_installs(installs: DataFrame, policy: UsagePolicy) -> DataFrame:
    """Return the application's installs that checked in during the longest period."""
    return filter_activity_window(
        filter_by_product(installs, policy), "updated_at", policy.as_of
    )


def count_installs(installs: DataFrame, policy: UsagePolicy, *keys: str) -> DataFrame:
    """Count the application's active installs (``user_count``) per period and key."""
    counts = count_per_period(
        filter_by_product(installs, policy), keys, "updated_at", policy.as_of
    )
    return stack_periods(counts, "user_count")


def with_build_alias(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the manually maintained ``alias`` of each ``app_build``, or null if it has none."""
    return df.join(
        aliases.selectExpr("app_build", "version AS alias"), "app_build", "left"
    )


def normalize_build_version(
    df: DataFrame, aliases: DataFrame, policy: UsagePolicy
) -> DataFrame:
    """Add the release label ``version`` of each ``app_build`` and the ``rule`` that produced it."""
    build = F.col("app_build")
    labels = {
        "alias": F.col("alias"),
        "stable": stable_label(build, policy.stable_prefixes),
        "numeric": numeric_label(build),
    }
    version = F.coalesce(*labels.values(), F.lit("other"))
    rule = first_label(
        {name: label.isNotNull() for name, label in labels.items()}, otherwise="other"
    )
    return with_build_alias(df, aliases).select(
        *df.columns, version.alias("version"), rule.alias("rule")
    )


def users_by_build(
    installs: DataFrame, aliases: DataFrame, policy: UsagePolicy
) -> DataFrame:
    """Count active installs per period and raw build, including each build's label and rule."""
    labeled = normalize_build_version(
        count_installs(installs, policy, "app_build"), aliases, policy
    )
    return labeled.select("type", "app_build", "version", "rule", "user_count")


def alias_proposals(
    installs: DataFrame, checkins: DataFrame, aliases: DataFrame, policy: UsagePolicy
) -> DataFrame:
    """Propose aliases for builds with an inferred label when a build of the same release and commit has a trusted one.

    Trusted labels come from aliases or the stable channel. If they conflict, ``proposed_version`` is null.
    """
    observations = filter_by_product(installs, policy).selectExpr(
        "app_build", "id AS user_id"
    )
    observations = observations.unionByName(
        filter_by_product(checkins, policy).select(observations.columns)
    )
    by_build = observations.unionByName(
        aliases.select("app_build"), allowMissingColumns=True
    ).groupBy("app_build")
    labeled = normalize_build_version(
        by_build.agg(F.count_distinct("user_id").alias("user_count")), aliases, policy
    )
    with_origin = materialize(
        labeled.withColumn("origin", parse_build_origin(F.col("app_build")))
    ).filter("origin IS NOT NULL")
    is_trusted = F.col("rule").isin("alias", "stable")
    proposed_version = F.when(
        F.min("version") == F.max("version"), F.min("version")
    ).alias("proposed_version")
    trusted_versions = (
        with_origin.filter(is_trusted)
        .groupBy("origin")
        .agg(proposed_version, F.min("app_build").alias("anchor_build"))
    )
    return skew_join(
        with_origin.filter(~is_trusted), trusted_versions, ["origin"]
    ).selectExpr(
        "app_build",
        "version AS current_version",
        "proposed_version",
        "anchor_build",
        "user_count",
    )


def users_by_version(
    installs: DataFrame, aliases: DataFrame, policy: UsagePolicy
) -> DataFrame:
    """Count active installs per period and release label."""
    return sum_users(users_by_build(installs, aliases, policy), "version")


def users_by_platform_arch(installs: DataFrame, policy: UsagePolicy) -> DataFrame:
    """Count active installs per period, operating system and processor architecture."""
    return count_installs(installs, policy, "os_platform", "os_arch").toDF(
        "type", "platform", "arch", "user_count"
    )


def users_by_os_release(installs: DataFrame, policy: UsagePolicy) -> DataFrame:
    """Count active installs per period, operating system and raw release."""
    return count_installs(installs, policy, "os_platform", "os_release")


def with_os_release_group(df: DataFrame) -> DataFrame:
    """Add the ``platform`` and ``release_group`` labels, filling missing values with the string ``"null"``."""
    group = release_group(F.col("os_platform"), F.col("os_release"))
    labels = {"platform": F.col("os_platform"), "release_group": group}
    return df.withColumns(labels).fillna("null", list(labels))


def users_by_release_group(installs: DataFrame, policy: UsagePolicy) -> DataFrame:
    """Count active installs per period, operating system and release group."""
    return sum_users(
        with_os_release_group(users_by_os_release(installs, policy)),
        "platform",
        "release_group",
    )


def sum_users(counts: DataFrame, *labels: str) -> DataFrame:
    """Sum ``user_count`` by period and the given label columns."""
    return counts.groupBy("type", *labels).agg(F.sum("user_count").alias("user_count"))


def filter_module_catalog(known_modules: DataFrame, policy: UsagePolicy) -> DataFrame:
    """Return ``module_id`` and ``module`` for the named "any version" catalog rows of the policy's module type."""
    modules_of_type = known_modules.filter(F.col("module_type") == policy.module_type)
    any_version = modules_of_type.filter("module_version = '' AND module_name != ''")
    return any_version.selectExpr("id AS module_id", "module_name AS module")


def get_distinct_modules(catalog: DataFrame) -> DataFrame:
    """Return the distinct module names; the catalog can contain the same name under several ids."""
    return catalog.select("module").distinct()


def join_module_usage(catalog: DataFrame, module_usage: DataFrame) -> DataFrame:
    """Join usage to the catalog, dropping rows with a null ``user_id`` or an unmatched ``module_id``."""
    return module_usage.filter("user_id IS NOT NULL").join(catalog, "module_id")


def recent_module_usage(
    known_modules: DataFrame, module_usage: DataFrame, policy: UsagePolicy
) -> DataFrame:
    """Return the usage rows within the longest period, with their ``module`` names."""
    recent = filter_activity_window(module_usage, "last_seen", policy.as_of)
    return join_module_usage(filter_module_catalog(known_modules, policy), recent)


def module_users(
    known_modules: DataFrame, module_usage: DataFrame, policy: UsagePolicy
) -> DataFrame:
    """Return the distinct ``(user_id, module)`` pairs seen during the longest period."""
    return (
        recent_module_usage(known_modules, module_usage, policy)
        .select("user_id", "module")
        .distinct()
    )


def users_by_module(
    known_modules: DataFrame, module_usage: DataFrame, policy: UsagePolicy
) -> DataFrame:
    """Count the distinct users of each module in use, with one column per period.

    Pre-aggregating to each user's latest usage avoids skew on popular modules and covers all periods in one pass.
    """
    recent = recent_module_usage(known_modules, module_usage, policy)
    latest_usage = recent.groupBy("module", "user_id").agg(
        F.max("last_seen").alias("last_seen")
    )
    return count_per_period(latest_usage, ["module"], "last_seen", policy.as_of)


def zero_fill_unused_modules(
    catalog: DataFrame, counts: DataFrame, count_column: str = "user_count"
) -> DataFrame:
    """Unpivot per-period count columns into one row per module and period, with 0 for unused modules."""
    filled = (
        get_distinct_modules(catalog).join(counts, "module", "left").fillna(0, PERIODS)
    )
    return stack_periods(filled, count_column, keep_zeros=True)


def users_by_catalog_module(
    known_modules: DataFrame, module_usage: DataFrame, policy: UsagePolicy
) -> DataFrame:
    """Count distinct users per period for every catalog module, including unused ones."""
    counts = users_by_module(known_modules, module_usage, policy)
    return zero_fill_unused_modules(
        filter_module_catalog(known_modules, policy), counts
    )


def surfaces_by_period(surface_usage: DataFrame, policy: UsagePolicy) -> DataFrame:
    """Count user-surface pairs (``count``) per period and untruncated ``description``."""
    pairs = surface_usage.selectExpr(
        "id", "surface_description AS description", "last_seen"
    ).distinct()
    return stack_periods(
        count_per_period(pairs, ["description"], "last_seen", policy.as_of), "count"
    )


def surfaces_all_time(surface_usage: DataFrame) -> DataFrame:
    """Count all-time user-surface pairs (``count``) per untruncated ``description``."""
    by_description = surface_usage.groupBy(
        F.col("surface_description").alias("description")
    )
    return by_description.agg(F.count_distinct("id").alias("count"))


def truncate_label(
    report: DataFrame, label: str = "description", width: int = DESCRIPTION_WIDTH
) -> DataFrame:
    """Truncate a label to the width of its history column.

    Rows whose labels collide after truncation are not merged, because they represent different devices.
    """
    return report.withColumn(label, F.substring(label, 1, width))
