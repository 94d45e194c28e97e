"""Views of the installed base and its devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.unicode import folded
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.periods import filter_activity_window
from fleetlens.operators.rows import skew_join
from fleetlens.operators.usage import count_installs, normalize_build_version
from fleetlens.policy import UsagePolicy
from fleetlens.sources.scratch import materialize


def install_cube(
    installs: DataFrame, aliases: DataFrame, policy: UsagePolicy
) -> DataFrame:
    """Count active installs per period for every grouping set of version, platform and arch.

    ``level`` is the grouping ID, a bitmask of the rolled-up columns (version = 4, platform = 2, arch = 1) that
    distinguishes subtotals from real nulls.
    """
    base_counts = count_installs(
        installs, policy, "app_build", "os_platform", "os_arch"
    )
    normalized = normalize_build_version(base_counts, aliases, policy).selectExpr(
        "type", "version", "os_platform AS platform", "os_arch AS arch", "user_count"
    )
    dimensions = ["version", "platform", "arch"]
    grouping_sets = [
        ["type", *(name for bit, name in enumerate(dimensions) if mask >> bit & 1)]
        for mask in range(8)
    ]
    cube = normalized.groupingSets(grouping_sets, "type", *dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("user_count").alias("user_count"),
    )
    return cube.select("type", "level", *dimensions, "user_count")


def install_profiles(
    installs: DataFrame,
    module_users: DataFrame,
    surface_usage: DataFrame,
    policy: UsagePolicy,
) -> DataFrame:
    """Return one row per install with its current modules and surfaces. Module lists are bounded by catalogue size."""
    modules = module_users.groupBy("user_id").agg(
        F.sort_array(F.collect_set("module")).alias("modules")
    )
    surfaces = (
        filter_activity_window(
            surface_usage.filter("user_id IS NOT NULL"), "last_seen", policy.as_of
        )
        .select("id", "user_id", "surface_description", "last_seen")
        .distinct()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("surface_count"),
            F.max_by("surface_description", F.struct("last_seen", "id")).alias(
                "latest_surface"
            ),
        )
    )
    joined = installs.withColumnRenamed("id", "user_id").join(
        modules, "user_id", "left"
    )
    return joined.join(surfaces, "user_id", "left").selectExpr(
        "user_id AS id",
        "app_name",
        "app_build",
        "os_platform",
        "coalesce(modules, array()) AS modules",
        "coalesce(surface_count, 0) AS surface_count",
        "latest_surface",
    )


def surface_model_census(surface_usage: DataFrame) -> DataFrame:
    """Count user-surface pairs, users and serials per surface model, defined as the normalized description."""
    model = F.coalesce(F.nullif(F.col("folded"), F.lit("")), F.lit("unknown")).alias(
        "model"
    )
    variants = materialize(
        surface_usage.groupBy("surface_description")
        .agg(F.count_distinct("id").alias("pairs"))
        .withColumn("folded", folded("surface_description"))
        .select(model, "surface_description", "pairs")
    )
    sort_key = F.when(
        F.isnotnull("surface_description"),
        F.struct(-F.col("pairs"), "surface_description"),
    )
    variant_stats = variants.groupBy("model").agg(
        F.sum("pairs").alias("pairs"),
        F.count("surface_description").alias("spellings"),
        F.min_by("surface_description", sort_key).alias("usual_spelling"),
    )
    usage_stats = (
        skew_join(surface_usage, variants, ["surface_description"])
        .groupBy("model")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.expr("count(DISTINCT nullif(surface_serial, '')) serials"),
        )
    )
    return variant_stats.join(usage_stats, "model").select(
        "model", "pairs", "users", "serials", "spellings", "usual_spelling"
    )


def shared_surface_sites(surface_usage: DataFrame) -> DataFrame:
    """Assign each user a site: a connected component of users sharing devices, identified by its minimum user ID.

    Null, empty and all-zero serial numbers are placeholders and do not link users.
    """
    valid_usage = surface_usage.filter("user_id IS NOT NULL")
    device_users = valid_usage.filter("surface_serial RLIKE '[^0]'").select(
        "user_id", "surface_serial"
    )
    # Link each user to the device's minimum user ID, which connects them all without generating every pair.
    id_ranges = device_users.groupBy("surface_serial").agg(
        F.min("user_id").alias("target"), F.max("user_id").alias("top")
    )
    edges = skew_join(
        device_users, id_ranges.filter("target < top"), ["surface_serial"]
    ).selectExpr("user_id source", "target")
    members = connected_components(edges).toDF("user_id", "component")
    sites = members.groupBy("component").agg(
        F.min("user_id").alias("site_id"), F.count("*").alias("site_size")
    )
    users = (
        valid_usage.select("user_id")
        .distinct()
        .join(skew_join(members, sites, ["component"]), "user_id", "left")
    )
    return users.selectExpr(
        "user_id",
        "coalesce(site_id, user_id) AS site_id",
        "coalesce(site_size, 1) AS site_size",
    )
