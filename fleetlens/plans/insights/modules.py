"""Analytics queries for modules and their users."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import checkins, estimates, modules, usage
from fleetlens.policy import USAGE, UsagePolicy
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.scratch import new_scratch_path
from fleetlens.sources.tables import store


def module_users(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Return the (user, module) pairs seen during the longest reporting period."""
    tables = ParquetSource(spark, data_dir)
    return usage.module_users(tables["known_modules"], tables["module_usage"], policy)


def module_version_distribution(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Return each module's distribution of users by current version, and whether a newer version exists."""
    tables = ParquetSource(spark, data_dir)
    return modules.version_distribution(
        tables["known_modules"], tables["module_usage"], policy
    )


def module_change_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: UsagePolicy = USAGE,
) -> DataFrame:
    """Write each install's module additions, removals and version changes, which last-seen timestamps cannot show."""
    changes = checkins.module_changes(
        ParquetSource(spark, data_dir)["checkins"], policy
    )
    return store(changes, output or new_scratch_path(spark, "module-changes"))


def top_modules_by_platform(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE, count: int = 10
) -> DataFrame:
    """Return the most used modules per operating system and architecture, to prioritize testing."""
    installs = ParquetSource(spark, data_dir)["installs"]
    return modules.top_by_platform(
        module_users(spark, data_dir, policy), installs, policy, count
    )


def module_surface_matrix(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Break down each module's users by the devices they use."""
    surface_usage = ParquetSource(spark, data_dir)["surface_usage"]
    return modules.surface_matrix(
        module_users(spark, data_dir, policy), surface_usage, policy
    )


def module_pair_affinity(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE, min_users: int = 5
) -> DataFrame:
    """Return co-occurring module pairs and their lift."""
    return modules.pair_affinity(module_users(spark, data_dir, policy), min_users)


def module_bundles(
    spark: SparkSession,
    data_dir: str,
    policy: UsagePolicy = USAGE,
    min_users: int = 5,
    min_percent: int = 1,
) -> DataFrame:
    """Find all frequent itemsets of modules used together, as candidates for presets and integration tests."""
    return modules.bundles(
        module_users(spark, data_dir, policy), min_users, min_percent
    )


def approx_modules_report(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Approximate the module report, shuffling sketches instead of user rows."""
    tables = ParquetSource(spark, data_dir)
    return estimates.approx_users_by_module(
        tables["known_modules"], tables["module_usage"], policy
    )
