"""Intermediate results of the usage reports, for tracing an unexpected metric back to its source rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import periods, snapshots, usage
from fleetlens.policy import EXPORT_TIME, USAGE, UsagePolicy
from fleetlens.sources.parquet import ParquetSource


def recent_installs(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Return installs of any application that were active during the longest reporting period."""
    return periods.filter_activity_window(
        ParquetSource(spark, data_dir)["installs"], "updated_at", policy.as_of
    )


def product_installs(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Return all installs of the reported application, including inactive ones."""
    return usage.filter_by_product(ParquetSource(spark, data_dir)["installs"], policy)


def installs_per_period(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Explode the application's installs into one row per period in which they were active."""
    return periods.explode_periods(
        product_installs(spark, data_dir, policy), "updated_at", policy.as_of
    )


def install_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each install's build and its manually maintained alias, if any."""
    tables = ParquetSource(spark, data_dir)
    return usage.with_build_alias(tables["installs"], tables["build_aliases"]).select(
        "id", "app_build", "alias"
    )


def install_versions(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Return each install's build, its release label and the rule that assigned the label."""
    tables = ParquetSource(spark, data_dir)
    return usage.normalize_build_version(
        tables["installs"].select("id", "app_build"), tables["build_aliases"], policy
    )


def install_release_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each install's operating system and release with their reporting labels."""
    return usage.with_os_release_group(
        ParquetSource(spark, data_dir)["installs"].select(
            "id", "os_platform", "os_release"
        )
    )


def users_by_os_release(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Count active installs per operating system and raw release, before releases are grouped."""
    return usage.users_by_os_release(ParquetSource(spark, data_dir)["installs"], policy)


def module_catalog(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Return the catalog ids whose usage is counted in the module report."""
    return usage.filter_module_catalog(
        ParquetSource(spark, data_dir)["known_modules"], policy
    )


def module_names(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Return the distinct modules listed in the module report."""
    return usage.get_distinct_modules(module_catalog(spark, data_dir, policy))


def named_module_usage(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Join the usage rows of reported modules to their module names, without a date filter."""
    catalog_df = module_catalog(spark, data_dir, policy)
    return usage.join_module_usage(
        catalog_df, ParquetSource(spark, data_dir)["module_usage"]
    )


def users_by_used_module(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Return the module report before unused modules are zero-filled."""
    tables = ParquetSource(spark, data_dir)
    counts_df = usage.users_by_module(
        tables["known_modules"], tables["module_usage"], policy
    )
    return periods.stack_periods(counts_df, "user_count")


def surfaces_by_period(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Return the surface counts before descriptions are truncated."""
    return usage.surfaces_by_period(
        ParquetSource(spark, data_dir)["surface_usage"], policy
    )


def surfaces_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surface totals before descriptions are truncated."""
    return usage.surfaces_all_time(ParquetSource(spark, data_dir)["surface_usage"])


def timestamped_platforms(
    spark: SparkSession,
    data_dir: str,
    policy: UsagePolicy = USAGE,
    run_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Return the platform report with its snapshot timestamp, before validation."""
    report_df = snapshots.PLATFORMS.build(ParquetSource(spark, data_dir), policy)
    return snapshots.with_snapshot_timestamp(report_df, snapshots.PLATFORMS, run_time)
