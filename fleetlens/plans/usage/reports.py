"""Read-only queries for the current usage reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import snapshots, usage
from fleetlens.policy import EXPORT_TIME, USAGE, UsagePolicy
from fleetlens.sources.parquet import ParquetSource


def users_report(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Count active installs per release label in each period."""
    return snapshots.USERS.build(ParquetSource(spark, data_dir), policy)


def modules_report(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Count distinct users per catalog module in each period, with 0 for unused modules."""
    return snapshots.MODULES.build(ParquetSource(spark, data_dir), policy)


def platforms_report(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Count active installs per operating system and CPU architecture in each period."""
    return snapshots.PLATFORMS.build(ParquetSource(spark, data_dir), policy)


def platform_stats_report(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Count active installs per operating system and release group in each period."""
    return snapshots.PLATFORM_STATS.build(ParquetSource(spark, data_dir), policy)


def surface_counts_report(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Count user-surface pairs per device description in each period."""
    return snapshots.SURFACE_COUNTS.build(ParquetSource(spark, data_dir), policy)


def surface_totals_report(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Count all-time user-surface pairs per device description."""
    return snapshots.SURFACE_TOTALS.build(ParquetSource(spark, data_dir), policy)


def users_by_build(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Count active installs per raw build, with its label and matching rule, to find builds that need an alias."""
    tables = ParquetSource(spark, data_dir)
    return usage.users_by_build(tables["installs"], tables["build_aliases"], policy)


def build_alias_proposals(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Propose missing aliases for builds that share a commit with a release whose label is known."""
    tables = ParquetSource(spark, data_dir)
    return usage.alias_proposals(
        tables["installs"], tables["checkins"], tables["build_aliases"], policy
    )


def usage_snapshot(
    spark: SparkSession,
    data_dir: str,
    policy: UsagePolicy = USAGE,
    run_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Return the union of all six reports with snapshot timestamps, before validation."""
    tables = ParquetSource(spark, data_dir)
    return snapshots.stack_reports(
        lambda report: snapshots.with_snapshot_timestamp(
            report.build(tables, policy), report, run_time
        ),
        "ts",
    )


def validated_reports(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Return all rows of the six reports, each with any history table constraints it violates."""
    tables = ParquetSource(spark, data_dir)
    return snapshots.stack_reports(
        lambda report: snapshots.with_violations(report.build(tables, policy), report),
        "violations",
    )


def report_rejects(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Return the report rows that the history tables would reject, with all their violations."""
    return validated_reports(spark, data_dir, policy).filter("size(violations) > 0")
