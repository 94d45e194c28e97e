"""Analytics queries for installs and their devices."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.times import MAX_PERIOD_DAYS, date_range
from fleetlens.operators import checkins, estimates, flows, installs
from fleetlens.plans.insights.modules import module_users
from fleetlens.policy import FIRST_CHECKIN_DAY, LAST_CHECKIN_DAY, USAGE, UsagePolicy
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.scratch import new_scratch_path
from fleetlens.sources.tables import Table, store


def install_cube(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Cube active installs by release, platform and architecture, to assess the impact of dropping support."""
    tables = ParquetSource(spark, data_dir)
    return installs.install_cube(tables["installs"], tables["build_aliases"], policy)


def install_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: UsagePolicy = USAGE,
) -> DataFrame:
    """Write a denormalized base table for analysts: one row per install with its current modules and surfaces."""
    tables = ParquetSource(spark, data_dir)
    users = module_users(spark, data_dir, policy)
    profiles = installs.install_profiles(
        tables["installs"], users, tables["surface_usage"], policy
    )
    return store(profiles, output or new_scratch_path(spark, "install-profiles"))


def release_adoption(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Return the daily and cumulative counts of first-time users for each release."""
    tables = ParquetSource(spark, data_dir)
    return checkins.release_adoption(
        tables["checkins"], tables["build_aliases"], policy
    )


def active_install_flows(
    spark: SparkSession,
    data_dir: str,
    policy: UsagePolicy = USAGE,
    first: date = FIRST_CHECKIN_DAY,
    last: date = LAST_CHECKIN_DAY,
) -> DataFrame:
    """Count active, retained, new, reactivated and churned installs per day and period."""
    tables = ParquetSource(spark, data_dir)
    return flows.install_flows(
        tables["checkins"], tables["installs"], policy, first, last
    )


def upgrade_paths(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Return the transitions between releases and how often installs immediately roll back."""
    tables = ParquetSource(spark, data_dir)
    return checkins.upgrade_paths(tables["checkins"], tables["build_aliases"], policy)


def install_build_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each install's build and OS release history as validity intervals."""
    return checkins.build_intervals(ParquetSource(spark, data_dir)["checkins"])


def retention_cohorts(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Return the share of each weekly cohort of new installs that still checks in during later weeks."""
    tables = ParquetSource(spark, data_dir)
    return checkins.retention_cohorts(tables["installs"], tables["checkins"], policy)


def surface_model_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices and owners per surface model, normalizing spelling variants of the description."""
    return installs.surface_model_census(
        ParquetSource(spark, data_dir)["surface_usage"]
    )


def shared_surface_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group installs that share devices into sites, to count venues instead of installs."""
    return installs.shared_surface_sites(
        ParquetSource(spark, data_dir)["surface_usage"]
    )


def active_install_sketches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: UsagePolicy = USAGE,
    first: date = FIRST_CHECKIN_DAY,
    last: date = LAST_CHECKIN_DAY,
) -> DataFrame:
    """Write distinct-user sketches per day and platform, and estimate rolling active installs from those alone."""
    sketches = estimates.daily_install_sketches(
        ParquetSource(spark, data_dir)["checkins"], policy, first, last
    )
    table = Table(
        spark, output or new_scratch_path(spark, "install-sketches"), partition_by="day"
    )
    days = date_range(first - timedelta(MAX_PERIOD_DAYS), last)
    table.replace_partitions(sketches, days)
    return estimates.rolling_install_estimates(table.read(days), first, last)


def cloned_install_heavy_hitters(
    spark: SparkSession, data_dir: str, min_percent: float = 1.0
) -> DataFrame:
    """Find install IDs with a disproportionate share of check-ins, which indicates a cloned disk image."""
    return estimates.heavy_hitters(
        ParquetSource(spark, data_dir)["checkins"], min_percent
    )
