"""Reports that explain triage decisions and prioritize manual review."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import starts_with_any
from fleetlens.operators import bumps, dependencies, triage
from fleetlens.plans.insights.modules import module_users
from fleetlens.policy import (
    NAMES,
    TRIAGE,
    USAGE,
    EcosystemNames,
    TriagePolicy,
    UsagePolicy,
)
from fleetlens.sources.parquet import ParquetSource


def version_bump_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the version bump in every pull request title, regardless of state or author, and classify its safety."""
    pull_requests = ParquetSource(spark, data_dir)["pull_requests"]
    titles = triage.get_latest_items(
        pull_requests, "is_pr", "title", where=F.col("is_pr")
    )
    return triage.with_bump_decision(titles).select(
        "id", "from_version", "to_version", "decision"
    )


def pr_triage_funnel(
    spark: SparkSession, data_dir: str, policy: TriagePolicy = TRIAGE
) -> DataFrame:
    """Count the search items dropped by each triage filter."""
    return triage.triage_funnel(ParquetSource(spark, data_dir)["pull_requests"], policy)


def bump_range_check(
    spark: SparkSession, data_dir: str, policy: TriagePolicy = TRIAGE
) -> DataFrame:
    """Classify each open bump as obsolete, within its repository's declared version range, or overriding that range."""
    tables = ParquetSource(spark, data_dir)
    files = tables["repo_files"].filter(
        starts_with_any(F.col("repo"), policy.repo_prefixes)
    )
    return bumps.check_declared_ranges(
        triage.merge_plan(tables["pull_requests"], policy),
        dependencies.extract_declarations(files),
    )


def superseded_bumps(
    spark: SparkSession, data_dir: str, policy: TriagePolicy = TRIAGE
) -> DataFrame:
    """Find open bumps superseded by a newer open or merged bump of the same package."""
    return bumps.superseded_bumps(
        ParquetSource(spark, data_dir)["pull_requests"], policy
    )


def bump_backlog_daily(
    spark: SparkSession, data_dir: str, policy: TriagePolicy = TRIAGE
) -> DataFrame:
    """Return daily opened, closed and backlog counts of the bot's pull requests, to show whether merging keeps up."""
    return bumps.backlog_daily(ParquetSource(spark, data_dir)["pull_requests"], policy)


def approx_merge_time_quantiles(
    spark: SparkSession, data_dir: str, policy: TriagePolicy = TRIAGE
) -> DataFrame:
    """Estimate the typical and worst-case time to merge a bump, per package."""
    return bumps.merge_time_quantiles(
        ParquetSource(spark, data_dir)["pull_requests"], policy
    )


def review_queue_by_users(
    spark: SparkSession,
    data_dir: str,
    policy: TriagePolicy = TRIAGE,
    usage_policy: UsagePolicy = USAGE,
    names: EcosystemNames = NAMES,
) -> DataFrame:
    """Return the bumps that need manual review, ranked by the module's active user count."""
    plan = triage.merge_plan(ParquetSource(spark, data_dir)["pull_requests"], policy)
    return bumps.review_queue(plan, module_users(spark, data_dir, usage_policy), names)


def unmaintained_modules_in_use(
    spark: SparkSession,
    data_dir: str,
    policy: TriagePolicy = TRIAGE,
    usage_policy: UsagePolicy = USAGE,
    names: EcosystemNames = NAMES,
    idle_days: int = 365,
) -> DataFrame:
    """Find modules that still have users but whose repository is missing, archived or inactive."""
    tables = ParquetSource(spark, data_dir)
    users = module_users(spark, data_dir, usage_policy)
    idle_cutoff = usage_policy.as_of - timedelta(idle_days)
    return bumps.unmaintained_modules(
        users, tables["repos"], tables["pull_requests"], idle_cutoff, policy, names
    )
