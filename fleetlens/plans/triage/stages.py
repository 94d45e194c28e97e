"""Intermediate triage results, for debugging why a pull request is included in or excluded from the plan."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import triage
from fleetlens.plans.triage.merges import CANDIDATES_PER_RUN
from fleetlens.policy import TRIAGE, TriagePolicy
from fleetlens.sources.parquet import ParquetSource

OUTPUT_COLUMNS = ["id", "repository_url", "number", "title", "updated_at"]


def candidates(
    spark: SparkSession, data_dir: str, policy: TriagePolicy = TRIAGE
) -> DataFrame:
    """Return the open pull requests authored by the bot's app in the owner's unarchived repositories."""
    return _candidates(spark, data_dir, policy).select(OUTPUT_COLUMNS)


def newest_candidates(
    spark: SparkSession,
    data_dir: str,
    policy: TriagePolicy = TRIAGE,
    newest: int = CANDIDATES_PER_RUN,
) -> DataFrame:
    """Return the most recently updated candidates, up to the per-run limit ``newest``."""
    return triage.get_most_recent_prs(
        _candidates(spark, data_dir, policy), newest
    ).select(OUTPUT_COLUMNS)


def candidates_in_scope(
    spark: SparkSession, data_dir: str, policy: TriagePolicy = TRIAGE
) -> DataFrame:
    """Return the candidates that are eligible for auto-merge if their bump is compatible."""
    return triage.filter_prs_in_scope(
        _candidates(spark, data_dir, policy), policy
    ).select(*OUTPUT_COLUMNS, "repo")


def title_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions parsed from the latest title of each search item."""
    titles = triage.get_latest_items(
        ParquetSource(spark, data_dir)["pull_requests"], "title"
    )
    return triage.extract_version_bump(titles).drop("updated_at")


def _candidates(spark: SparkSession, data_dir: str, policy: TriagePolicy) -> DataFrame:
    return triage.filter_candidate_prs(
        ParquetSource(spark, data_dir)["pull_requests"], policy
    )
