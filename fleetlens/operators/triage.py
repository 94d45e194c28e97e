"""Triage rules that decide which of the dependency bot's pull requests are safe to merge."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import (
    contains_any,
    first_label,
    first_match,
    last_segment,
    starts_with_any,
)
from fleetlens.functions.times import timestamp_ntz_literal
from fleetlens.functions.versions import (
    BUMP_TITLE_PATTERN,
    bump_decision,
    semver_numbers,
)
from fleetlens.operators.rows import get_latest_rows, with_expensive_columns
from fleetlens.policy import TriagePolicy

PLAN_COLUMNS = [
    "id",
    "repo",
    "number",
    "title",
    "from_version",
    "to_version",
    "decision",
]
PREDICATE_COLUMNS = [
    "is_pr",
    "state",
    "repo_archived",
    "owner",
    "author",
    "repository_url",
    "title",
]


def get_latest_items(
    pull_requests: DataFrame, *columns: str, where: Column | None = None
) -> DataFrame:
    """Return each search item's latest state if it satisfies ``where``. Reads only ``columns`` if any are given."""
    states = (
        pull_requests.select("id", "updated_at", *columns) if columns else pull_requests
    )
    return get_latest_rows(states, ["id"], ["updated_at"], where)


def candidate_predicates(policy: TriagePolicy) -> dict[str, Column]:
    """Return the predicates an item must satisfy to be a candidate, keyed by rejection reason."""
    return {
        "not_pr": F.col("is_pr"),
        "not_open": F.col("state") == "open",
        "archived": ~F.col("repo_archived"),
        "other_owner": F.col("owner") == policy.owner,
        "other_author": F.col("author.app") == policy.bot_app,
    }


def scope_predicates(policy: TriagePolicy) -> dict[str, Column]:
    """Return the predicates a candidate must satisfy to be auto-merged, keyed by rejection reason."""
    excluded = [package.lower() for package in policy.excluded_packages]
    return {
        "other_author": F.col("author.login") == policy.bot_login,
        "other_repo": starts_with_any(
            last_segment("repository_url"), policy.repo_prefixes
        ),
        "excluded": ~contains_any(F.lower("title"), excluded),
    }


def matches_all(predicates: dict[str, Column]) -> Column:
    """Combine the predicates with a logical AND."""
    return reduce(and_, predicates.values())


def filter_candidate_prs(pull_requests: DataFrame, policy: TriagePolicy) -> DataFrame:
    """Return the currently open pull requests authored by the bot's app in the owner's unarchived repositories."""
    return get_latest_items(
        pull_requests,
        "number",
        *PREDICATE_COLUMNS,
        where=matches_all(candidate_predicates(policy))
    )


def get_most_recent_prs(candidates: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recently updated candidates, breaking ties deterministically for reproducible reruns."""
    return candidates.orderBy(
        F.desc("updated_at"), "repository_url", "number", "id"
    ).limit(limit)


def filter_prs_in_scope(candidates: DataFrame, policy: TriagePolicy) -> DataFrame:
    """Return bot-authored candidates in plug-in repositories that bump no excluded package, with their ``repo``."""
    return with_repo(candidates.filter(matches_all(scope_predicates(policy))))


def with_repo(items: DataFrame) -> DataFrame:
    """Add the repository's name as ``repo``."""
    return items.withColumn("repo", last_segment("repository_url"))


def extract_version_bump(items: DataFrame, title: Column | str = "title") -> DataFrame:
    """Parse ``from_version`` and ``to_version`` from the title. Both are null if it does not match the bump pattern."""
    lower_title = F.lower(title)
    versions = {
        "from_version": first_match(lower_title, BUMP_TITLE_PATTERN, 2),
        "to_version": first_match(lower_title, BUMP_TITLE_PATTERN, 3),
    }
    return items.withColumns(versions)


def classify_version_bump(bumps: DataFrame) -> DataFrame:
    """Add ``from_numbers``, ``to_numbers`` and the ``decision``: merge, breaking, invalid or no_match."""
    from_version = F.col("from_version")
    to_version = F.col("to_version")
    parsed = with_expensive_columns(
        bumps,
        {
            "from_numbers": semver_numbers(from_version),
            "to_numbers": semver_numbers(to_version),
        },
    )
    return parsed.withColumn(
        "decision",
        bump_decision(from_version, F.col("from_numbers"), F.col("to_numbers")),
    )


def with_bump_decision(items: DataFrame, title: Column | str = "title") -> DataFrame:
    """Parse the version bump from the title and add both versions and the merge ``decision``."""
    return classify_version_bump(extract_version_bump(items, title))


def merge_plan(
    pull_requests: DataFrame, policy: TriagePolicy, newest: int | None = None
) -> DataFrame:
    """Return the decision for each in-scope candidate. ``newest`` caps the candidates before the scope filter."""
    candidates = filter_candidate_prs(pull_requests, policy)
    if newest is not None:
        candidates = get_most_recent_prs(candidates, newest)
    return with_bump_decision(filter_prs_in_scope(candidates, policy)).select(
        PLAN_COLUMNS
    )


def with_outcome(items: DataFrame, policy: TriagePolicy) -> DataFrame:
    """Add ``outcome``: the first rejection reason, or else the bump decision. Rejected items' titles are not parsed."""
    rejection_reason = None
    for predicates in (scope_predicates(policy), candidate_predicates(policy)):
        rejection_reason = first_label(
            {
                reason: ~predicate.eqNullSafe(True)
                for reason, predicate in predicates.items()
            },
            otherwise=rejection_reason,
        )
    classified = with_bump_decision(
        items.withColumn("outcome", rejection_reason),
        F.when(F.isnull("outcome"), F.col("title")),
    )
    return classified.withColumn("outcome", F.coalesce("outcome", "decision"))


def triage_funnel(pull_requests: DataFrame, policy: TriagePolicy) -> DataFrame:
    """Return the item count, repository count and earliest creation time for each outcome."""
    outcomes = with_outcome(
        get_latest_items(pull_requests, "created_at", *PREDICATE_COLUMNS), policy
    )
    return outcomes.groupBy("outcome").agg(
        F.count("*").alias("item_count"),
        F.count_distinct("repository_url").alias("repo_count"),
        F.min("created_at").alias("oldest"),
    )


def merged_states(
    items: DataFrame, policy: TriagePolicy, merge_time: datetime
) -> DataFrame:
    """Build the post-merge state rows for the current items that are safe to merge."""
    in_scope = filter_prs_in_scope(
        items.filter(matches_all(candidate_predicates(policy))), policy
    )
    mergeable = (
        with_bump_decision(in_scope).filter("decision = 'merge'").select(items.columns)
    )
    timestamps = dict.fromkeys(
        ["updated_at", "closed_at", "merged_at"], timestamp_ntz_literal(merge_time)
    )
    return mergeable.withColumns({"state": F.lit("closed"), **timestamps})
