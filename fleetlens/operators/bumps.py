"""Reports on the dependency bot's pull requests, including superseded bumps, backlog and review priority."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import first_label
from fleetlens.functions.times import timestamp_ntz_literal
from fleetlens.functions.versions import (
    extract_bumped_package,
    classify_range_match,
    trim_version,
)
from fleetlens.operators.modules import count_users, with_module_repo
from fleetlens.operators.rows import with_global_row_number, skew_join
from fleetlens.operators.triage import get_latest_items, with_repo
from fleetlens.policy import EcosystemNames, TriagePolicy
from fleetlens.sources.scratch import materialize

WAIT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each package's wait-time quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def bot_pull_requests(
    pull_requests: DataFrame, policy: TriagePolicy, *columns: str
) -> DataFrame:
    """Return ``id`` and ``columns`` from the latest record of each bot pull request in the owner's repositories."""
    is_bot_pr = (
        F.col("is_pr")
        & (F.col("owner") == policy.owner)
        & (F.col("author.login") == policy.bot_login)
    )
    flagged = pull_requests.withColumn("by_bot", is_bot_pr)
    return get_latest_items(flagged, "by_bot", *columns, where=F.col("by_bot")).select(
        "id", *columns
    )


def package_bumps(
    pull_requests: DataFrame, policy: TriagePolicy, *columns: str
) -> DataFrame:
    """Return the ``bot_pull_requests`` that bump a single ``package``."""
    bumps = bot_pull_requests(pull_requests, policy, "title", *columns)
    return bumps.select(
        "id", extract_bumped_package("title").alias("package"), *columns
    ).filter("package IS NOT NULL")


def check_declared_ranges(plan: DataFrame, declarations: DataFrame) -> DataFrame:
    """Check each valid bump in a merge plan against its repository's declared version range and add a ``verdict``.

    If a package is declared in both sections, the range under ``dependencies`` takes precedence.
    """
    join_keys = ["repo", "package"]
    preferred_spec = F.min_by("spec", F.col("section") != "dependencies").alias("spec")
    specs = (
        declarations.filter("spec IS NOT NULL").groupBy(join_keys).agg(preferred_spec)
    )
    parsed_columns = {
        "package": extract_bumped_package("title"),
        "to_version": trim_version(F.col("to_version")),
    }
    bumps = plan.filter("decision IN ('merge', 'breaking')").withColumns(parsed_columns)
    joined = skew_join(bumps, specs, join_keys, "left").select(
        "id", "repo", "decision", "package", "to_version", "spec"
    )
    return joined.withColumn(
        "verdict", classify_range_match(F.col("spec"), F.col("to_version"))
    )


def superseded_bumps(pull_requests: DataFrame, policy: TriagePolicy) -> DataFrame:
    """Return open bumps superseded by a later open or merged bump of the same package in the same repository."""
    group_keys = ["repository_url", "package"]
    bumps = package_bumps(
        pull_requests, policy, "repository_url", "number", "state", "merged_at"
    )
    candidates = materialize(bumps.filter("state = 'open' OR merged_at IS NOT NULL"))
    sort_key = F.struct(
        "number",
        F.col("id").alias("winner_id"),
        F.isnotnull("merged_at").alias("winner_merged"),
    )
    latest = candidates.groupBy(group_keys).agg(F.max(sort_key).alias("best"))
    superseded = skew_join(
        candidates.filter("state = 'open'"), latest, group_keys
    ).filter("id != best.winner_id")
    return superseded.select("id", *group_keys, "best.winner_id", "best.winner_merged")


def backlog_daily(pull_requests: DataFrame, policy: TriagePolicy) -> DataFrame:
    """Count the bumps opened, closed and merged on each calendar day, and the end-of-day backlog."""
    # If closed_at precedes created_at, treat the wait as zero: the bump leaves the backlog on the day it was created.
    events = bot_pull_requests(
        pull_requests, policy, "created_at", "closed_at", "merged_at"
    ).selectExpr(
        "date(created_at) AS opened",
        "date(closed_at) AS closed",
        "date(IF(merged_at IS NULL, NULL, closed_at)) AS merged",
        "date(IF(closed_at < created_at, created_at, closed_at)) AS left",
    )
    event_kinds = events.columns
    unpivoted = events.unpivot([], event_kinds, "kind", "day").filter("day IS NOT NULL")
    daily = unpivoted.groupBy("day").agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in event_kinds)
    )
    # The unpartitioned window is safe because the data is already aggregated to one row per day.
    day_window = Window.orderBy("day")
    cumulative = daily.withColumns(
        {
            "ever_opened": F.sum("opened").over(day_window),
            "backlog": F.sum(F.col("opened") - F.col("left")).over(day_window),
            "quiet_until": F.coalesce(
                F.date_sub(F.lead("day").over(day_window), 1), "day"
            ),
        }
    )
    calendar = cumulative.filter("ever_opened > 0").withColumn(
        "date", F.explode(F.sequence("day", "quiet_until"))
    )
    count_exprs = [
        f"IF(date = day, {kind}, 0) AS {kind}"
        for kind in ("opened", "closed", "merged")
    ]
    return calendar.selectExpr("date AS day", *count_exprs, "backlog")


def merge_time_quantiles(pull_requests: DataFrame, policy: TriagePolicy) -> DataFrame:
    """Approximate each package's time-to-merge quantiles in seconds, using mergeable sketches of bounded size."""
    merged = package_bumps(pull_requests, policy, "created_at", "merged_at").filter(
        "merged_at >= created_at"
    )
    wait_seconds = (F.col("merged_at") - F.col("created_at")).cast("long")
    quantiles = F.percentile_approx(
        wait_seconds, list(WAIT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    summary = merged.groupBy("package").agg(
        F.count("*").alias("merges"), quantiles.alias("waits")
    )
    return summary.select(
        "package",
        "merges",
        *(F.col("waits")[i].alias(q) for i, q in enumerate(WAIT_QUANTILES)),
    )


def review_queue(
    plan: DataFrame, module_users: DataFrame, names: EcosystemNames
) -> DataFrame:
    """Rank the bumps in a merge plan that need manual review by descending module user count."""
    user_counts = with_module_repo(count_users(module_users), names).select(
        "repo", "user_count"
    )
    pending = plan.filter("decision != 'merge'").select("id", "repo", "decision")
    joined = skew_join(pending, user_counts, ["repo"], "left").fillna(0, ["user_count"])
    return with_global_row_number(joined, [F.desc("user_count"), "id"], "position")


def unmaintained_modules(
    module_users: DataFrame,
    repos: DataFrame,
    pull_requests: DataFrame,
    idle_before: date,
    policy: TriagePolicy,
    names: EcosystemNames,
) -> DataFrame:
    """Return modules in use whose repository is missing, is archived or has had no push since ``idle_before``."""
    repo_metadata = (
        repos.select("repo", "archived", "pushed_at")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    open_bumps = bot_pull_requests(
        pull_requests, policy, "repository_url", "state"
    ).filter("state = 'open'")
    open_bump_counts = (
        with_repo(open_bumps).groupBy("repo").agg(F.count("*").alias("open_bumps"))
    )
    is_idle = F.isnull("pushed_at") | (
        F.col("pushed_at") < timestamp_ntz_literal(idle_before)
    )
    reason = first_label(
        {"missing": F.isnull("listed"), "archived": F.col("archived"), "idle": is_idle}
    )
    return (
        with_module_repo(count_users(module_users), names)
        .join(repo_metadata, "repo", "left")
        .join(open_bump_counts, "repo", "left")
        .select(
            "module",
            "user_count",
            reason.alias("reason"),
            F.zeroifnull("open_bumps").alias("open_bumps"),
        )
        .filter("reason IS NOT NULL")
    )
