"""Reports on install history derived from the check-in log. The last-seen tables do not retain this history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import first_label
from fleetlens.functions.times import epoch_seconds, week_start
from fleetlens.operators.periods import (
    rolling_counts,
    filter_rolling_window,
    count_observations,
)
from fleetlens.operators.rows import get_latest_rows, skew_join
from fleetlens.operators.sequences import runs
from fleetlens.operators.usage import normalize_build_version, filter_by_product
from fleetlens.policy import UsagePolicy
from fleetlens.sources.scratch import materialize

IS_VALID_CHECKIN = "user_id IS NOT NULL AND seen_at IS NOT NULL"
# Timestamps have one-second resolution, so checkin_id is the tiebreaker.
CHECKIN_ORDER = ["seen_at", "checkin_id"]


def filter_valid_checkins(checkins: DataFrame) -> DataFrame:
    """Return check-ins with a non-null ``user_id`` and ``seen_at``."""
    return checkins.filter(IS_VALID_CHECKIN)


def reported_modules(checkins: DataFrame, policy: UsagePolicy) -> DataFrame:
    """Return ``user_id, seen_at, module`` for each named module of the policy's type in a valid check-in."""
    # Zip only these two fields so that module versions are pruned from the scan.
    entries = F.inline(
        F.arrays_zip("modules.module_type", "modules.module_name")
    ).alias("module_type", "module")
    exploded = filter_valid_checkins(checkins).select("user_id", "seen_at", entries)
    return (
        exploded.filter(F.col("module_type") == policy.module_type)
        .filter("module != ''")
        .drop("module_type")
    )


def users_backfill(
    checkins: DataFrame, aliases: DataFrame, policy: UsagePolicy, start: date, end: date
) -> DataFrame:
    """Backfill the release report as of the end of each day from ``start`` to ``end``."""
    in_window = filter_rolling_window(
        filter_valid_checkins(checkins), "seen_at", start, end
    )
    state_columns = ["app_name", "app_build"]
    daily = get_latest_rows(
        in_window.select("user_id", "day", *state_columns, *CHECKIN_ORDER),
        ["user_id", "day"],
        CHECKIN_ORDER,
    )
    counts = filter_by_product(
        count_observations(daily, ["user_id"], state_columns), policy
    )
    return rolling_counts(
        normalize_build_version(counts, aliases, policy), ["version"], start, end
    )


def modules_backfill(
    checkins: DataFrame, policy: UsagePolicy, start: date, end: date
) -> DataFrame:
    """Backfill exact user counts per module and period for each day from ``start`` to ``end``."""
    in_window = filter_rolling_window(
        reported_modules(checkins, policy), "seen_at", start, end
    )
    daily = in_window.select("module", "user_id", "day").distinct()
    return rolling_counts(
        count_observations(daily, ["module", "user_id"], ["module"]),
        ["module"],
        start,
        end,
    )


def release_adoption(
    checkins: DataFrame, aliases: DataFrame, policy: UsagePolicy
) -> DataFrame:
    """Count first-time users per release and day, with the running total and its share of the final total."""
    builds = (
        filter_by_product(filter_valid_checkins(checkins), policy)
        .groupBy("user_id", "app_build")
        .agg(F.min("seen_at").alias("at"))
    )
    normalized = normalize_build_version(builds, aliases, policy)
    adoptions = normalized.groupBy("user_id", "version").agg(
        F.to_date(F.min("at")).alias("day")
    )
    daily = adoptions.groupBy("version", "day").agg(F.count("*").alias("new_users"))
    # Window partitions stay small because each release has only one row per day.
    version_window = Window.partitionBy("version")
    running_total = F.sum("new_users").over(version_window.orderBy("day"))
    return daily.withColumns(
        {
            "total_users": running_total,
            "reached": running_total / F.sum("new_users").over(version_window),
        }
    )


def upgrade_paths(
    checkins: DataFrame, aliases: DataFrame, policy: UsagePolicy
) -> DataFrame:
    """Count transitions between releases, their distinct users, and how many the next transition reverted."""
    builds = materialize(
        filter_by_product(filter_valid_checkins(checkins), policy).select(
            "user_id", *CHECKIN_ORDER, "app_build"
        )
    )
    version_lookup = materialize(
        normalize_build_version(builds.select("app_build").distinct(), aliases, policy)
    )
    version_runs = runs(
        skew_join(builds, version_lookup, ["app_build"]),
        "user_id",
        CHECKIN_ORDER,
        ["version"],
    )
    transitions = version_runs.filter("seq > 1").selectExpr(
        "user_id",
        "before.version AS from_version",
        "version AS to_version",
        "after.version = before.version AS undone",
    )
    return transitions.groupBy("from_version", "to_version").agg(
        F.count("*").alias("moves"),
        F.count_distinct("user_id").alias("users"),
        F.count_if("undone").alias("reverted"),
    )


def build_intervals(checkins: DataFrame) -> DataFrame:
    """Return each install's build and OS release history as validity intervals (SCD Type 2)."""
    state_columns = ["app_build", "os_release"]
    return runs(
        filter_valid_checkins(checkins), "user_id", CHECKIN_ORDER, state_columns
    ).selectExpr(
        "user_id",
        "seq",
        *state_columns,
        "seen_at AS valid_from",
        "after.seen_at AS valid_to",
        "length AS checkins"
    )


def module_changes(checkins: DataFrame, policy: UsagePolicy) -> DataFrame:
    """Return module additions, removals and version changes between each user's consecutive check-ins.

    Check-ins with a null module list are skipped. Most repeat the previous list, so only changed lists are exploded.
    """

    def is_tracked_module(entry: Column) -> Column:
        return (entry["module_type"] == policy.module_type) & (
            entry["module_name"] != ""
        )

    def collect_versions(side: str) -> Column:
        on_side = F.col("side") == side
        return F.when(
            F.bool_or(on_side),
            F.sort_array(F.collect_set(F.when(on_side, F.col("module_version")))),
        )

    entries = F.transform(
        F.filter("modules", is_tracked_module),
        lambda entry: entry.dropFields("module_type"),
    )
    snapshots = (
        filter_valid_checkins(checkins)
        .filter("modules IS NOT NULL")
        .withColumn("entries", F.sort_array(entries))
    )
    transitions = runs(snapshots, "user_id", CHECKIN_ORDER, ["entries"]).filter(
        "before IS NOT NULL"
    )
    checkin_keys = ["checkin_id", "user_id", "seen_at"]
    stacked = transitions.selectExpr(
        *checkin_keys,
        "stack(2, 'old', before.entries, 'new', entries) AS (side, entries)"
    )
    exploded = stacked.select(
        *checkin_keys, "side", F.inline("entries")
    ).withColumnRenamed("module_name", "module")
    compared = exploded.groupBy(*checkin_keys, "module").agg(
        collect_versions("old").alias("old"), collect_versions("new").alias("new")
    )
    change_type = first_label(
        {"added": F.isnull("old"), "removed": F.isnull("new")}, otherwise="version"
    )
    changed = compared.filter("NOT old <=> new").withColumn("change", change_type)
    return changed.selectExpr(
        "checkin_id",
        "module",
        *checkin_keys[1:],
        "change",
        "old old_versions",
        "new new_versions"
    )


def retention_cohorts(
    installs: DataFrame, checkins: DataFrame, policy: UsagePolicy
) -> DataFrame:
    """Compute retention for each weekly install cohort, in its install week and each later week."""
    valid_installs = filter_by_product(installs, policy).filter(
        "created_at IS NOT NULL"
    )
    user_cohorts = valid_installs.select(
        F.col("id").alias("user_id"), week_start("created_at").alias("cohort_week")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    active_weeks = (
        filter_valid_checkins(checkins)
        .select("user_id", week_start("seen_at").alias("week"))
        .distinct()
    )
    active_counts = (
        active_weeks.join(user_cohorts, "user_id")
        .filter("week >= cohort_week")
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) DIV 7) AS week_offset"),
        )
        .agg(F.count("*").alias("active"))
    )
    return active_counts.join(cohort_sizes, "cohort_week").selectExpr(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active",
        "active / cohort_size AS retention",
    )


def merge_sessions(intervals: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge each user's intervals (``session_start, session_end, checkins``) at most ``max_gap_seconds`` apart.

    Intervals that start in the same time bucket of ``max_gap_seconds`` always share a session, so they are
    pre-aggregated. The window then processes at most one row per user and bucket, however often the user checks in.
    """
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("checkins").alias("checkins"),
    ]
    time_bucket = F.floor(epoch_seconds("session_start") / max_gap_seconds).alias(
        "slot"
    )
    bucketed = intervals.groupBy("user_id", time_bucket).agg(*aggregations)
    user_window = Window.partitionBy("user_id").orderBy("slot")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > max_previous_end + F.make_dt_interval(
        secs=F.lit(max_gap_seconds)
    )
    sessions = bucketed.withColumn("opens", is_new_session).withColumn(
        "session", F.count_if("opens").over(user_window)
    )
    return sessions.groupBy("user_id", "session").agg(*aggregations).drop("session")
