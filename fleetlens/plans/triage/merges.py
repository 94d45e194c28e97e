"""Jobs that load search items, plan merges and record them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import triage
from fleetlens.policy import EXPORT_TIME, TRIAGE, TriagePolicy
from fleetlens.sources.exports import pull_request_scan
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.scratch import materialize, new_scratch_path
from fleetlens.sources.tables import KeyedTable, Table, store

CANDIDATES_PER_RUN = 100


def load_pull_request_export(
    spark: SparkSession, export: str, output: str | None = None
) -> DataFrame:
    """Flatten and store the latest state of each search item in a JSON export, quarantining corrupt records."""
    output = output or new_scratch_path(spark, "pull-requests")
    states, corrupt_records = pull_request_scan(spark, export)
    Table(spark, f"{output}/damaged_lines").append_new(corrupt_records)
    author_columns = {
        "user_login": F.col("author.login"),
        "author_app": F.col("author.app"),
    }
    flattened = (
        triage.with_repo(triage.get_latest_items(states))
        .withColumns(author_columns)
        .drop("author")
    )
    return store(flattened, f"{output}/items")


def merge_plan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: TriagePolicy = TRIAGE,
    newest: int | None = CANDIDATES_PER_RUN,
) -> DataFrame:
    """Write the merge decision or skip reason for the bot's most recently updated pull requests."""
    plan = triage.merge_plan(
        ParquetSource(spark, data_dir)["pull_requests"], policy, newest
    )
    return store(plan, output or new_scratch_path(spark, "merge-plan"))


def merge_plan_all(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: TriagePolicy = TRIAGE,
) -> DataFrame:
    """Write the merge decision or skip reason for the bot's entire backlog."""
    return merge_plan(spark, data_dir, output, policy, newest=None)


def record_merges(
    items: KeyedTable, merge_log: Table, policy: TriagePolicy, run_time: datetime
) -> None:
    """Mark every safe bump in the stored items as closed and merged, and log each merge exactly once.

    The log is written first. If the job stops before updating the items, the next run finds the same bumps, reuses
    their logged timestamps and appends only the missing entries.
    """
    merged = materialize(triage.merged_states(items.read(), policy, run_time))
    entries = triage.with_repo(merged).select(
        "id", "repo", "number", "title", "html_url", "merged_at"
    )
    merge_log.append(
        entries.join(merge_log.read(), "id", "left_anti")
        if merge_log.exists()
        else entries
    )
    logged = merged.join(
        merge_log.read().selectExpr("id", "merged_at AS logged_at"), "id"
    )
    timestamp_columns = dict.fromkeys(
        ["updated_at", "closed_at", "merged_at"], F.col("logged_at")
    )
    items.merge(
        logged.withColumns({**timestamp_columns, "merged_now": F.lit(True)}).select(
            merged.columns
        )
    )


def merge_apply(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: TriagePolicy = TRIAGE,
    run_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Record the safe bumps as merged in the stored pull requests, and return every item's state."""
    output = output or new_scratch_path(spark, "merges")
    current = triage.get_latest_items(ParquetSource(spark, data_dir)["pull_requests"])
    items = KeyedTable(
        spark,
        f"{output}/pull_requests",
        ["id"],
        initial=current.withColumn("merged_now", F.lit(False)),
    )
    record_merges(items, Table(spark, f"{output}/merge_log"), policy, run_time)
    return items.read().select(
        "id", "state", "updated_at", "closed_at", "merged_at", "merged_now"
    )
