"""Incrementally maintained merge queue and repository drift status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.blobs import encoded, strip_line_wrapping
from fleetlens.operators import triage
from fleetlens.operators.repo_files import (
    Templates,
    has_managed_prefix,
    filter_repos_in_scope,
)
from fleetlens.policy import COMPLIANCE, TRIAGE, CompliancePolicy, TriagePolicy
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.scratch import new_scratch_path
from fleetlens.sources.tables import KeyedTable
from fleetlens.streaming.live import BATCH_MARKER, LiveTable, is_new_batch

QUEUE_COLUMNS = ["repo", "number", "from_version", "to_version", "updated_at"]


def live_merge_queue(
    pull_requests: DataFrame, folder: str, policy: TriagePolicy
) -> LiveTable:
    """Maintain the queue of pull requests whose latest state is safe to merge.

    Streaming state tracks each pull request's latest update time, so a stale, late-arriving record cannot requeue it.
    """
    queue = KeyedTable(pull_requests.sparkSession, f"{folder}/queue", ["id"])
    triaged = triage.with_repo(triage.with_outcome(pull_requests, policy))
    entry = F.when(F.col("outcome") == "merge", F.struct(*QUEUE_COLUMNS))
    latest = (
        triaged.groupBy("id")
        .agg(F.max_by(entry, "updated_at").alias("entry"))
        .select("id", "entry.*")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(queue, batch_id):
            queue.merge(
                batch,
                delete_when=F.isnull("updated_at"),
                marks={BATCH_MARKER: batch_id},
            )

    return LiveTable(latest, folder, process_batch, queue.read, stateful=True)


def live_compliance_status(
    files: DataFrame,
    repos: DataFrame,
    templates: Templates,
    folder: str,
    policy: CompliancePolicy,
) -> LiveTable:
    """Count missing and drifted templates for each managed repository whose manifest has arrived.

    The state per repository is a few sets of paths, bounded by the number of templates.
    """
    status = KeyedTable(files.sparkSession, f"{folder}/status", ["repo"])
    variants = templates.variants().select(
        "path", "kind", F.transform("accepted", encoded).alias("texts")
    )
    is_marker = F.col("path").isin(
        policy.manifest_path, policy.opt_out_path, policy.lockfile_path
    )
    tracked_files = files.filter(
        has_managed_prefix(policy) & (is_marker | templates.may_have_path())
    )
    conditions = {
        "paths": is_marker,
        **{kind: F.col("kind") == kind for kind in templates.counts},
        "drifted": (F.col("kind") == "issue")
        & ~F.array_contains("texts", strip_line_wrapping("content")).eqNullSafe(True),
    }
    path_aggs = [
        F.collect_set(F.when(condition, F.col("path"))).alias(name)
        for name, condition in conditions.items()
    ]
    paths_by_repo = (
        tracked_files.join(variants, "path", "left").groupBy("repo").agg(*path_aggs)
    )

    def count_missing(kind: str) -> Column:
        return templates.counts[kind] - F.size(kind)

    opted_out = F.array_contains("paths", policy.opt_out_path)
    status_columns = [
        (
            count_missing("workflow")
            + F.when(opted_out, 0).otherwise(count_missing("issue"))
        )
        .cast("long")
        .alias("missing"),
        F.when(opted_out, 0).otherwise(F.size("drifted")).cast("long").alias("drifted"),
        opted_out.alias("opted_out"),
        F.array_contains("paths", policy.lockfile_path).alias("has_lockfile"),
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(status, batch_id):
            with_manifest = batch.filter(
                F.array_contains("paths", policy.manifest_path)
            )
            managed = filter_repos_in_scope(repos, policy).join(with_manifest, "repo")
            status.merge(
                managed.select("repo", *status_columns), marks={BATCH_MARKER: batch_id}
            )

    return LiveTable(paths_by_repo, folder, process_batch, status.read, stateful=True)


def stream_merge_queue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: TriagePolicy = TRIAGE,
) -> DataFrame:
    """Incrementally update the queue of safe dependency bumps as pull requests are opened, retitled and closed."""
    pull_requests = ParquetSource(spark, data_dir).stream("pull_requests")
    return live_merge_queue(
        pull_requests, output or new_scratch_path(spark, "live-queue"), policy
    ).catch_up()


def stream_compliance_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: CompliancePolicy = COMPLIANCE,
) -> DataFrame:
    """Incrementally update each managed repository's drift status as its files arrive."""
    tables = ParquetSource(spark, data_dir)
    folder = output or new_scratch_path(spark, "live-status")
    templates = Templates.of(tables["file_templates"])
    return live_compliance_status(
        tables.stream("repo_files"), tables["repos"], templates, folder, policy
    ).catch_up()
