"""Configuration sync jobs: load the exports, plan the changes and apply them to the stored files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import compliance
from fleetlens.operators.repo_files import Templates, filter_files_by_path, is_in_scope
from fleetlens.plans.insights.modules import module_users
from fleetlens.policy import (
    COMPLIANCE,
    NAMES,
    USAGE,
    CompliancePolicy,
    EcosystemNames,
    UsagePolicy,
)
from fleetlens.sources.exports import read_repo_listing, repo_file_scan
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.scratch import materialize, new_scratch_path
from fleetlens.sources.tables import KeyedTable, Table, store

log = logging.getLogger(__name__)


def load_repo_listing(
    spark: SparkSession, export: str, policy: CompliancePolicy = COMPLIANCE
) -> DataFrame:
    """Load all pages of an exported repository listing and add an ``in_scope`` flag."""
    return read_repo_listing(spark, export).withColumn("in_scope", is_in_scope(policy))


def load_repo_file_export(
    spark: SparkSession, export: str, output: str | None = None
) -> DataFrame:
    """Decode, deduplicate and store a JSON export of repository files, quarantining corrupt records."""
    output = output or new_scratch_path(spark, "repo-files")
    files, corrupt_records = repo_file_scan(spark, export)
    Table(spark, f"{output}/damaged_lines").append_new(corrupt_records)
    return store(files.drop("content").distinct(), f"{output}/files")


def compliance_plan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: CompliancePolicy = COMPLIANCE,
    templates_dir: str | None = None,
) -> DataFrame:
    """Write the planned file actions and audit errors for each managed repository, and return the actions.

    ``templates_dir`` overrides the directory that ``file_templates`` is read from, to test templates before rollout.
    """
    output = output or new_scratch_path(spark, "compliance")
    audit, templates = _run_audit(spark, data_dir, policy, templates_dir)
    audit = materialize(audit)
    store(compliance.get_audit_errors(audit), f"{output}/errors")
    return store(compliance.plan_actions(audit, templates), f"{output}/actions")


def compliance_errors(
    spark: SparkSession, data_dir: str, policy: CompliancePolicy = COMPLIANCE
) -> DataFrame:
    """Return the failed sync step and the reason for each failing repository."""
    audit, _ = _run_audit(spark, data_dir, policy)
    return compliance.get_audit_errors(audit)


def compliance_scorecard(
    spark: SparkSession, data_dir: str, policy: CompliancePolicy = COMPLIANCE
) -> DataFrame:
    """Return one row per listed repository with its skip reason or its drift from the shared configuration."""
    audit, _ = _run_audit(spark, data_dir, policy)
    return compliance.build_scorecard(audit)


def compliance_change_sets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: CompliancePolicy = COMPLIANCE,
) -> DataFrame:
    """Write the plan as one commit per repository and step, including payloads, and return a summary of each."""
    commits = compliance.change_sets(
        _build_actions(spark, data_dir, policy), ParquetSource(spark, data_dir)["repos"]
    )
    files = F.col("files")
    summary = {
        "file_count": F.size(files).cast("long"),
        "paths": files["path"],
        "actions": files["action"],
    }
    return (
        store(commits, output or new_scratch_path(spark, "change-sets"))
        .withColumns(summary)
        .drop("files")
    )


def drift_exposure(
    spark: SparkSession,
    data_dir: str,
    policy: CompliancePolicy = COMPLIANCE,
    usage_policy: UsagePolicy = USAGE,
    names: EcosystemNames = NAMES,
) -> DataFrame:
    """Count the repositories and distinct active users affected by each type of pending change."""
    users = module_users(spark, data_dir, usage_policy)
    return compliance.drift_exposure(
        _build_actions(spark, data_dir, policy), users, names
    )


def apply_actions(
    files: KeyedTable, actions: DataFrame, policy: CompliancePolicy = COMPLIANCE
) -> None:
    """Merge planned actions into the stored files in one commit, skipping steps whose files changed after planning."""
    changes = compliance.compute_file_changes(files.read(), actions, policy)
    files.merge(changes, delete_when=F.col("last_action") == "delete")


def bring_into_compliance(
    files: KeyedTable, repos: DataFrame, templates: Templates, policy: CompliancePolicy
) -> None:
    """Build a plan from the stored files, apply it, and re-audit to verify that no actions remain.

    The plan is always derived from stored state, so restarting an interrupted run never loses or repeats a change.
    """
    conflict = filter_files_by_path(
        templates.table, policy.lockfile_path, policy.package_path, policy.config_path
    ).first()
    if conflict:
        raise ValueError(
            f"both a template and another rule would write {conflict.path}"
        )

    audit = materialize(compliance.audit_repos(repos, files.read(), templates, policy))
    planned_count = _count_actions(audit)
    log.info("applying %d actions to %s", planned_count, files.path)
    if planned_count or not files.exists():
        apply_actions(files, compliance.plan_actions(audit, templates), policy)
        if remaining_count := _count_actions(
            compliance.audit_repos(repos, files.read(), templates, policy)
        ):
            raise RuntimeError(
                f"{remaining_count} actions are left after applying {planned_count}"
            )


def compliance_apply(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: CompliancePolicy = COMPLIANCE,
) -> DataFrame:
    """Apply the plan to the stored files and return the resulting file listing.

    ``sha`` is null for patched files because a patch specifies keys rather than exact bytes.
    """
    tables = ParquetSource(spark, data_dir)
    exported = tables["repo_files"].withColumn(
        "last_action", F.lit(None).cast("string")
    )
    files = KeyedTable(
        spark,
        output or new_scratch_path(spark, "repo-files"),
        ["repo", "path"],
        initial=exported,
    )
    bring_into_compliance(
        files, tables["repos"], Templates.of(tables["file_templates"]), policy
    )
    return files.read().selectExpr(
        "repo", "path", "IF(last_action = 'patch', NULL, sha) AS sha", "last_action"
    )


def _run_audit(
    spark: SparkSession,
    data_dir: str,
    policy: CompliancePolicy,
    templates_dir: str | None = None,
) -> tuple[DataFrame, Templates]:
    tables = ParquetSource(spark, data_dir)
    templates = Templates.of(
        ParquetSource(spark, templates_dir or data_dir)["file_templates"]
    )
    return (
        compliance.audit_repos(
            tables["repos"], tables["repo_files"], templates, policy
        ),
        templates,
    )


def _build_actions(
    spark: SparkSession, data_dir: str, policy: CompliancePolicy
) -> DataFrame:
    audit, templates = _run_audit(spark, data_dir, policy)
    return compliance.plan_actions(materialize(audit), templates)


def _count_actions(audit: DataFrame) -> int:
    return audit.agg(F.sum("action_count")).first()[0] or 0
