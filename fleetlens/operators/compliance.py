"""End-to-end configuration sync: audit repository files, then derive actions and reports from the audit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.blobs import blob_sha, decode_base64_text, encoded
from fleetlens.functions.text import all_labels, first_label
from fleetlens.operators import repo_files
from fleetlens.operators.config_edits import with_patched_text
from fleetlens.operators.modules import count_users, with_module_repo
from fleetlens.operators.repo_files import Templates
from fleetlens.operators.rows import skew_join
from fleetlens.policy import CompliancePolicy, EcosystemNames
from fleetlens.sources.scratch import materialize

WORKFLOW_STEP = 1
TEMPLATE_STEP = 2
LOCKFILE_STEP = 3
TOOLING_STEP = 4
CREATION_STEPS = {"workflow": WORKFLOW_STEP, "issue": TEMPLATE_STEP}

# Commit message for each step.
COMMIT_MESSAGES = {
    WORKFLOW_STEP: "chore: add checks workflow",
    TEMPLATE_STEP: "chore: update issue templates",
    LOCKFILE_STEP: "chore: remove package-lock.json",
    TOOLING_STEP: "chore: update yarn config",
}


def audit_repos(
    repos: DataFrame, files: DataFrame, templates: Templates, policy: CompliancePolicy
) -> DataFrame:
    """Return one row per listed repository with its ``status``, first ``failure`` and ``action_count``.

    The count covers its ``edits`` plus the templates of its ``incomplete_kinds`` that are missing from its ``paths``.
    Only findings are shuffled, not file contents, and a repository has at most one per tracked path. A failure
    cancels the actions of its step and all later steps, since those may depend on it.
    """

    def has_path(path: str) -> Column:
        return F.array_contains("paths", path)

    def count_missing(kind: str) -> Column:
        return templates.counts[kind] - F.zeroifnull(f"{kind}_files")

    def should_run(step: Column) -> Column:
        opted_out = (step == TEMPLATE_STEP) & F.col("opted_out")
        return (
            F.isnull("skipped")
            & ~opted_out
            & (F.isnull("failure") | (step < F.col("failure.step")))
        )

    skip_reason = first_label(
        {
            "archived": F.col("archived"),
            "other_prefix": ~repo_files.has_managed_prefix(policy),
            "no_manifest": ~has_path(policy.manifest_path),
        }
    )
    failure = F.coalesce(
        F.when(~F.col("opted_out"), F.col("template_failure")),
        "package_failure",
        "config_failure",
    )
    create_counts = {
        kind: F.when(should_run(F.lit(step)), count_missing(kind)).otherwise(0)
        for kind, step in CREATION_STEPS.items()
    }
    status = first_label(
        {"failed": F.isnotnull("failure"), "drifted": F.col("action_count") > 0},
        "compliant",
    )
    return (
        repos.select("repo", "archived")
        .distinct()
        .join(_audit_files(files, templates, policy), "repo", "left")
        .withColumns({name: F.coalesce(name, F.array()) for name in ("paths", "edits")})
        .withColumns(
            {"skipped": skip_reason, "opted_out": has_path(policy.opt_out_path)}
        )
        .withColumn("failure", F.when(F.isnull("skipped"), failure))
        .withColumn("edits", F.filter("edits", lambda edit: should_run(edit["step"])))
        .withColumn(
            "action_count", sum(create_counts.values(), F.size("edits")).cast("long")
        )
        .select(
            "repo",
            F.coalesce("skipped", status).alias("status"),
            "failure",
            "action_count",
            "edits",
            all_labels(
                {kind: count > 0 for kind, count in create_counts.items()}
            ).alias("incomplete_kinds"),
            "paths",
            "opted_out",
            (count_missing("workflow") > 0).alias("lacks_workflow"),
            has_path(policy.lockfile_path).alias("has_lockfile"),
        )
    )


def plan_actions(audit: DataFrame, templates: Templates) -> DataFrame:
    """Expand a materialized audit into actions. Template bodies are joined last to avoid shuffling them per repo."""
    expected = templates.expected(
        audit.select("repo", F.explode("incomplete_kinds").alias("kind"))
    )
    existing = audit.filter("size(incomplete_kinds) > 0").select(
        "repo", F.explode("paths").alias("path")
    )
    step = F.coalesce(
        *(F.when(F.col("kind") == kind, step) for kind, step in CREATION_STEPS.items())
    )
    missing = expected.join(existing, ["repo", "path"], "left_anti")
    create_actions = missing.select(
        "repo", step.alias("step"), "path", F.lit("create").alias("action")
    )
    actions = audit.select("repo", F.inline("edits")).unionByName(
        create_actions, allowMissingColumns=True
    )
    payload = F.when(
        F.col("step").isin(WORKFLOW_STEP, TEMPLATE_STEP), F.col("body")
    ).otherwise(F.col("payload"))
    return (
        skew_join(actions, templates.table, ["path"], "left")
        .withColumn("payload", payload)
        .select(actions.columns)
    )


def get_audit_errors(audit: DataFrame) -> DataFrame:
    """Return the first failed ``step`` and its ``reason`` for each failing repository."""
    return audit.filter("failure IS NOT NULL").select("repo", "failure.*")


def build_scorecard(audit: DataFrame) -> DataFrame:
    """Return one status row per listed repository."""
    return audit.select(
        "repo", "status", "action_count", "opted_out", "lacks_workflow", "has_lockfile"
    )


def change_sets(actions: DataFrame, repos: DataFrame) -> DataFrame:
    """Group actions into one commit per repository and step, with its ``files`` sorted by path."""
    files = F.sort_array(
        F.collect_list(F.struct("path", "action", "payload", "base_sha"))
    ).alias("files")
    branches = repos.select("repo", "default_branch").dropDuplicates(["repo"])
    message = first_label(
        {text: F.col("step") == step for step, text in COMMIT_MESSAGES.items()}
    )
    commits = (
        actions.join(branches, "repo")
        .groupBy("repo", "step", "default_branch")
        .agg(files)
    )
    return commits.select(
        "repo", "step", "default_branch", message.alias("message"), "files"
    )


def compute_file_changes(
    files: DataFrame, actions: DataFrame, policy: CompliancePolicy
) -> DataFrame:
    """Return the new ``sha``, ``content`` and ``last_action`` of each file that the actions change or delete.

    A repository's step is skipped entirely if any of its files no longer matches the planned ``base_sha``. Only the
    policy's config file is ever patched, so all other content is excluded from the join.
    """
    is_patch = F.col("action") == "patch"
    is_applicable = F.expr(
        "sha <=> base_sha AND (action = 'delete' OR text IS NOT NULL)"
    )
    text = F.col("text")
    config_content = F.when(F.col("path") == policy.config_path, F.col("content"))
    return (
        actions.join(
            files.withColumn("content", config_content), ["repo", "path"], "left"
        )
        .withColumn("content", F.when(is_patch, F.col("content")))
        .dropDuplicates(["repo", "step", "path"])
        .transform(
            with_patched_text,
            decode_base64_text("content"),
            F.when(is_patch, F.col("payload")),
        )
        .withColumn(
            "text", F.when(is_patch, F.col("new_text")).otherwise(F.col("payload"))
        )
        .withColumn(
            "applies", F.every(is_applicable).over(Window.partitionBy("repo", "step"))
        )
        .filter("applies")
        .select("repo", "path", blob_sha(text), encoded(text), "action")
        .toDF("repo", "path", "sha", "content", "last_action")
    )


def drift_exposure(
    actions: DataFrame, module_users: DataFrame, names: EcosystemNames
) -> DataFrame:
    """Count the affected repositories, those in use and their distinct users for each kind of pending change."""
    change_keys = ["step", "path", "action"]
    pending = materialize(actions.select("repo", *change_keys))
    users = with_module_repo(module_users, names)
    repo_counts = (
        pending.join(with_module_repo(count_users(module_users), names), "repo", "left")
        .groupBy(change_keys)
        .agg(
            F.count("*").alias("repo_count"),
            F.count("user_count").alias("repos_in_use"),
        )
    )
    user_counts = (
        skew_join(users, pending, ["repo"])
        .groupBy(change_keys)
        .agg(F.count_distinct("user_id").alias("user_count"))
    )
    return repo_counts.join(user_counts, change_keys, "left").fillna(0, ["user_count"])


def _audit_files(
    files: DataFrame, templates: Templates, policy: CompliancePolicy
) -> DataFrame:
    """Aggregate each repository's tracked ``paths``, required ``edits`` and failures by file kind.

    Contents are read only in repositories with a managed prefix, and only config files are passed to Python workers.
    """
    managed_files = files.filter(repo_files.has_managed_prefix(policy))
    findings = (
        _audit_file_presence(files, templates, policy)
        .unionByName(
            _audit_text_files(managed_files, templates, policy),
            allowMissingColumns=True,
        )
        .unionByName(
            _audit_config_files(managed_files, policy), allowMissingColumns=True
        )
    )
    paths_by_kind = {
        kind: F.collect_set(F.when(F.col("kind") == kind, F.col("path")))
        for kind in CREATION_STEPS
    }
    return findings.groupBy("repo").agg(
        F.collect_set("path").alias("paths"),
        *(
            F.size(paths).alias(f"{kind}_files")
            for kind, paths in paths_by_kind.items()
        ),
        F.flatten(F.collect_set(F.array_compact("edits"))).alias("edits"),
        _build_failure(TEMPLATE_STEP, "template_fault").alias("template_failure"),
        _build_failure(TOOLING_STEP, "package_fault").alias("package_failure"),
        _build_failure(TOOLING_STEP, "config_fault").alias("config_failure"),
    )


def _audit_file_presence(
    files: DataFrame, templates: Templates, policy: CompliancePolicy
) -> DataFrame:
    is_marker = F.col("path").isin(
        policy.manifest_path, policy.opt_out_path, policy.lockfile_path
    )
    candidates = files.filter(is_marker | templates.may_have_path())
    tracked = skew_join(candidates, templates.table, ["path"], "left").filter(
        is_marker | F.isnotnull("kind")
    )
    deletion = F.when(
        F.col("path") == policy.lockfile_path, _build_edit(LOCKFILE_STEP, "delete")
    )
    return tracked.select("repo", "path", "kind", F.array(deletion).alias("edits"))


def _audit_text_files(
    files: DataFrame, templates: Templates, policy: CompliancePolicy
) -> DataFrame:
    is_package = F.col("path") == policy.package_path
    is_issue_template = F.col("kind") == "issue"
    checked = (
        files.filter(is_package | templates.may_have_path())
        .transform(repo_files.with_template_check, templates)
        .filter(is_package | is_issue_template)
        .transform(repo_files.with_pin_check, policy)
    )
    edits = F.array(
        F.when(
            is_issue_template & ~F.col("is_accepted"),
            _build_edit(TEMPLATE_STEP, "update"),
        ),
        F.when(
            F.isnotnull("raised_text"),
            _build_edit(TOOLING_STEP, "update", payload=F.col("raised_text")),
        ),
    )
    package_errors = {
        "undecodable_package": F.isnull("package_text"),
        "invalid_pin": F.col("pin_is_invalid"),
    }
    return checked.select(
        "repo",
        edits.alias("edits"),
        F.when(is_issue_template & F.isnull("data"), "undecodable_template").alias(
            "template_fault"
        ),
        F.when(is_package, first_label(package_errors)).alias("package_fault"),
    )


def _audit_config_files(files: DataFrame, policy: CompliancePolicy) -> DataFrame:
    checked = repo_files.with_config_check(
        repo_files.filter_files_by_path(files, policy.config_path), policy
    )
    patch = F.when(
        F.isnotnull("patch"), _build_edit(TOOLING_STEP, "patch", payload=F.col("patch"))
    )
    errors = {
        "undecodable_config": F.isnull("config_text"),
        "unparsable_yaml": F.isnull("settings"),
    }
    return checked.select(
        "repo", F.array(patch).alias("edits"), first_label(errors).alias("config_fault")
    )


def _build_failure(step: int, error_column: str) -> Column:
    reason = F.max(error_column)
    return F.when(
        reason.isNotNull(), F.struct(F.lit(step).alias("step"), reason.alias("reason"))
    )


def _build_edit(step: int, action: str, payload: Column | None = None) -> Column:
    """Build an edit struct for the file in the current row."""
    fields = F.struct(F.lit(step), "path", F.lit(action), F.lit(payload), "sha")
    return fields.cast(
        "struct<step: int, path: string, action: string, payload: string, base_sha: string>"
    )
