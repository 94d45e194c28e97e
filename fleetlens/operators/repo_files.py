"""Managed repository selection and per-file compliance checks.

The ``with_*`` transforms add columns without a shuffle, so file content is checked in the task that reads it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.blobs import (
    as_text,
    blob_sha,
    decoded_bytes,
    decode_base64_text,
)
from fleetlens.functions.text import first_label, starts_with_any
from fleetlens.functions.versions import (
    pin_is_outdated,
    extract_pinned_version,
    semver_numbers,
    replace_pinned_version,
)
from fleetlens.functions.yaml_keys import top_level_keys
from fleetlens.operators.rows import skew_join, with_expensive_columns
from fleetlens.policy import CompliancePolicy

MAX_BROADCAST_BYTES = 10 * 2**20

# Enforced package manager settings: no install scripts, a minimum age for new dependency
# releases, and an allow-list of packages exempt from that minimum age.
SCRIPTS_KEY = "enableScripts"
AGE_GATE_KEY = "npmMinimalAgeGate"
ALLOW_LIST_KEY = "npmPreapprovedPackages"


@dataclass(frozen=True)
class Templates:
    """File templates shared by repositories: ``workflow`` files are create-only, ``issue`` files are kept in sync.

    Templates stay in ``table`` and are never collected. Query plans use only per-kind ``counts`` and ``path_range``.
    """

    table: DataFrame
    counts: dict[str, int]
    path_range: tuple[str | None, str | None]

    @classmethod
    def of(cls, file_templates: DataFrame) -> "Templates":
        """Compute table statistics. A small table is broadcast, since all repositories join it on the same paths."""
        workflow_count, issue_count, size_bytes, *path_range = (
            file_templates.selectExpr(
                "count_if(kind = 'workflow')",
                "count_if(kind = 'issue')",
                "zeroifnull(sum(octet_length(concat_ws('', path, body, also_accepted))))",
                "min(path)",
                "max(path)",
            ).first()
        )
        table = (
            F.broadcast(file_templates)
            if size_bytes <= MAX_BROADCAST_BYTES
            else file_templates
        )
        return cls(
            table, {"workflow": workflow_count, "issue": issue_count}, tuple(path_range)
        )

    def may_have_path(self) -> Column:
        """Return a ``path`` predicate matching all templates, which can be pushed down to skip files before joins."""
        return F.col("path").between(*self.path_range)

    def expected(self, wanted: DataFrame) -> DataFrame:
        """Return ``repo``, ``kind`` and ``path`` for every template of each ``kind`` a repo requests in ``wanted``.

        The join key is salted, with as many buckets as the kind has templates, so neither kind becomes a hot key.
        """
        num_buckets = F.when(
            F.col("kind") == "workflow", self.counts["workflow"] or 1
        ).otherwise(self.counts["issue"] or 1)
        salted_repos = wanted.select(
            "repo",
            "kind",
            F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("slot"),
        )
        salted_templates = self.table.select(
            "kind", "path", F.pmod(F.hash("path"), num_buckets).alias("slot")
        )
        return skew_join(salted_repos, salted_templates, ["kind", "slot"]).drop("slot")

    def variants(self) -> DataFrame:
        """Return ``path``, ``kind``, ``body`` and an array of all ``accepted`` texts, starting with the body."""
        accepted = F.array_compact(
            F.concat(F.array("body"), F.coalesce("also_accepted", F.array()))
        )
        return self.table.select("path", "kind", "body", accepted.alias("accepted"))


def has_managed_prefix(policy: CompliancePolicy) -> Column:
    """Return whether ``repo`` starts with a plug-in repository prefix."""
    return starts_with_any(F.col("repo"), policy.repo_prefixes)


def is_in_scope(policy: CompliancePolicy) -> Column:
    """Return whether a listed repository has a managed prefix and is not known to be archived."""
    return has_managed_prefix(policy) & ~F.col("archived").eqNullSafe(True)


def filter_repos_in_scope(repos: DataFrame, policy: CompliancePolicy) -> DataFrame:
    """Return the distinct ``repo`` and ``default_branch`` pairs of in-scope repositories."""
    return repos.filter(is_in_scope(policy)).select("repo", "default_branch").distinct()


def filter_files_by_path(files: DataFrame, *paths: str) -> DataFrame:
    """Keep files whose path exactly matches one of ``paths``."""
    return files.filter(F.col("path").isin(list(paths)))


def holders(files: DataFrame, *paths: str) -> DataFrame:
    """Return ``repo`` and ``path`` of the files at ``paths``, deduplicated to avoid join key skew."""
    return filter_files_by_path(files, *paths).select("repo", "path").distinct()


def repos_with_manifest(
    repos: DataFrame, files: DataFrame, policy: CompliancePolicy
) -> DataFrame:
    """Return the managed repositories: those in scope that contain a plug-in manifest."""
    return filter_repos_in_scope(repos, policy).join(
        holders(files, policy.manifest_path), "repo", "left_semi"
    )


def exclude_template_opt_outs(
    managed_repos: DataFrame, files: DataFrame, policy: CompliancePolicy
) -> DataFrame:
    """Exclude repositories that have opted to maintain their issue templates manually."""
    return managed_repos.join(holders(files, policy.opt_out_path), "repo", "left_anti")


def decode_files(files: DataFrame) -> DataFrame:
    """Deduplicate and decode files, returning status (text, binary or undecodable), size, text and a SHA match flag."""
    data = F.col("data")
    status = first_label(
        {"undecodable": data.isNull(), "text": F.is_valid_utf8(data.cast("string"))},
        "binary",
    )
    decoded = files.dropDuplicates(["repo", "path"]).withColumn(
        "data", decoded_bytes("content")
    )
    return decoded.select(
        "repo",
        "path",
        status.alias("status"),
        F.octet_length(data).cast("long").alias("byte_count"),
        as_text(data).alias("text"),
        (F.col("sha") == blob_sha(data)).alias("sha_matches"),
    )


def with_template_check(files: DataFrame, templates: Templates) -> DataFrame:
    """Add the template's ``kind`` and ``body``, the file's bytes as ``data``, and an ``is_accepted`` match flag."""
    data = decoded_bytes(F.when(F.isnotnull("kind"), F.col("content")))
    joined = with_expensive_columns(
        skew_join(files, templates.variants(), ["path"], "left"), {"data": data}
    )
    is_accepted = F.array_contains(
        F.col("accepted").cast("array<binary>"), F.col("data")
    )
    return joined.withColumn("is_accepted", is_accepted).drop("accepted")


def with_pin_check(files: DataFrame, policy: CompliancePolicy) -> DataFrame:
    """For package files, add ``package_text``, ``pin``, ``pin_is_invalid`` and, for outdated pins, ``raised_text``."""
    text = F.col("package_text")
    pin = F.col("pin")
    parsed_pin = F.col("pin_numbers")
    decoded = files.withColumn("package_text", _text_at(policy.package_path))
    parsed = with_expensive_columns(
        decoded.withColumn("pin", extract_pinned_version(text)),
        {"pin_numbers": semver_numbers(pin)},
    )
    updated_text = F.when(
        pin_is_outdated(parsed_pin, policy.minimum_pin),
        replace_pinned_version(text, policy.target_pin),
    )
    return parsed.withColumns(
        {
            "pin_is_invalid": pin.isNotNull() & parsed_pin.isNull(),
            "raised_text": updated_text,
        }
    )


def with_config_check(files: DataFrame, policy: CompliancePolicy) -> DataFrame:
    """For package manager config files, add ``config_text``, the parsed ``settings`` and any missing defaults.

    ``set_scripts``, ``set_gate`` and ``packages`` describe the changes. ``patch`` holds them as JSON, or null if there
    are none. Explicitly set values are never overridden, even if they contradict the default.
    """
    settings = F.col("settings")
    set_scripts = F.col("set_scripts")
    set_gate = F.col("set_gate")

    def is_unset(key: str) -> Column:
        return settings.isNotNull() & ~settings[key]["is_set"].eqNullSafe(True)

    allow_list = append_to_allowlist(
        settings[ALLOW_LIST_KEY], policy.preapproved_package
    )
    changes = F.struct(
        F.when(set_scripts, False).alias(SCRIPTS_KEY),
        F.when(set_gate, policy.age_gate).alias(AGE_GATE_KEY),
        F.col("packages").alias(ALLOW_LIST_KEY),
    )
    return (
        files.withColumn("config_text", _text_at(policy.config_path))
        .withColumn("settings", top_level_keys(F.col("config_text")))
        .withColumns(
            {"set_scripts": is_unset(SCRIPTS_KEY), "set_gate": is_unset(AGE_GATE_KEY)}
        )
        .withColumn("packages", F.when(set_gate, allow_list))
        .withColumn(
            "patch",
            F.when(
                set_scripts | set_gate, F.to_json(changes, {"ignoreNullFields": "true"})
            ),
        )
    )


def append_to_allowlist(setting: Column, item: str) -> Column:
    """Append ``item`` to the allow-list, creating it if missing; return null if already listed or not a list."""
    items = F.when(setting.isNull(), F.array().cast("array<string>")).otherwise(
        setting["items"]
    )
    return F.when(~F.array_contains(items, item), F.array_append(items, item))


def _text_at(path: str) -> Column:
    return decode_base64_text(F.when(F.col("path") == path, F.col("content")))
