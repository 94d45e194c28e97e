"""Upserts of check-ins into the usage reports' source tables, and data quality checks on those tables.

Check-ins are aggregated to one row per key before being merged with a stored table, so a cloned install costs only one
row per task.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import timestamp_ntz_literal
from fleetlens.operators.checkins import CHECKIN_ORDER, filter_valid_checkins
from fleetlens.operators.rows import with_global_row_number, skew_join
from fleetlens.policy import UsagePolicy
from fleetlens.sources.parquet import Source

INSTALL_STATE = ["app_name", "app_build", "os_platform", "os_release", "os_arch"]
MODULE_KEY = ["module_type", "module_name", "module_version"]
USAGE_KEY = ["user_id", "module_id"]
SURFACE_KEY = ["user_id", "surface_serial", "surface_description"]


def get_latest_install_states(checkins: DataFrame) -> DataFrame:
    """Return the latest check-in state (``new``) and the ``first_seen`` timestamp for each install ``id``."""
    latest_state = F.max_by(
        F.struct(*INSTALL_STATE, F.col("seen_at").alias("updated_at")),
        F.struct(*CHECKIN_ORDER),
    )
    by_install = filter_valid_checkins(checkins).groupBy(F.col("user_id").alias("id"))
    return by_install.agg(
        latest_state.alias("new"), F.min("seen_at").alias("first_seen")
    )


def merge_installs(installs: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert ``reports`` from ``get_latest_install_states``, keeping any stored state that is at least as recent."""
    stored_state = F.struct(*INSTALL_STATE, "updated_at").alias("old")
    merged = installs.select("id", "created_at", stored_state).join(
        reports, "id", "full"
    )
    is_newer = "new IS NOT NULL AND (old.updated_at IS NULL OR old.updated_at < new.updated_at)"
    upserted = merged.selectExpr(
        "id",
        f"IF({is_newer}, new, old) AS state",
        "IF(old IS NULL, first_seen, created_at) AS created_at",
    )
    return upserted.select("id", "created_at", "state.*").select(installs.columns)


def as_catalog_rows(entries: DataFrame) -> DataFrame:
    """Expand each module entry into an "any version" catalog row, plus a versioned row if it specifies a version."""
    versions = F.array_distinct(F.array_compact(F.array(F.lit(""), "module_version")))
    return entries.withColumn("module_version", F.explode(versions))


def missing_catalog_rows(known_modules: DataFrame, checkins: DataFrame) -> DataFrame:
    """Return the catalog rows that check-ins reference but that do not exist yet, with their ``first_received`` time."""
    first_received = F.min("first_received").alias("first_received")
    entries = checkins.selectExpr("received_at AS first_received", "inline(modules)")
    reported = (
        entries.filter("module_type IS NOT NULL AND module_name != ''")
        .groupBy(MODULE_KEY)
        .agg(first_received)
    )
    return find_uncatalogued_entries(
        as_catalog_rows(reported).groupBy(MODULE_KEY).agg(first_received), known_modules
    )


def find_uncatalogued_entries(
    entries: DataFrame, known_modules: DataFrame
) -> DataFrame:
    """Return the entries with no catalog match on type, name and version. A key containing a null never matches."""
    return skew_join(
        entries,
        known_modules.select(MODULE_KEY).dropna().distinct(),
        MODULE_KEY,
        "left_anti",
    )


def with_new_ids(df: DataFrame, key: list[str], last_id: int) -> DataFrame:
    """Assign sequential ids after ``last_id``, ordered by ``key`` so that a retry assigns the same ids."""
    return with_global_row_number(df.drop("id"), key, "id").withColumn(
        "id", F.col("id") + last_id
    )


def extract_module_observations(checkins: DataFrame) -> DataFrame:
    """Return ``last_seen`` per user and module entry, expanded to one row per catalog row that the entry references."""
    entries = filter_valid_checkins(checkins).select(
        "user_id", "seen_at", F.inline("modules")
    )
    return as_catalog_rows(
        entries.groupBy("user_id", *MODULE_KEY).agg(F.max("seen_at").alias("last_seen"))
    )


def merge_last_seen(
    stored: DataFrame, sightings: DataFrame, key: list[str], kept: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``sightings``, keeping the latest ``last_seen`` and each ``kept`` column's minimum stored value per key.

    Key comparison is null-safe. The ``kept`` columns are null for newly inserted keys.
    """
    combined = stored.unionByName(
        sightings.select(*key, "last_seen"), allowMissingColumns=True
    )
    merged = combined.groupBy(key).agg(
        F.max("last_seen").alias("last_seen"),
        *(F.min(name).alias(name) for name in kept),
    )
    return merged.select(stored.columns)


def extract_surface_observations(checkins: DataFrame) -> DataFrame:
    """Explode valid check-ins into one row per surface entry."""
    entries = filter_valid_checkins(checkins).selectExpr(
        "user_id", "explode(surfaces) AS surface", "seen_at AS last_seen"
    )
    return entries.filter("surface IS NOT NULL").select(
        "user_id", "surface.*", "last_seen"
    )


def audit_integrity(tables: Source, policy: UsagePolicy) -> DataFrame:
    """Count ``bad_rows`` and ``total_rows`` for each ``source`` table and applicable data quality check (``fault``)."""

    def build_timestamp_checks(column: str) -> dict[str, Column]:
        return {
            "null_time": F.isnull(column),
            "future_time": F.col(column)
            >= timestamp_ntz_literal(policy.as_of + timedelta(1)),
        }

    def count_violations_by_key(table: str, *key: str) -> DataFrame:
        """Return each key's row count (``rows``) and the number of rows that fail each check."""
        timestamp_counts = [
            F.count_if(condition).alias(check)
            for check, condition in build_timestamp_checks("last_seen").items()
        ]
        key_counts = (
            tables[table]
            .groupBy(*key)
            .agg(F.count("*").alias("rows"), *timestamp_counts)
        )
        users = tables["installs"].selectExpr("id AS user_id", "true AS has_install")
        return skew_join(key_counts, users, ["user_id"], "left").withColumns(
            {
                "repeat": F.expr("rows - 1"),
                "null_user": F.expr("IF(user_id IS NULL, rows, 0)"),
                "unknown_user": F.expr("IF(user_id IS NULL OR has_install, 0, rows)"),
            }
        )

    def summarize_violations(
        source: str, df: DataFrame, checks: list[str]
    ) -> DataFrame:
        totals = df.selectExpr(
            *(
                f"coalesce(sum(bigint({name})), 0) AS {name}"
                for name in ["rows", *checks]
            )
        )
        unpivoted = totals.unpivot("rows", checks, "fault", "bad_rows")
        return unpivoted.selectExpr(
            f"'{source}' AS source", "fault", "bad_rows", "rows AS total_rows"
        )

    install_checks = build_timestamp_checks("updated_at")
    usage_checks = [*install_checks, "null_user", "unknown_user", "repeat"]
    catalog = tables["known_modules"].selectExpr(
        "id AS module_id", "true AS has_module"
    )
    modules = skew_join(
        count_violations_by_key("module_usage", "user_id", "module_id"),
        catalog,
        ["module_id"],
        "left",
    )
    modules = modules.withColumn("unknown_module", F.expr("IF(has_module, 0, rows)"))
    audits = [
        summarize_violations(
            "installs",
            tables["installs"].withColumns({"rows": F.lit(1), **install_checks}),
            [*install_checks],
        ),
        summarize_violations(
            "module_usage", modules, [*usage_checks, "unknown_module"]
        ),
        # Surface rows with the same id are duplicates, so adding user_id to the key does not change the groups.
        summarize_violations(
            "surface_usage",
            count_violations_by_key("surface_usage", "id", "user_id"),
            usage_checks,
        ),
    ]
    return reduce(DataFrame.unionByName, audits)
