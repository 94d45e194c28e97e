"""Data retention jobs that purge erased and long-inactive users from the telemetry tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import first_label
from fleetlens.functions.times import timestamp_ntz_literal
from fleetlens.operators.rows import skew_join
from fleetlens.plans.telemetry.upkeep import TelemetryStore
from fleetlens.session import run_concurrently
from fleetlens.sources.files import Folder
from fleetlens.sources.parquet import ParquetSource, Source
from fleetlens.sources.scratch import materialize, new_scratch_path
from fleetlens.sources.tables import Table

CUTOFF = date(2023, 1, 30)
# Table name -> (user ID column, last-activity expression). Client-side check-in timestamps are not trusted.
USER_TABLES = {
    "installs": ("id", "greatest(created_at, updated_at)"),
    "module_usage": ("user_id", "last_seen"),
    "surface_usage": ("user_id", "last_seen"),
    "checkins": ("user_id", "received_at"),
}
PURGE_MARKER = "purge"
_WRITE_AND_PARTITION = r"/(write=\w+)((?:/[^/]+)?)/[^/]+$"


def classify_users_for_retention(tables: Source, cutoff: date) -> DataFrame:
    """Return each user's ``outcome``, ``last_active`` timestamp and row counts, in one column named after each table.

    A user with usage rows but no install is ``erased``; one last active before the cutoff is ``expired``.
    """
    row_counts = [
        F.count_if(F.col("source") == name).alias(name) for name in USER_TABLES
    ]
    users = (
        _union_user_rows(tables)
        .groupBy("user_id")
        .agg(F.max("active_at").alias("last_active"), *row_counts)
    )
    outcomes = {
        "erased": F.expr("installs = 0 AND module_usage + surface_usage > 0"),
        "expired": F.col("last_active") < timestamp_ntz_literal(cutoff),
    }
    return users.withColumn("outcome", first_label(outcomes, otherwise="kept"))


def purge(store: TelemetryStore, cutoff: date) -> DataFrame:
    """Delete all rows of erased and expired users, log the totals, and return deleted and remaining counts per user.

    Retention decisions are persisted before any delete and the log is written last. An interrupted purge resumes with
    its original decisions, because an expired user whose install is already deleted would be misclassified as erased.

    The users' quarantined rows are also deleted. Folders superseded by this or earlier writes remain on disk, and
    those containing a purged user are listed in the ``retention/residue`` table; see ``find_purge_residue``.
    """
    decisions = _get_retention_table(store, "verdicts")
    purge_log = _get_retention_table(store, "log")
    purge_id = (purge_log.mark(PURGE_MARKER) or 0) + 1
    markers = {PURGE_MARKER: purge_id}
    if decisions.mark(PURGE_MARKER) != purge_id:
        decisions.replace(classify_users_for_retention(store, cutoff), markers)
    purged = decisions.read().filter("outcome != 'kept'")
    row_counts = purged.unpivot("outcome", list(USER_TABLES), "source", "size").filter(
        "size > 0"
    )
    deleted_counts = materialize(
        row_counts.groupBy("source", "outcome").agg(F.sum("size").alias("rows_deleted"))
    )
    affected_tables = {row.source for row in deleted_counts.collect()}

    def purge_table(name: str) -> None:
        if name in affected_tables or not store.holds(name):
            id_col, _ = USER_TABLES[name]
            store.replace(
                name,
                skew_join(
                    store[name],
                    purged.select("user_id").toDF(id_col),
                    [id_col],
                    "left_anti",
                ),
            )

    def purge_quarantine(quarantine: Table) -> None:
        if not skew_join(
            quarantine.read(), purged.select("user_id"), ["user_id"], "left_semi"
        ).isEmpty():
            quarantine.replace(
                skew_join(
                    quarantine.read(),
                    purged.select("user_id"),
                    ["user_id"],
                    "left_anti",
                )
            )

    _get_retention_table(store, "purged_users").append_new(purged.select("user_id"))
    run_concurrently(store.spark, purge_table, USER_TABLES)
    run_concurrently(
        store.spark,
        purge_quarantine,
        filter(Table.exists, _list_quarantine_tables(store)),
    )
    remaining_counts = _union_user_rows(store).groupBy("user_id").count()
    rows_deleted = f"IF(outcome = 'kept', 0, {' + '.join(USER_TABLES)}) AS rows_deleted"
    columns = [
        "user_id",
        "outcome",
        "last_active",
        rows_deleted,
        "zeroifnull(count) AS rows_left",
    ]
    summary = materialize(
        decisions.read().join(remaining_counts, "user_id", "left").selectExpr(*columns)
    )
    if not summary.filter("outcome != 'kept' AND rows_left > 0").isEmpty():
        raise RuntimeError(f"{store.folder} still holds rows of purged users")
    _get_retention_table(store, "residue").replace(find_purge_residue(store))
    purge_log.append(deleted_counts.withColumn(PURGE_MARKER, F.lit(purge_id)), markers)
    return summary


def find_purge_residue(store: TelemetryStore) -> DataFrame:
    """Return each unreferenced ``folder`` that still contains any purged user, with ``rows`` and ``users`` counts.

    The counts come from scanning the files. Incomplete writes cannot be read and are listed with null counts. Storage
    administrators may delete these folders while no job is writing; an empty result confirms that erasure is complete.
    """
    spark = store.spark
    purged = _get_retention_table(store, "purged_users")
    tables = [
        (Table(spark, f"{store.folder}/{name}"), id_col)
        for name, (id_col, _) in USER_TABLES.items()
    ]
    dfs = [spark.range(0).selectExpr("id AS user_id", "'' AS folder")]
    incomplete_writes = []
    for table, id_col in [
        *tables,
        *((table, "user_id") for table in _list_quarantine_tables(store)),
    ]:
        if folders := table.unused_paths():
            incomplete_writes += [
                folder for folder in folders if Folder(spark, folder).has("_temporary")
            ]
            reader = spark.read.schema(f"{id_col} BIGINT").option(
                "recursiveFileLookup", True
            )
            # Either an entire write directory is unreferenced, or only some of its partitions are.
            write, partition = (
                F.regexp_extract("_metadata.file_path", _WRITE_AND_PARTITION, idx)
                for idx in (1, 2)
            )
            write_path = F.concat(F.lit(f"{table.path}/"), write)
            folder = F.when(write_path.isin(folders), write_path).otherwise(
                F.concat(write_path, partition)
            )
            dfs.append(reader.parquet(*folders).select(id_col, folder))
    rows = reduce(DataFrame.union, dfs)
    residual_rows = (
        skew_join(rows, purged.read(), ["user_id"], "left_semi")
        if purged.exists()
        else rows.limit(0)
    )
    unreadable = spark.range(1).select(
        F.explode(F.lit(incomplete_writes).cast("ARRAY<STRING>")).alias("folder")
    )
    by_folder = residual_rows.unionByName(unreadable, allowMissingColumns=True).groupBy(
        "folder"
    )
    return by_folder.agg(
        F.expr("nullifzero(count(user_id)) rows"),
        F.expr("nullifzero(count(DISTINCT user_id)) users"),
    )


def telemetry_retention_purge(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Purge erased users and those last active before ``cutoff`` from the stored tables; return a per-user summary."""
    folder = output or new_scratch_path(spark, "telemetry")
    return purge(TelemetryStore(spark, folder, ParquetSource(spark, data_dir)), cutoff)


def telemetry_purge_residue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the superseded table folders that still contain purged users and must be deleted."""
    folder = output or new_scratch_path(spark, "telemetry")
    return find_purge_residue(
        TelemetryStore(spark, folder, ParquetSource(spark, data_dir))
    )


def _get_retention_table(store: TelemetryStore, name: str) -> Table:
    return Table(store.spark, f"{store.folder}/retention/{name}")


def _list_quarantine_tables(store: TelemetryStore) -> list[Table]:
    return list(
        map(store.quarantine, Folder(store.spark, f"{store.folder}/quarantine").names())
    )


def _union_user_rows(tables: Source) -> DataFrame:
    dfs = [
        tables[name].selectExpr(
            f"'{name}' AS source",
            f"{id_col} AS user_id",
            f"{activity_expr} AS active_at",
        )
        for name, (id_col, activity_expr) in USER_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, dfs).filter("user_id IS NOT NULL")
