"""Idempotent jobs that upsert check-ins into the stored telemetry tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.operators import telemetry
from fleetlens.operators.checkins import IS_VALID_CHECKIN
from fleetlens.operators.rows import block_join
from fleetlens.operators.telemetry import MODULE_KEY, SURFACE_KEY, USAGE_KEY
from fleetlens.policy import AT_LAST_CHECKIN, USAGE, UsagePolicy
from fleetlens.session import run_concurrently
from fleetlens.sources.parquet import ParquetSource, Source
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.scratch import computed, new_scratch_path
from fleetlens.sources.tables import KeyedTable, Table, read_table

TABLE_KEYS = {
    "installs": ["id"],
    "module_usage": USAGE_KEY,
    "surface_usage": SURFACE_KEY,
}
TELEMETRY_TABLES = (*TABLE_KEYS, "known_modules")
# A batch that reaches both this row count and this fraction of the table uses a full-table merge instead of a lookup.
BULK_ROWS, BULK_SHARE = 50_000, 0.05


class TelemetryStore:
    """Manages the telemetry tables under ``folder`` and their rejected rows under ``folder/quarantine``.

    The first merge into a table seeds it from ``initial`` in a single write. Later merges rewrite only partitions with
    changed rows, except for bulk updates. The store is itself a ``Source``, so the usage job can read from it.
    """

    def __init__(self, spark: SparkSession, folder: str, initial: Source) -> None:
        self.spark = spark
        self.folder = folder
        self.initial = initial

    def __getitem__(self, name: str) -> DataFrame:
        return (
            read_table(self.spark, f"{self.folder}/{name}")
            if self.holds(name)
            else self.initial[name]
        )

    def holds(self, name: str) -> bool:
        """Return whether the table has been written to this store."""
        return Table(self.spark, f"{self.folder}/{name}").exists()

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table with ``rows``. An existing keyed table stays partitioned by its key."""
        is_keyed = name in TABLE_KEYS and self._keyed(name).exists()
        (
            self._keyed(name)
            if is_keyed
            else Table(self.spark, f"{self.folder}/{name}")
        ).replace(rows)

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for the given rejection reason."""
        return Table(self.spark, f"{self.folder}/quarantine/{name}")

    def merge_all(self, checkins: DataFrame) -> None:
        """Merge into all four tables. The catalog is updated before module usage so new modules count immediately."""

        def merge_modules(checkins: DataFrame) -> None:
            self.merge_catalog(checkins)
            self.merge_module_usage(checkins)

        merges = [self.merge_installs, merge_modules, self.merge_surface_usage]
        run_concurrently(self.spark, lambda merge: merge(checkins), merges)

    def merge_installs(self, checkins: DataFrame) -> None:
        """Upsert each install with the state from its latest check-in."""
        table = self._keyed("installs")
        self.quarantine("checkins_without_user_or_time").append_new(
            checkins.filter(f"NOT ({IS_VALID_CHECKIN})")
        )
        latest_states = telemetry.get_latest_install_states(checkins)
        with _prepare_upsert(
            table, self["installs"], latest_states, telemetry.merge_installs
        ) as (changes, write):
            write(changes)

    def merge_catalog(self, checkins: DataFrame) -> DataFrame:
        """Insert newly reported modules and versions with new IDs, and return the inserted rows."""
        table = Table(self.spark, f"{self.folder}/known_modules")
        catalog = self["known_modules"]
        missing = telemetry.missing_catalog_rows(catalog, checkins)
        added = telemetry.with_new_ids(missing, MODULE_KEY, _get_max_id(catalog))
        rows = added.select(catalog.columns)
        table.append(rows if table.exists() else catalog.unionByName(rows))
        return added.select(*catalog.columns, "first_received")

    def merge_module_usage(self, checkins: DataFrame) -> None:
        """Upsert the latest ``last_seen`` timestamp for each (user, module) pair."""
        table = self._keyed("module_usage")
        initial = self["module_usage"]
        catalog = self["known_modules"]
        has_ids = "user_id IS NOT NULL AND module_id IS NOT NULL"
        if not table.exists():
            self.quarantine("module_usage_without_ids").append_new(
                initial.filter(f"NOT ({has_ids})")
            )
        with computed(telemetry.extract_module_observations(checkins)) as observed:
            self.quarantine("uncatalogued_modules").append_new(
                telemetry.find_uncatalogued_entries(observed, catalog)
            )
            matched = block_join(
                observed, catalog.withColumnRenamed("id", "module_id"), MODULE_KEY
            )
            merge = partial(telemetry.merge_last_seen, key=USAGE_KEY)
            with _prepare_upsert(
                table, initial.filter(has_ids), matched.drop(*MODULE_KEY), merge
            ) as (changes, write):
                write(changes)

    def merge_surface_usage(self, checkins: DataFrame) -> None:
        """Upsert the latest ``last_seen`` timestamp for each (user, device) pair, always keeping its smallest ID."""
        table = self._keyed("surface_usage")
        initial = self["surface_usage"]
        observed = telemetry.extract_surface_observations(checkins)
        if not table.exists():
            self.quarantine("surface_usage_without_user").append_new(
                initial.filter("user_id IS NULL")
            )
        # Track a high-water mark so that the IDs of deduplicated or quarantined rows are never reused.
        last_id = (
            table.mark("last_id")
            if table.exists()
            else _get_max_id(self.initial["surface_usage"])
        )
        latest = observed.groupBy(SURFACE_KEY).agg(
            F.max("last_seen").alias("last_seen")
        )
        merge = partial(telemetry.merge_last_seen, key=SURFACE_KEY, kept=["id"])
        valid_rows = initial.filter("user_id IS NOT NULL")
        with _prepare_upsert(table, valid_rows, latest, merge) as (
            changes,
            write,
        ), computed(changes) as pairs:
            new_pairs = pairs.filter("id IS NULL")
            merged = pairs.filter("id IS NOT NULL").unionByName(
                telemetry.with_new_ids(new_pairs, SURFACE_KEY, last_id)
            )
            write(merged, marks={"last_id": last_id + new_pairs.count()})

    def _keyed(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", TABLE_KEYS[name])


def telemetry_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: UsagePolicy = AT_LAST_CHECKIN,
    checkin_log: str | None = None,
) -> DataFrame:
    """Merge the check-ins into all four telemetry tables and audit the result. Run this before the usage job.

    ``checkin_log`` is the path of a check-in table, such as the accepted check-ins, to merge instead of the source's.
    """
    store = _open_store(spark, data_dir, output)
    columns = StructType.fromDDL(SCHEMAS["checkins"]).names
    store.merge_all(
        read_table(spark, checkin_log).select(columns)
        if checkin_log
        else store.initial["checkins"]
    )
    return telemetry.audit_integrity(store, policy)


def install_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the check-ins into the installs table and return the updated table."""
    store = _open_store(spark, data_dir, output)
    store.merge_installs(store.initial["checkins"])
    return store["installs"]


def module_catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new modules and versions from the check-ins into the catalog, and return the inserted rows."""
    store = _open_store(spark, data_dir, output)
    return store.merge_catalog(store.initial["checkins"])


def module_last_seen_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the check-ins into module usage and return the table, flagging pairs not in the input as ``is_new``."""
    store = _open_store(spark, data_dir, output)
    existing_keys = (
        store.initial["module_usage"]
        .select(USAGE_KEY)
        .distinct()
        .withColumn("is_new", F.lit(False))
    )
    store.merge_module_usage(store.initial["checkins"])
    return (
        store["module_usage"]
        .join(existing_keys, USAGE_KEY, "left")
        .fillna(True, ["is_new"])
    )


def surface_last_seen_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the check-ins into surface usage and return the table, with each pair's input ID as ``old_id``."""
    store = _open_store(spark, data_dir, output)
    is_existing = F.col("id") <= _get_max_id(store.initial["surface_usage"])
    store.merge_surface_usage(store.initial["checkins"])
    return store["surface_usage"].withColumn("old_id", F.when(is_existing, F.col("id")))


def telemetry_integrity_audit(
    spark: SparkSession, data_dir: str, policy: UsagePolicy = USAGE
) -> DataFrame:
    """Count the orphaned rows, duplicates and invalid timestamps in the telemetry tables."""
    return telemetry.audit_integrity(ParquetSource(spark, data_dir), policy)


def _open_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> TelemetryStore:
    return TelemetryStore(
        spark,
        output or new_scratch_path(spark, "telemetry"),
        ParquetSource(spark, data_dir),
    )


@contextmanager
def _prepare_upsert(
    table: KeyedTable,
    initial: DataFrame,
    news: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> Iterator[tuple[DataFrame, Callable[..., None]]]:
    """Yield the rows to insert or update for the incoming batch ``news``, and the method that writes them.

    For a new table or a bulk update, yield all rows for a full overwrite. A bulk update touches every partition
    anyway, so a full-table merge saves one join to look up existing rows and another to apply the changes.
    """
    if not table.exists():
        yield merge(initial, news), table.replace
        return
    with computed(news) as updates:
        update_count = updates.count()
        if (
            update_count >= BULK_ROWS
            and update_count >= BULK_SHARE * table.read().count()
        ):
            yield merge(table.read(), updates), table.replace
            return
        with computed(table.lookup(updates)) as existing:
            yield merge(existing, updates).subtract(existing), table.merge


def _get_max_id(rows: DataFrame) -> int:
    return rows.agg(F.max("id")).first()[0] or 0
