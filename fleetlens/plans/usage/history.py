"""Module history storage and queries, and backfills of past reports from check-ins."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import date_range
from fleetlens.operators import checkins, history, snapshots
from fleetlens.operators.telemetry import with_new_ids
from fleetlens.policy import (
    EXPORT_TIME,
    FIRST_CHECKIN_DAY,
    LAST_CHECKIN_DAY,
    USAGE,
    UsagePolicy,
)
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.scratch import materialize, new_scratch_path
from fleetlens.sources.tables import Table


class ModuleHistory:
    """Parquet-backed module history, migrated from a database with its row ids preserved.

    ``copies`` is the number of original rows that a stored row represents. It is 1 until the partition is compacted.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.table = Table(
            spark, f"{base_dir}/module_history", partition_by="snapshot_date"
        )
        self.rejected = Table(spark, f"{base_dir}/rejected_modules")

    def seed(self, history_df: DataFrame) -> None:
        """Load the rows from previous runs if the table does not exist yet."""
        if not self.table.exists():
            self._append(history_df, last_id=0)

    def append(self, report_df: DataFrame, run_time: datetime) -> None:
        """Append a module report with new ids, leaving existing data intact. Invalid rows go to ``rejected``."""
        snapshot_df = snapshots.with_snapshot_timestamp(
            report_df, snapshots.MODULES, run_time
        )
        valid_df, rejected_df = snapshots.split_valid_and_rejected(
            snapshot_df, snapshots.MODULES
        )
        self.rejected.append(rejected_df)
        last_id = self.table.mark("last_id") or 0
        self._append(with_new_ids(valid_df, ["type", "module"], last_id), last_id)

    def compact(self) -> list[date]:
        """Deduplicate the partitions that contain duplicate keys in a single commit and return their dates."""
        duplicates_df = (
            self.table.read().groupBy(history.DAY_KEY).count().filter("count > 1")
        )
        days = sorted(
            day for (day,) in duplicates_df.select("snapshot_date").distinct().collect()
        )
        if days:
            self.table.replace_partitions(history.compact(self.table.read(days)), days)
        return days

    def summary(self) -> DataFrame:
        """Return the row count, distinct module count and total user count for each write."""
        grouped = self.table.read().groupBy("ts", "type", "snapshot_date")
        return grouped.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("module").alias("modules"),
            F.sum("user_count").alias("user_total"),
        )

    def _append(self, df: DataFrame, last_id: int) -> None:
        output_df = df.selectExpr(
            "id",
            "type",
            "module",
            "bigint(user_count) AS user_count",
            "ts",
            "1L AS copies",
        )
        max_id = df.agg(F.greatest(F.max("id"), F.lit(last_id))).first()[0]
        self.table.append(
            history.with_snapshot_date(output_df), marks={"last_id": max_id}
        )


def module_history_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: UsagePolicy = USAGE,
    run_times: Sequence[datetime] = (EXPORT_TIME,),
) -> DataFrame:
    """Append today's module report to the history once per run time and return a summary of all writes."""
    tables = ParquetSource(spark, data_dir)
    module_history = ModuleHistory(
        spark, output or new_scratch_path(spark, "module-history")
    )
    module_history.seed(tables["module_history"])
    report_df = materialize(snapshots.MODULES.build(tables, policy))
    for run_time in run_times:
        module_history.append(report_df, run_time)
    return module_history.summary()


def history_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the stored module history to the latest row per day, period and module, and return it."""
    module_history = ModuleHistory(
        spark, output or new_scratch_path(spark, "module-history")
    )
    module_history.seed(ParquetSource(spark, data_dir)["module_history"])
    module_history.compact()
    return module_history.table.read().select(
        *history.DAY_KEY, "id", "user_count", "ts", "copies"
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the report for each day and period in the module history as missing, duplicated or written once."""
    return history.gaps(ParquetSource(spark, data_dir)["module_history"])


def module_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly users per module and day, with growth, moving average and rank for trend charts."""
    return history.trends(ParquetSource(spark, data_dir)["module_history"])


def history_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find module counts far above or below their recent median, which suggest an outage or a bad release."""
    return history.anomalies(ParquetSource(spark, data_dir)["module_history"])


def users_report_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: UsagePolicy = USAGE,
    first: date = FIRST_CHECKIN_DAY,
    last: date = LAST_CHECKIN_DAY,
) -> DataFrame:
    """Backfill the daily release report from check-ins, overwriting only the partitions in the date range."""
    tables = ParquetSource(spark, data_dir)
    df = checkins.users_backfill(
        tables["checkins"], tables["build_aliases"], policy, first, last
    )
    return _overwrite_date_partitions(
        df, output or new_scratch_path(spark, "users-backfill"), date_range(first, last)
    )


def modules_report_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: UsagePolicy = USAGE,
    first: date = FIRST_CHECKIN_DAY,
    last: date = LAST_CHECKIN_DAY,
) -> DataFrame:
    """Backfill the daily module report from check-ins, overwriting only the partitions in the date range."""
    df = checkins.modules_backfill(
        ParquetSource(spark, data_dir)["checkins"], policy, first, last
    )
    return _overwrite_date_partitions(
        df,
        output or new_scratch_path(spark, "modules-backfill"),
        date_range(first, last),
    )


def _overwrite_date_partitions(df: DataFrame, path: str, days: list[date]) -> DataFrame:
    table = Table(df.sparkSession, path, partition_by="snapshot_date")
    table.replace_partitions(df, days)
    return table.read(days)
