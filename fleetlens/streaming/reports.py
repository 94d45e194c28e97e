"""Incrementally maintained release and module reports.

The stored state is independent of the report date, the aliases and the application, so a job can be restarted with a
later ``as_of`` or new aliases and resume from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import PERIODS, epoch_seconds
from fleetlens.operators import usage
from fleetlens.operators.checkins import filter_valid_checkins
from fleetlens.operators.periods import explode_periods
from fleetlens.policy import AT_LAST_CHECKIN, USAGE, UsagePolicy
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.scratch import new_scratch_path
from fleetlens.sources.tables import Table
from fleetlens.streaming.live import BATCH_MARKER, LiveTable, is_new_batch
from fleetlens.streaming.moves import state_count_deltas

# Each batch appends its deltas to the counts table, which is compacted once it reaches this many writes.
COUNT_WRITES = 64


def live_users_report(
    checkins: DataFrame, aliases: DataFrame, folder: str, policy: UsagePolicy
) -> LiveTable:
    """Count active installs per period and release, using each install's latest check-in."""
    states = filter_valid_checkins(checkins).withColumn("day", F.to_date("seen_at"))
    order_by = [epoch_seconds("seen_at") * 1_000_000, F.col("checkin_id")]

    def build_report(counts: DataFrame) -> DataFrame:
        active = explode_periods(
            usage.filter_by_product(counts, policy), "day", policy.as_of
        )
        normalized = usage.normalize_build_version(active, aliases, policy)
        return usage.sum_users(
            normalized.withColumnRenamed("count", "user_count"), "version"
        )

    return _live_report(
        state_count_deltas(
            states, ["user_id"], order_by, ["app_name", "app_build", "day"]
        ),
        folder,
        build_report,
    )


def live_modules_report(
    module_usage: DataFrame, known_modules: DataFrame, folder: str, policy: UsagePolicy
) -> LiveTable:
    """Count distinct users per period for every module in a static catalog."""
    catalog = usage.filter_module_catalog(known_modules, policy)
    joined = usage.join_module_usage(
        catalog, module_usage.filter("last_seen IS NOT NULL")
    )
    states = joined.select("module", "user_id", F.to_date("last_seen").alias("day"))

    def build_report(counts: DataFrame) -> DataFrame:
        active = explode_periods(counts, "day", policy.as_of)
        return usage.zero_fill_unused_modules(
            catalog, active.groupBy("module").pivot("type", PERIODS).sum("count")
        )

    deltas = state_count_deltas(
        states, ["user_id", "module"], [F.unix_date("day")], ["module", "day"]
    )
    return _live_report(deltas, folder, build_report)


def stream_users_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: UsagePolicy = AT_LAST_CHECKIN,
) -> DataFrame:
    """Incrementally update the release report from check-ins, reassigning each install when it upgrades."""
    tables = ParquetSource(spark, data_dir)
    folder = output or new_scratch_path(spark, "live-users")
    return live_users_report(
        tables.stream("checkins"), tables["build_aliases"], folder, policy
    ).catch_up()


def stream_modules_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: UsagePolicy = USAGE,
) -> DataFrame:
    """Incrementally update the module report as last-seen records arrive."""
    tables = ParquetSource(spark, data_dir)
    folder = output or new_scratch_path(spark, "live-modules")
    return live_modules_report(
        tables.stream("module_usage"), tables["known_modules"], folder, policy
    ).catch_up()


def _live_report(
    deltas: DataFrame, folder: str, build_report: Callable[[DataFrame], DataFrame]
) -> LiveTable:
    """Maintain a report built from the key count per state, computed as the running sum of ``deltas``."""
    counts, report = (
        Table(deltas.sparkSession, f"{folder}/{name}") for name in ("counts", "report")
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(df.drop("count").columns)
            .agg(F.sum("count").alias("count"))
            .filter("count != 0")
        )

    def refresh_report() -> None:
        report.replace(build_report(sum_counts(counts.read())))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(counts, batch_id):
            counts.append(sum_counts(batch), {BATCH_MARKER: batch_id})
        if sum(map(len, counts.version().writes.values())) >= COUNT_WRITES:
            counts.replace(sum_counts(counts.read()))
        refresh_report()

    # Refresh when idle too: a restart with no new rows runs no batch, but the report date may have changed.
    return LiveTable(
        deltas,
        folder,
        process_batch,
        report.read,
        stateful=True,
        when_idle=refresh_report,
    )
