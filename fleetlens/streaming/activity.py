"""Streaming aggregation and sessionization of check-ins."""

import math
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.checkins import merge_sessions, filter_valid_checkins
from fleetlens.operators.rows import skew_join
from fleetlens.operators.telemetry import SURFACE_KEY, extract_surface_observations
from fleetlens.operators.usage import filter_by_product
from fleetlens.policy import USAGE, UsagePolicy
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.scratch import computed, new_scratch_path
from fleetlens.sources.tables import KeyedTable, Table
from fleetlens.streaming.live import (
    BATCH_MARKER,
    LiveTable,
    is_new_batch,
    append_new_checkins,
    aggregate_with_new_flag,
)

# A running install reports hourly, so a longer gap than this means it was shut down.
SESSION_GAP_MINUTES = 90


def live_surface_totals(checkins: DataFrame, folder: str) -> LiveTable:
    """Count all-time distinct (user, serial number) pairs per device description, with first and last seen times."""
    totals = KeyedTable(checkins.sparkSession, f"{folder}/totals", ["description"])
    observations = extract_surface_observations(checkins).filter(
        "surface_description IS NOT NULL"
    )
    time_aggs = [
        F.min("last_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    increments = aggregate_with_new_flag(
        observations, SURFACE_KEY, *time_aggs
    ).selectExpr(
        "surface_description AS description",
        "bigint(is_new) AS count",
        "first_seen",
        "last_seen",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _merge_increments(
            totals,
            batch,
            batch_id,
            {"count": F.sum, "first_seen": F.min, "last_seen": F.max},
        )

    return LiveTable(increments, folder, process_batch, totals.read, stateful=True)


def live_daily_active_installs(
    checkins: DataFrame, folder: str, policy: UsagePolicy
) -> LiveTable:
    """Count distinct users, check-ins and late check-ins per day and platform, using client event time.

    Uses no streaming state. Processed check-ins are logged by day, and each batch reads only the days it contains.
    """
    checkin_log = Table(
        checkins.sparkSession, f"{folder}/counted_checkins", partition_by="day"
    )
    totals = KeyedTable(checkins.sparkSession, f"{folder}/totals", ["day", "platform"])
    visit_keys = [*totals.keys, "user_id"]

    def update_totals(batch_id: int, new_rows: DataFrame, days: list[date]) -> None:
        visits = new_rows.groupBy(visit_keys).agg(
            F.count("*").alias("checkins"), F.count_if("is_late").alias("late")
        )
        existing = (
            checkin_log.read(days) if checkin_log.exists() else new_rows.limit(0)
        ).select(visit_keys)
        returning = skew_join(
            existing, new_rows.select("user_id").distinct(), ["user_id"], "left_semi"
        ).distinct()
        joined = skew_join(
            visits, returning.withColumn("user_count", F.lit(0)), visit_keys, "left"
        )
        increments = joined.fillna(1, ["user_count"])
        _merge_increments(
            totals,
            increments,
            batch_id,
            dict.fromkeys(["user_count", "checkins", "late"], F.sum),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_checkins(checkin_log, batch, first=partial(update_totals, batch_id))

    events = filter_by_product(filter_valid_checkins(checkins), policy).selectExpr(
        "checkin_id",
        "user_id",
        "date(seen_at) AS day",
        "os_platform AS platform",
        "date(received_at) > day AS is_late",
    )
    return LiveTable(events, folder, process_batch, totals.read)


def live_install_sessions(
    checkins: DataFrame, folder: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> LiveTable:
    """Maintain each install's sessions, including open ones. Late check-ins extend or merge existing sessions.

    Uses no streaming state. Sessions are partitioned by end date, and a commit marker records each partition's
    earliest start date. A batch reads and rewrites only the partitions with sessions near its check-ins.
    """
    checkin_log = Table(
        checkins.sparkSession, f"{folder}/counted_checkins", partition_by="day"
    )
    sessions = Table(
        checkins.sparkSession, f"{folder}/sessions", partition_by="end_day"
    )
    gap_days = math.ceil(gap_minutes / (24 * 60))

    def is_within_gap(end_day: str, start: int, days: list[date]) -> bool:
        end = date.fromisoformat(end_day).toordinal()
        return any(
            start - gap_days <= day.toordinal() <= end + gap_days for day in days
        )

    def update_sessions(batch_id: int, new_rows: DataFrame, days: list[date]) -> None:
        if not is_new_batch(sessions, batch_id):
            return
        version = sessions.version()
        affected_days = [
            end_day
            for end_day in version.writes
            if is_within_gap(end_day, version.marks[end_day], days)
        ]
        spans = new_rows.selectExpr(
            "user_id",
            "seen_at AS session_start",
            "seen_at AS session_end",
            "1L AS checkins",
        )
        existing = (
            sessions.read(affected_days).drop("end_day")
            if affected_days
            else spans.limit(0)
        )
        users = new_rows.select("user_id").distinct()
        affected, unaffected = (
            skew_join(existing, users, ["user_id"], how)
            for how in ("left_semi", "left_anti")
        )
        updated = merge_sessions(
            spans.unionByName(affected), gap_minutes * 60
        ).unionByName(unaffected)
        with computed(
            updated.withColumn("end_day", F.to_date("session_end"))
        ) as merged:
            earliest_starts = (
                merged.groupBy("end_day")
                .agg(F.min(F.to_date("session_start")))
                .collect()
            )
            markers = {
                str(end_day): start.toordinal() for end_day, start in earliest_starts
            }
            sessions.replace_partitions(
                merged, affected_days, {**markers, BATCH_MARKER: batch_id}
            )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_checkins(
            checkin_log, batch, first=partial(update_sessions, batch_id)
        )

    events = filter_valid_checkins(checkins).selectExpr(
        "checkin_id", "user_id", "seen_at", "date(seen_at) AS day"
    )
    return LiveTable(
        events, folder, process_batch, lambda: sessions.read().drop("end_day")
    )


def stream_surface_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the all-time count of (user, surface) pairs per device description."""
    checkins = ParquetSource(spark, data_dir).stream("checkins")
    return live_surface_totals(
        checkins, output or new_scratch_path(spark, "live-surfaces")
    ).catch_up()


def stream_daily_active_installs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: UsagePolicy = USAGE,
) -> DataFrame:
    """Incrementally update daily active installs per platform, correcting past days for late check-ins."""
    checkins = ParquetSource(spark, data_dir).stream("checkins")
    return live_daily_active_installs(
        checkins, output or new_scratch_path(spark, "live-daily"), policy
    ).catch_up()


def stream_install_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Group each install's check-ins into sessions as they arrive."""
    checkins = ParquetSource(spark, data_dir).stream("checkins")
    return live_install_sessions(
        checkins, output or new_scratch_path(spark, "live-sessions"), gap_minutes
    ).catch_up()


def _merge_increments(
    totals: KeyedTable,
    increments: DataFrame,
    batch_id: int,
    agg_funcs: dict[str, Callable[[str], Column]],
) -> None:
    """Merge a batch of increments into the stored totals by key, skipping a batch that is already committed."""

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(totals.keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )

    if not totals.exists():
        totals.replace(aggregate(increments), {BATCH_MARKER: batch_id})
    elif is_new_batch(totals, batch_id):
        with computed(aggregate(increments)) as deltas:
            totals.merge(
                aggregate(totals.lookup(deltas).unionByName(deltas)),
                marks={BATCH_MARKER: batch_id},
            )
