"""Nightly pipeline: merge a day's check-ins into the telemetry tables, then append that day's reports to history."""

from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import date_range, timestamp_ntz_literal
from fleetlens.operators.snapshots import stack_reports
from fleetlens.plans.telemetry.upkeep import TelemetryStore
from fleetlens.plans.usage.snapshot import UsageSnapshotJob
from fleetlens.policy import EXPORT_TIME, LAST_CHECKIN_DAY, USAGE, UsagePolicy
from fleetlens.sources.arrivals import ArrivalLedger
from fleetlens.sources.files import Folder
from fleetlens.sources.parquet import ParquetSource, Source
from fleetlens.sources.scratch import new_scratch_path

FIRST_DAY = EXPORT_TIME.date() + timedelta(1)
RUN_TIME = time(23, 59, 59)


class DailyCycle:
    """Incrementally maintains the ``source`` tables in ``destination/telemetry``, alongside the usage job's output.

    Merges are idempotent and runs are resumable, so an interrupted day can safely be rerun.
    """

    def __init__(self, spark: SparkSession, source: Source, destination: str) -> None:
        self.store = TelemetryStore(spark, f"{destination}/telemetry", source)
        self.job = UsageSnapshotJob(spark, self.store, destination)
        self._merged = ArrivalLedger(
            spark, f"{destination}/days/merged", "checkin_id", "received_at"
        )
        self._begun = Folder(spark, f"{destination}/days/begun")
        self._finished = Folder(spark, f"{destination}/days/finished")

    def run_day(self, day: date, policy: UsagePolicy) -> None:
        """Merge all unprocessed check-ins received by the end of ``day``, and generate that day's reports.

        Completed days are skipped, so late-arriving check-ins are merged in the next day's run.
        """
        day_key = day.isoformat()
        if self._finished.has(day_key):
            return
        if any(started_day > day_key for started_day in self._begun.names()):
            raise ValueError(f"the telemetry tables have moved on past {day}")
        if not self._begun.has(day_key):
            self._begun.publish(
                day_key,
                self.job.start(
                    datetime.combine(day, RUN_TIME), replace(policy, as_of=day)
                ).id,
            )
        # Skip the merge once the day's reports may have started, so that they all read the same table snapshot.
        if self._merged.mark("day") != day.toordinal():
            received = self.store.initial["checkins"].filter(
                F.col("received_at") < timestamp_ntz_literal(day + timedelta(1))
            )
            with self._merged.take(received, {"day": day.toordinal()}) as new_checkins:
                self.store.merge_all(new_checkins)
        self.job.resume(self._begun.read(day_key))
        self._finished.publish(day_key, "")


def usage_daily_cycle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: UsagePolicy = USAGE,
    first: date = FIRST_DAY,
    last: date = LAST_CHECKIN_DAY,
) -> DataFrame:
    """Run the pipeline for each day from ``first`` to ``last``, and return the union of the six history tables."""
    cycle = DailyCycle(
        spark,
        ParquetSource(spark, data_dir),
        output or new_scratch_path(spark, "daily-cycle"),
    )
    for day in date_range(first, last):
        cycle.run_day(day, policy)
    return stack_reports(cycle.job.history.read, "ts")
