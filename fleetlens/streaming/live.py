"""Shared helpers for running streaming jobs and applying each micro-batch exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.rows import get_shuffle_partitions, split_by_candidate_keys
from fleetlens.session import STATE_SETTINGS
from fleetlens.sources.files import Folder
from fleetlens.sources.scratch import computed
from fleetlens.sources.tables import Table

BATCH_MARKER = "batch"
# Compact a date partition above this many writes: one limit for dates in the current batch, one for all others.
OPEN_DATE_WRITES = 300
FINISHED_DATE_WRITES = 4
# Batches up to this size are rebalanced in full, producing one file per date.
SMALL_BATCH_ROWS = 500_000
_IDS_PER_TASK = 2_000_000
# Each task can keep files open for this many dates, which avoids sorting its rows by date.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


@dataclass(frozen=True)
class LiveTable:
    """A ``stream`` with a batch handler (``absorb``) that writes tables under ``folder``, and a reader (``read``).

    A ``stateful`` stream uses Spark's state store, and each of its batches contains the state changes.
    """

    stream: DataFrame
    folder: str
    absorb: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    stateful: bool = False
    when_idle: Callable[[], None] | None = None

    def start(self, **trigger: object) -> StreamingQuery:
        """Start a background query, e.g. with ``processingTime="5 minutes"``. The first batch creates the tables."""
        self._claim_folder()
        writer = self.stream.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # A query captures the session config when it starts.
        with _temporary_conf_defaults(self.stream.sparkSession, STATE_SETTINGS):
            return (
                (writer.trigger(**trigger) if trigger else writer)
                .foreachBatch(self._handle)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available input, or call ``when_idle`` if there is none, and return the result."""
        query = self.start(availableNow=True)
        query.awaitTermination()
        if self.when_idle and not any(
            progress.numInputRows for progress in query.recentProgress
        ):
            self.when_idle()
        return self.read()

    def _claim_folder(self) -> None:
        """Claim the folder, or fail if another job owns it: reusing its checkpoint would skip the input it has read."""
        folder = Folder(self.stream.sparkSession, self.folder)
        columns = ", ".join(self.stream.columns)
        if not folder.has("_stream"):
            folder.publish("_stream", columns)
        elif folder.read("_stream") != columns:
            raise ValueError(f"{self.folder} belongs to another streaming job")

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        if not self.stateful:
            self.absorb(batch, batch_id)
            return
        # Spark updates state only as a batch is consumed, so materialize it even if it is already committed.
        with computed(batch) as changes:
            self.absorb(changes, batch_id)


def append_new_checkins(
    log: Table,
    batch: DataFrame,
    first: Callable[[DataFrame, list[date]], None] | None = None,
) -> None:
    """Append new, deduplicated check-ins to a date-partitioned log, after passing them and the dates to ``first``.

    A redelivered check-in is an exact duplicate, so it has the same date. Checking only the batch's dates detects it
    however late it arrives, without keeping every id in streaming state. This also makes replays idempotent.

    For large batches, only the ids and the potential duplicates (within the batch or of stored rows) are shuffled.
    All other rows are written by the task that reads them.
    """
    with ExitStack() as stack:
        # Cache the keys because column pruning does not apply to a micro-batch.
        keys = stack.enter_context(
            computed(batch.select("checkin_id", log.partition_by))
        )
        row_counts = dict(keys.groupBy(log.partition_by).count().collect())
        days, candidates, unique = sorted(row_counts), batch, batch.limit(0)
        existing_ids = (log.read(days) if log.exists() else batch.limit(0)).select(
            "checkin_id"
        )
        if sum(row_counts.values()) > SMALL_BATCH_ROWS:
            num_partitions = max(
                sum(row_counts.values()) // _IDS_PER_TASK,
                get_shuffle_partitions(log.spark),
            )
            ids = (
                keys.select("checkin_id")
                .union(existing_ids)
                .repartition(num_partitions, "checkin_id")
            )
            dup_ids = ids.groupBy("checkin_id").count().filter("count > 1")
            candidates, unique = split_by_candidate_keys(
                batch, stack.enter_context(computed(dup_ids)), ["checkin_id"]
            )
            stack.enter_context(
                _temporary_conf_defaults(batch.sparkSession, _CONCURRENT_WRITER_CONF)
            )
        deduped = stack.enter_context(computed(candidates.distinct()))
        if log.exists():
            # Semi-join first so that a small batch can be checked without shuffling the existing ids.
            redelivered = existing_ids.join(deduped, "checkin_id", "left_semi")
            deduped = deduped.join(
                stack.enter_context(computed(redelivered)), "checkin_id", "left_anti"
            )
        if first:
            first(deduped.unionByName(unique), days)
        output_df = deduped.hint("rebalance", log.partition_by).unionByName(unique)
        Table(log.spark, log.path, log.partition_by, regroup=False).append(output_df)
    write_limits = dict.fromkeys(map(str, days), OPEN_DATE_WRITES)
    writes = log.version().writes
    if days_to_compact := [
        day
        for day in writes
        if len(writes[day]) > write_limits.get(day, FINISHED_DATE_WRITES)
    ]:
        log.replace_partitions(log.read(days_to_compact), days_to_compact)


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return whether this batch is not yet committed to the table. Spark may replay the last batch on restart."""
    committed = table.mark(BATCH_MARKER)
    if committed is not None and committed > batch_id:
        raise RuntimeError(
            f"{table.path} is at batch {committed} and does not belong to a stream at batch {batch_id}"
        )
    return committed != batch_id


def aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by ``keys``, with ``is_new`` true only in the batch where a key first appears.

    This replaces ``dropDuplicates`` with an aggregation, so that each task reduces a hot key to one row
    before the shuffle. ``current_timestamp`` is the batch timestamp, which Spark checkpoints and reuses on replay.
    """
    batch_time = F.col("batch_time")
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    return timestamped.groupBy(*keys).agg(
        (F.min(batch_time) == F.max(batch_time)).alias("is_new"), *aggregates
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
