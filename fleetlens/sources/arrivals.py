"""Tracking of processed rows for incremental loads, regardless of late arrival or source file layout."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import timestamp_ntz_literal
from fleetlens.operators.rows import skew_join
from fleetlens.sources.scratch import materialize, release_materialized
from fleetlens.sources.tables import CommitMarkers, Table


class ArrivalLedger:
    """Stores the ``key`` of each processed row, partitioned by the date of its ``time``, and a checksum per date.

    Rows with the same key are duplicates, and both columns must be non-null. Keys are compared only for dates whose
    checksum has changed, so a call scans two columns of the older rows without shuffling them.
    """

    def __init__(self, spark: SparkSession, base_dir: str, key: str, time: str) -> None:
        self.key = key
        self.time = time
        self._keys = Table(spark, f"{base_dir}/keys", partition_by="day")
        self._checksums = Table(spark, f"{base_dir}/checksums")

    def mark(self, name: str) -> int | None:
        """Return the value of commit marker ``name`` from the last completed ``take``."""
        return self._checksums.mark(name)

    @contextmanager
    def take(
        self, df: DataFrame, marks: CommitMarkers | None = None
    ) -> Iterator[DataFrame]:
        """Yield the unprocessed rows and record them as processed if the block exits without an error."""
        day_col = F.to_date(self.time).alias("day")
        checksum_col = F.sum(F.xxhash64(self.key).cast("DECIMAL(28)")).alias("checksum")
        checksums_df = materialize(df.groupBy(day_col).agg(checksum_col))
        changed_df = (
            checksums_df.subtract(self._checksums.read())
            if self._checksums.exists()
            else checksums_df
        )
        changed_days = self._keys.partitions_of(changed_df)
        existing_days = [
            day for day in changed_days if str(day) in self._keys.version().writes
        ]

        new_df = df.filter(self._on(sorted({*changed_days} - {*existing_days})))
        if existing_days:
            processed_df = self._keys.read(existing_days).select(self.key)
            new_df = new_df.unionByName(
                skew_join(
                    df.filter(self._on(existing_days)),
                    processed_df,
                    [self.key],
                    "left_anti",
                )
            )
        if self._keys.exists():
            # TIMESTAMP_NTZ filters are not pushed down to Parquet, so materialize to avoid a full scan on each use.
            new_df = materialize(new_df)
        yield new_df
        self._keys.append(new_df.select(self.key, day_col))
        self._checksums.replace(checksums_df, marks)
        release_materialized(checksums_df, new_df)

    def _on(self, days: list[date]) -> Column:
        """Build a filter for ``days``, which must be sorted. The bounds enable predicate pushdown where supported."""
        if not days:
            return F.lit(False)
        ts = F.col(self.time)
        return (
            (ts >= timestamp_ntz_literal(days[0]))
            & (ts < timestamp_ntz_literal(days[-1] + timedelta(1)))
            & F.to_date(ts).isin(days)
        )
