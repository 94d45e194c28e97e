"""Versioned Parquet tables with atomic writes, used to store job results.

Each write goes to its own directory and then commits a numbered version listing the active writes of each
partition. A job that fails before the commit leaves the table unchanged, and a job can read the table it overwrites.
A table supports one writer at a time, and writes never delete files.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.operators.rows import get_shuffle_partitions, skew_join
from fleetlens.sources.files import Folder
from fleetlens.sources.scratch import computed

CommitMarkers = Mapping[str, int]

# Uses partition-style naming so that Spark reads the partitions of multiple writes as one table.
_WRITE_PREFIX = "write=w"
_BUCKET = "key_bucket"
_MAX_BUCKETS = 1024


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``marks`` are integer markers committed with the data to identify completed work."""

    number: int = 0
    schema: dict | None = None
    writes: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


class Table:
    """A table that supports append and overwrite, optionally partitioned by a date or integer column.

    Rows are rebalanced before writing, so a small partition produces one file and a large one is spread across
    many tasks. Callers that write one partition at a time can skip this shuffle with ``regroup=False``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        regroup: bool = True,
    ) -> None:
        if not path:
            raise ValueError("a table needs a path")
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.regroup = regroup
        self._versions = Folder(spark, f"{path}/_versions")
        self._known = TableVersion()

    def version(self) -> TableVersion:
        """Return the latest version (number 0 before the first write) without listing the versions directory."""
        version = self._known
        number, step = version.number, 1
        while step:
            number, step = (
                (number + step, 2 * step)
                if self._versions.has(str(number + step))
                else (number, step // 2)
            )
        if number > version.number:
            version = self._known = TableVersion(
                **json.loads(self._versions.read(str(number)))
            )
        return version

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version().number > 0

    def mark(self, name: str) -> int | None:
        """Return the latest value of the commit marker ``name``."""
        return self.version().marks.get(name)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the latest version. If ``partitions`` is given, other partitions are neither listed nor opened."""
        version = self.version()
        if version.number == 0:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        selected = version.writes if partitions is None else set(map(str, partitions))
        folders = [
            f"{self.path}/{folder}"
            for partition in selected
            for folder in version.writes.get(partition, [])
        ]
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).select(schema.names).drop(_BUCKET)

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the sorted distinct partition values in ``rows``."""
        return sorted(
            value for (value,) in rows.select(self.partition_by).distinct().collect()
        )

    def append(self, rows: DataFrame, marks: CommitMarkers | None = None) -> None:
        """Append rows without rewriting existing data."""
        self.replace_partitions(rows, [], marks)

    def append_new(self, rows: DataFrame) -> None:
        """Idempotently append the distinct rows that are not already in the table."""
        deduped = rows.distinct()
        self.append(
            skew_join(deduped, self.read(), rows.columns, "left_anti")
            if self.exists()
            else deduped
        )

    def replace(self, rows: DataFrame, marks: CommitMarkers | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self.replace_partitions(rows, self.version().writes, marks)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable, marks: CommitMarkers | None = None
    ) -> None:
        """Drop the given partitions and append ``rows``. Raises ``FileExistsError`` on a concurrent commit."""
        current = self.version()
        replaced = set(map(str, partitions))
        writes = {
            partition: folders
            for partition, folders in current.writes.items()
            if partition not in replaced
        }
        if writes and _column_types(
            StructType.fromJson(current.schema)
        ) != _column_types(rows.schema):
            raise ValueError(
                f"{rows.schema.simpleString()} does not match the columns of {self.path}"
            )
        schema = current.schema if writes else rows.schema.jsonValue()
        writes |= {
            partition: [*writes.get(partition, []), folder]
            for partition, folder in self._write(rows).items()
        }
        new_version = TableVersion(
            current.number + 1, schema, writes, {**current.marks, **(marks or {})}
        )
        self._versions.publish(str(new_version.number), json.dumps(asdict(new_version)))
        self._known = new_version

    def unused_paths(self) -> list[str]:
        """Return the directories of overwritten or uncommitted writes. Deleting them is left to a retention job."""
        active = {
            folder for folders in self.version().writes.values() for folder in folders
        }
        active_parents = {folder.partition("/")[0] for folder in active} - active
        writes = {
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith(_WRITE_PREFIX)
        }
        partition_dirs = {
            f"{write}/{name}"
            for write in active_parents
            for name in self._partition_folders(write)
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted((writes - active_parents | partition_dirs) - active)
        ]

    def _partition_folders(self, write_dir: str) -> list[str]:
        return Folder(self.spark, f"{self.path}/{write_dir}").names()

    def _write(self, rows: DataFrame) -> dict[str, str]:
        folder = _WRITE_PREFIX + uuid4().hex
        output_df = (
            rows.hint("rebalance", self.partition_by)
            if self.partition_by and self.regroup
            else rows
        )
        output_df.write.parquet(f"{self.path}/{folder}", partitionBy=self.partition_by)
        if not self.partition_by:
            return {"": folder}
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in self._partition_folders(folder)
        }


class KeyedTable(Table):
    """A table with one row per key, hash-partitioned by key so that a merge rewrites only the affected buckets.

    Until the first merge, reads return ``initial`` (duplicates included) to avoid copying data only to rewrite it.
    The bucket count is the session's shuffle partition count when the table was populated, capped at 1,024.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        initial: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, path, _BUCKET)
        self.keys = list(keys)
        self.initial = initial

    def exists(self) -> bool:
        """Return whether bucketed data has been committed. Data written to this path in other ways does not count."""
        return self.mark("buckets") is not None

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        return (
            super().read(partitions)
            if self.initial is None or self.exists()
            else self.initial
        )

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return the current rows matching the keys in ``wanted``, which is evaluated twice."""
        existing = self.read(
            self.partitions_of(self._bucketed(wanted, self.mark("buckets")))
        )
        return skew_join(existing, wanted.select(self.keys), self.keys, "left_semi")

    def replace(self, rows: DataFrame, marks: CommitMarkers | None = None) -> None:
        buckets = min(get_shuffle_partitions(self.spark), _MAX_BUCKETS)
        super().replace(
            self._bucketed(rows, buckets), {**(marks or {}), "buckets": buckets}
        )

    def merge(
        self,
        changes: DataFrame,
        delete_when: Column | None = None,
        marks: CommitMarkers | None = None,
    ) -> None:
        """Upsert ``changes`` (one row per key), deleting the keys for which ``delete_when`` is true."""
        is_upsert = ~F.lit(delete_when).eqNullSafe(True)

        def upsert(delta: DataFrame, rows: DataFrame) -> DataFrame:
            return skew_join(
                rows, delta.select(self.keys), self.keys, "left_anti"
            ).unionByName(delta.filter(is_upsert))

        if self.initial is None and not self.exists():
            self.replace(changes.filter(is_upsert), marks)
            return
        with computed(changes) as delta:
            if buckets := self.mark("buckets"):
                affected = self.partitions_of(self._bucketed(delta, buckets))
                self.replace_partitions(
                    self._bucketed(upsert(delta, self.read(affected)), buckets),
                    affected,
                    marks,
                )
            else:
                self.replace(
                    upsert(delta, self.initial.dropDuplicates(self.keys)), marks
                )

    def _bucketed(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.withColumn(_BUCKET, F.pmod(F.xxhash64(*self.keys), buckets))


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table at ``path``."""
    return Table(spark, path).read()


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
