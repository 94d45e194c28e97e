"""A content-addressed store that deduplicates file contents, so one intact copy can restore all corrupt copies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.blobs import as_text, blob_sha, decoded_bytes
from fleetlens.functions.text import first_label
from fleetlens.operators.rows import skew_join, with_expensive_columns
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.scratch import new_scratch_path
from fleetlens.sources.tables import KeyedTable, Table


class BlobStore:
    """Stores verified ``blobs`` by hash, an ``index`` mapping each file to its hash, and the ``lost`` files to refetch."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.blobs = Table(spark, f"{base_path}/blobs")
        self.index = KeyedTable(spark, f"{base_path}/index", ["repo", "path"])
        self.lost = Table(spark, f"{base_path}/lost")

    def load(self, files: DataFrame) -> None:
        """Ingest exported files. A file is intact if its base64-decoded content matches its hash.

        Blobs are written before the index references them, and each step adds only new data, so loads are idempotent.
        """
        decoded = with_expensive_columns(files, {"data": decoded_bytes("content")})
        validated = decoded.withColumn(
            "is_intact", blob_sha(F.col("data")).eqNullSafe(F.col("sha"))
        )
        contents = validated.filter("is_intact").select("sha", "data").distinct()
        if self.blobs.exists():
            contents = contents.join(self.blobs.read(), "sha", "left_anti")
        self.blobs.append(contents.withColumn("text", as_text(F.col("data"))))
        index_entries = validated.select("repo", "path", "sha", "is_intact").distinct()
        self.index.merge(
            index_entries.subtract(self.index.read())
            if self.index.exists()
            else index_entries
        )
        self.lost.replace(
            skew_join(self.index.read(), self.blobs.read(), ["sha"], "left_anti").drop(
                "is_intact"
            )
        )

    def files(self) -> DataFrame:
        """Return every file with its content as ``data`` (bytes) and ``text``, which are null only if its blob is missing."""
        return skew_join(self.index.read(), self.blobs.read(), ["sha"], "left")

    def summary(self) -> DataFrame:
        """Return each hash's total and intact file counts and its status: intact, restored or lost."""
        counts = [
            F.count("*").alias("file_count"),
            F.count_if("is_intact").alias("intact_count"),
        ]
        status = first_label(
            {"lost": F.isnull("data"), "intact": F.expr("intact_count = file_count")},
            "restored",
        )
        byte_count = F.octet_length("data").cast("long").alias("byte_count")
        blob_stats = (
            self.index.read()
            .groupBy("sha")
            .agg(*counts)
            .join(self.blobs.read(), "sha", "left")
        )
        return blob_stats.select(
            "sha",
            status.alias("status"),
            "file_count",
            "intact_count",
            byte_count,
            "text",
        )


def repo_blob_store_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the exported files into the blob store and return a summary per hash."""
    store = BlobStore(spark, output or new_scratch_path(spark, "blob-store"))
    store.load(ParquetSource(spark, data_dir)["repo_files"])
    return store.summary()
