"""Input tables stored as Parquet."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.schemas import SCHEMAS


class Source(Protocol):
    """Interface for looking up input tables by name. A dictionary of DataFrames satisfies it."""

    def __getitem__(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetSource:
    """A directory with one ``<table>.parquet`` file or subdirectory per input table."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        if not self.folder:
            raise ValueError("a source folder is required")

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str, batch_bytes: int = 2**40) -> DataFrame:
        """Read the table as a file stream, with at most ``batch_bytes`` (or one larger file) per micro-batch."""
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # By default, Spark ignores files more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        # A plain path must be a directory, whereas a glob pattern can also match a single file.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")
