"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Maps each DataFrame materialized by this process to its scratch directory.
_OWNED_SCRATCH_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(Path(_get_process_temp_dir().name).as_uri())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory. All paths for an application share the same parent."""
    return f"{get_checkpoint_dir(spark)}/fleetlens-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to Parquet and reading it back.

    Parquet is preferred to ``checkpoint()`` because it is columnar and has accurate size statistics. A checkpoint keeps
    the size *estimate* of its plan, which misleads join planning and grows without bound in iterative jobs.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _OWNED_SCRATCH_DIRS[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _OWNED_SCRATCH_DIRS.pop(df, None):
            spark = df.sparkSession
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
            path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(path, True)


def materialize_iteration(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the current iteration's result and release the previous one."""
    materialized_df = materialize(rows)
    release_materialized(previous_df)
    return materialized_df


@contextmanager
def computed(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within the block, giving the planner accurate size statistics and preserving lineage."""
    # This coalesce keeps all partitions but drops the sort order, as Spark 4.1 fails to cache a sorted micro-batch.
    cached_df = rows.coalesce(2**31 - 1).persist()
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection.

    Use this for steps that materialize their results, since their shuffle output is never reused.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, original_value)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, created on first use and deleted at exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="fleetlens-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir
