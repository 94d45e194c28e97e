"""Anonymized usage statistics for publication as open data."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import usage
from fleetlens.operators.anonymity import coarsen
from fleetlens.policy import USAGE, UsagePolicy
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.scratch import new_scratch_path
from fleetlens.sources.tables import store

# Quasi-identifiers in priority order: the last one is suppressed first.
PUBLIC_LABELS = ["version", "platform", "arch", "release_group"]


def usage_public_release(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: UsagePolicy = USAGE,
    least: int = 5,
) -> DataFrame:
    """Publish active install counts by release and system, generalizing rare groups for k-anonymity (k = ``least``)."""
    tables = ParquetSource(spark, data_dir)
    grouped = usage.active_installs(tables["installs"], policy).groupBy(
        "app_build", "os_platform", "os_release", "os_arch"
    )
    labelled_df = usage.with_os_release_group(
        usage.normalize_build_version(grouped.count(), tables["build_aliases"], policy)
    )
    counts_df = labelled_df.selectExpr(
        "*", "coalesce(os_arch, 'null') AS arch", "count AS user_count"
    )
    anonymized_df = coarsen(counts_df, PUBLIC_LABELS, "user_count", least)
    if not anonymized_df.filter(f"user_count < {least}").isEmpty():
        raise RuntimeError(
            f"a row describes fewer than {least} installs, so nothing has been published"
        )
    return store(anonymized_df, output or new_scratch_path(spark, "public-release"))
