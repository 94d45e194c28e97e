"""Repository dependency analysis and release rollout planning."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import dependencies
from fleetlens.plans.insights.modules import module_users
from fleetlens.policy import NAMES, USAGE, EcosystemNames, UsagePolicy
from fleetlens.sources.parquet import ParquetSource


def dependency_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each repository's declared dependencies and how common each version range is."""
    return dependencies.build_inventory(ParquetSource(spark, data_dir)["repo_files"])


def dependency_blast_radius(
    spark: SparkSession,
    data_dir: str,
    usage_policy: UsagePolicy = USAGE,
    names: EcosystemNames = NAMES,
) -> DataFrame:
    """Report the repositories and active users that a bad release of each package would affect, including transitively."""
    dependency_graph = dependencies.build_dependency_graph(
        ParquetSource(spark, data_dir)["repo_files"], names
    )
    return dependencies.blast_radius(
        dependency_graph, module_users(spark, data_dir, usage_policy), names
    )


def dependency_rollout_waves(
    spark: SparkSession, data_dir: str, names: EcosystemNames = NAMES
) -> DataFrame:
    """Assign repositories to rollout waves, shared libraries first. Those blocked by a dependency cycle get no wave."""
    tables = ParquetSource(spark, data_dir)
    return dependencies.rollout_waves(
        dependencies.build_dependency_graph(tables["repo_files"], names),
        tables["repos"],
        names,
    )


def dependency_rank(
    spark: SparkSession, data_dir: str, names: EcosystemNames = NAMES
) -> DataFrame:
    """Rank packages by how much of the ecosystem depends on them, to identify high-risk version bumps."""
    return dependencies.package_rank(
        dependencies.build_dependency_graph(
            ParquetSource(spark, data_dir)["repo_files"], names
        )
    )
