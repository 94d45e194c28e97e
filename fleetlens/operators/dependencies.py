"""Repository dependency extraction and dependency graph metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.blobs import decode_base64_text
from fleetlens.functions.package_json import parse_dependencies
from fleetlens.operators.graphs import (
    longest_path_lengths,
    page_rank,
    shortest_distances,
)
from fleetlens.operators.modules import with_module_repo
from fleetlens.operators.rows import block_join, skew_join
from fleetlens.policy import EcosystemNames
from fleetlens.sources.scratch import materialize


def extract_declarations(repo_files: DataFrame) -> DataFrame:
    """``repo, section, package, spec`` for each entry of every readable package.json, once."""
    entries = parse_dependencies(decode_base64_text("content"))
    parsed = repo_files.filter("path = 'package.json'").select(
        "repo", entries.alias("entries")
    )
    return parsed.select("repo", F.inline("entries")).distinct()


def build_inventory(repo_files: DataFrame) -> DataFrame:
    """Return every declared version range, with repository counts per package and per package and range."""
    declarations = materialize(
        extract_declarations(repo_files).filter("spec IS NOT NULL")
    )
    result = declarations
    for name, keys in {
        "package_repos": ["package"],
        "spec_repos": ["package", "spec"],
    }.items():
        result = skew_join(
            result,
            declarations.groupBy(keys).agg(F.count_distinct("repo").alias(name)),
            keys,
        )
    return result


def build_dependency_graph(repo_files: DataFrame, names: EcosystemNames) -> DataFrame:
    """Materialize the edges from each repository's package (``source``) to its runtime dependencies (``target``)."""
    edges = _with_package_name(
        extract_declarations(repo_files).filter("section = 'dependencies'"),
        names,
        "source",
    )
    return materialize(edges.selectExpr("source", "package AS target"))


def blast_radius(
    edges: DataFrame, module_users: DataFrame, names: EcosystemNames
) -> DataFrame:
    """Count the repositories and module users that a bad release of each dependency would affect.

    A library is a package with both dependencies and dependents. All transitive dependencies of a repository come
    through its libraries, so repositories with the same libraries are first grouped into one weighted *family*. The
    transitive closure is computed from the libraries only and joined to the families, which avoids producing a row
    per repository and package.
    """
    libraries = materialize(edges.select("target").intersect(edges.select("source")))
    edges_to_libs = materialize(skew_join(edges, libraries, ["target"], "left_semi"))
    members = materialize(
        edges_to_libs.groupBy("source").agg(
            F.to_json(_set_digest("target")).alias("family")
        )
    )
    families = materialize(
        members.groupBy("family").agg(
            F.min("source").alias("source"), F.count("*").alias("weight")
        )
    )
    edges_from_libs = materialize(
        skew_join(edges, libraries.toDF("source"), ["source"], "left_semi")
    )
    family_edges = skew_join(edges_to_libs, families, ["source"]).selectExpr(
        "family", "weight", "target AS source"
    )
    paths = block_join(
        materialize(family_edges),
        materialize(shortest_distances(edges_from_libs)),
        ["source"],
    )
    indirect = materialize(
        paths.groupBy("family", "weight", "target").agg(
            (F.min("distance") + 1).alias("distance")
        )
    )

    # Family members that depend on a package directly are at distance 1, regardless of any transitive path.
    direct = (
        skew_join(edges, members, ["source"], "left")
        .groupBy("family", "target")
        .agg(F.count("*").alias("direct"))
    )
    by_family = direct.join(indirect, ["family", "target"], "full").fillna(
        0, ["direct"]
    )
    repo_counts = by_family.groupBy(F.col("target").alias("package")).agg(
        F.sum("direct").alias("direct_repos"),
        F.sum(F.greatest("direct", "weight")).alias("reached_repos"),
        F.expr("max(IF(weight > direct, distance, 1)) AS max_distance"),
    )
    usage = materialize(
        _with_package_name(
            with_module_repo(module_users, names), names, "source"
        ).select("user_id", "source")
    )
    family_usage = (
        skew_join(usage, members, ["source"]).select("user_id", "family").distinct()
    )
    dependents = edges.selectExpr("target AS package", "source").union(
        indirect.select("target", "family")
    )
    return repo_counts.join(
        _count_affected_users(dependents, usage.union(family_usage)), "package", "left"
    ).fillna(0, ["user_count"])


def rollout_waves(
    edges: DataFrame, repos: DataFrame, names: EcosystemNames
) -> DataFrame:
    """Assign each listed repository a rollout wave in topological order, or null if it can reach a cycle."""
    repo_nodes = _with_package_name(repos.select("repo").distinct(), names, "node")
    internal_edges = edges
    for endpoint in ("source", "target"):
        internal_edges = skew_join(
            internal_edges,
            repo_nodes.selectExpr(f"node AS {endpoint}"),
            [endpoint],
            "left_semi",
        )
    internal_edges = materialize(internal_edges)
    out_degrees = internal_edges.groupBy(F.col("source").alias("node")).count()
    joined = repo_nodes.join(out_degrees, "node", "left").join(
        longest_path_lengths(internal_edges), "node", "left"
    )
    return joined.selectExpr(
        "repo", "coalesce(count, 0) AS needs", "IF(count IS NULL, 0, length) AS wave"
    )


def package_rank(edges: DataFrame) -> DataFrame:
    """Return each package's direct dependent count and PageRank, with rank flowing from dependents to dependencies."""
    return page_rank(edges).toDF("package", "dependents", "score")


def _count_affected_users(dependents: DataFrame, usage: DataFrame) -> DataFrame:
    """Return each package's ``user_count``: the distinct users of any ``source`` that depends on it.

    To limit join fan-out, users with the same sources are first collapsed into one weighted representative, and
    packages with the same in-use sources into one representative package.
    """
    affected_usage = materialize(
        skew_join(
            usage, dependents.select("source").distinct(), ["source"], "left_semi"
        )
    )
    used_dependents = materialize(
        skew_join(
            dependents,
            affected_usage.select("source").distinct(),
            ["source"],
            "left_semi",
        )
    )
    digest = _set_digest("source").alias("sources")
    packages = used_dependents.groupBy("package").agg(digest)
    users = affected_usage.groupBy("user_id").agg(digest)
    package_groups = packages.groupBy("sources").agg(F.min("package").alias("package"))
    user_groups = users.groupBy("sources").agg(
        F.min("user_id").alias("user_id"), F.count("*").alias("weight")
    )
    pairs = block_join(
        materialize(
            skew_join(affected_usage, user_groups.drop("sources"), ["user_id"])
        ),
        materialize(
            skew_join(used_dependents, package_groups, ["package"]).drop("package")
        ),
        ["source"],
    )
    counts = (
        pairs.drop("source")
        .distinct()
        .groupBy("sources")
        .agg(F.sum("weight").alias("user_count"))
    )
    return skew_join(packages, counts, ["sources"]).drop("sources")


def _set_digest(column: str) -> Column:
    """Hash a set of distinct values to 128 bits. Unlike a collected list, partial aggregates stay fixed-size."""
    return F.struct(*(F.bit_xor(F.xxhash64(F.lit(seed), column)) for seed in (1, 2)))


def _with_package_name(
    df: DataFrame, names: EcosystemNames, output_col: str
) -> DataFrame:
    return df.withColumn(output_col, F.concat(F.lit(names.package_scope), "repo"))
