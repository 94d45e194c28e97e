"""Graph algorithms over an edge DataFrame with ``source`` and ``target`` columns.

Each iteration contracts components and paths by a constant factor rather than traversing one edge at a time, so the
number of iterations is logarithmic in path length. Loops materialize intermediate results and have no iteration limit.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.rows import block_join, skew_join
from fleetlens.sources.scratch import (
    materialize,
    materialize_iteration,
    release_materialized,
)

# Number of PageRank iterations to run before materializing the values and checking convergence.
PASSES_PER_CHECK = 5
_MAX_PATH_LENGTH = 2**31 - 1


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign an arbitrary ``component`` label to each ``node`` linked to another node, ignoring edge direction.

    Each iteration relabels every node with the minimum among itself and its neighbours, until no edges remain. The
    first iteration orders by id, which collapses stars centred on their smallest node. Later ones order by a reseeded
    hash, so that no node numbering triggers worst-case performance (randomised contraction).
    """
    mappings = []
    remaining_edges = materialize(_to_undirected(edges))
    while not remaining_edges.isEmpty():
        neighbours = remaining_edges.selectExpr(
            "stack(2, source, target, target, source) AS (node, other)"
        )
        candidates = neighbours.selectExpr(
            "node", "explode(array(node, other)) AS other"
        )
        sort_key = (
            F.xxhash64(F.lit(len(mappings)), "other") if mappings else F.col("other")
        )
        mapping = materialize(
            candidates.groupBy("node").agg(
                F.min_by("other", sort_key).alias("component")
            )
        )
        mappings.append(mapping)
        relabelled = _relabel_nodes(
            _relabel_nodes(remaining_edges, "source", mapping), "target", mapping
        )
        remaining_edges = materialize_iteration(
            remaining_edges, _to_undirected(relabelled)
        )
    components = mappings[-1] if mappings else remaining_edges.toDF("node", "component")
    for prev_mapping in reversed(mappings[:-1]):
        components = _relabel_nodes(prev_mapping, "component", components)
    components = materialize(components)
    release_materialized(remaining_edges, *mappings)
    return components


def shortest_distances(edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from each ``source`` to each reachable ``target`` (itself only via a cycle)."""
    one_hop = edges.withColumn("distance", F.lit(1))
    # Only nodes with outgoing edges can be intermediate nodes. Leaves are numerous, so add them once at the end.
    paths = materialize(
        skew_join(
            one_hop,
            edges.selectExpr("source AS target").distinct(),
            ["target"],
            "left_semi",
        )
    )
    for max_distance in (2**iteration for iteration in count()):
        frontier = paths.filter(F.col("distance") == max_distance)
        if frontier.isEmpty():
            break
        paths = materialize_iteration(
            paths, _keep_shortest_paths(paths.unionByName(_join_paths(frontier, paths)))
        )
    return _keep_shortest_paths(one_hop.unionByName(_join_paths(paths, one_hop)))


def longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the ``length`` of the longest path from each ``node`` in the graph, or null if it can reach a cycle.

    A node's length is the maximum of its terms, where a term is a ``weight`` plus the length of node ``via``, if set.
    Nodes with at most one unresolved term are substituted into the others, which never adds an unresolved term. In an
    acyclic graph every iteration resolves at least one node, so the loop stops when an iteration resolves none.
    """
    base_terms = edges.selectExpr(
        "explode(array(source, target)) AS node", "NULL AS via", "0L AS weight"
    ).distinct()
    terms = materialize(
        edges.selectExpr("source AS node", "target AS via", "1L AS weight").unionByName(
            base_terms
        )
    )
    prev_unresolved_count = None
    while True:
        unresolved = terms.filter("via IS NOT NULL").groupBy("node").count()
        unresolved_count = unresolved.count()
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
        substitutable_terms = skew_join(
            terms, unresolved.filter("count > 1"), ["node"], "left_anti"
        )
        terms = materialize_iteration(
            terms, _substitute_terms(terms, substitutable_terms)
        )
    return terms.groupBy("node").agg(
        F.when(F.count("via") == 0, F.max("weight")).cast("int").alias("length")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` and ``in_degree`` of each ``node``; dangling nodes distribute rank uniformly.

    The scores are proportional to the solution of ``x(target) = 1 + sum(damping * x(source) / out_degree(source))``,
    which avoids a global sum per iteration and defers dangling nodes to the end. Each iteration joins the edges to one
    value per node, and contributions to hubs are partially aggregated in each task. Iteration stops once no value's
    relative change since the last convergence check exceeds ``tolerance``.
    """
    out_degrees = edges.groupBy("source").count()
    base_ranks = materialize(out_degrees.selectExpr("source", "1D AS value"))
    weighted_edges = materialize(
        skew_join(edges, out_degrees, ["source"]).withColumn(
            "share", damping / F.col("count")
        )
    )
    internal_edges = materialize(
        skew_join(
            weighted_edges,
            base_ranks.selectExpr("source AS target"),
            ["target"],
            "left_semi",
        )
    )

    def propagate(ranks: DataFrame, links: DataFrame) -> DataFrame:
        return skew_join(links, ranks, ["source"]).selectExpr(
            "target AS source", "share * value AS value"
        )

    ranks, max_delta = base_ranks, 1.0
    while max_delta > tolerance:
        prev_ranks = ranks
        for _ in range(PASSES_PER_CHECK):
            ranks = (
                propagate(ranks, internal_edges)
                .unionByName(base_ranks)
                .groupBy("source")
                .agg(F.sum("value").alias("value"))
            )
        ranks = materialize(ranks)
        comparison = ranks.join(
            prev_ranks.withColumnRenamed("value", "before"), "source"
        )
        max_delta = comparison.selectExpr(
            "zeroifnull(max(1 - before / value))"
        ).first()[0]
        if prev_ranks is not base_ranks:
            release_materialized(prev_ranks)
    contributions = propagate(ranks, weighted_edges).unionByName(
        base_ranks.select("source"), allowMissingColumns=True
    )
    by_node = contributions.groupBy(F.col("source").alias("node"))
    raw_ranks = materialize(
        by_node.agg(
            F.expr("count(value) in_degree"), F.expr("1 + zeroifnull(sum(value)) value")
        )
    )
    return raw_ranks.select(
        "node",
        "in_degree",
        (F.col("value") / raw_ranks.agg(F.sum("value")).scalar()).alias("score"),
    )


def _substitute_terms(terms: DataFrame, definitions: DataFrame) -> DataFrame:
    """Replace each ``via`` with its definitions, if any, summing weights along each path and keeping the maximum."""
    next_terms = definitions.selectExpr(
        "node AS via", "via AS next_via", "weight AS next_weight"
    )
    joined = skew_join(terms.filter("via IS NOT NULL"), next_terms, ["via"], "left")
    # Weights on a cycle double every iteration. Cap them to avoid overflow while other paths are still resolving.
    weight = F.least(
        F.col("weight") + F.zeroifnull("next_weight"), F.lit(_MAX_PATH_LENGTH)
    )
    expanded = joined.select(
        "node",
        F.expr("IF(next_weight IS NULL, via, next_via) AS via"),
        weight.alias("weight"),
    )
    grouped = expanded.unionByName(terms.filter("via IS NULL")).groupBy("node", "via")
    return grouped.agg(F.max("weight").alias("weight"))


def _to_undirected(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return ordered.filter("source != target").distinct()


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    joined = skew_join(df, mapping.toDF(node_col, "new_name"), [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("new_name", node_col)).drop(
        "new_name"
    )


def _join_paths(left: DataFrame, right: DataFrame) -> DataFrame:
    next_paths = right.selectExpr(
        "source AS target", "target AS next_target", "distance AS next_distance"
    )
    joined = block_join(left, next_paths, ["target"])
    return joined.selectExpr(
        "source", "next_target AS target", "distance + next_distance AS distance"
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("source", "target").agg(F.min("distance").alias("distance"))
