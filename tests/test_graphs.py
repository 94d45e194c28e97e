import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import graphs
from fleetlens.sources.scratch import materialize
from tests import plain_graphs
from tests.support import bag


def mixed_graph() -> set[tuple[int, int]]:
    """Return edges forming a long chain, a star, a random DAG, a cycle with paths in and out, and self-loops."""
    rng = random.Random(3)
    chain = set(pairwise(range(1000, 1150)))
    star = {(leaf, 299) for leaf in range(200, 299)}
    dag = {tuple(sorted(rng.sample(range(14), 2))) for _ in range(30)}
    cycle = {
        (50, 51),
        (51, 52),
        (52, 50),
        (49, 50),
        (48, 49),
        (48, 3),
        (52, 53),
        (60, 60),
        (61, 60),
        (70, 70),
    }
    return chain | star | dag | cycle


@pytest.fixture(scope="module")
def edges(spark):
    return materialize(
        spark.createDataFrame(sorted(mixed_graph()), "source long, target long")
    )


def test_connected_components(edges):
    components = (
        graphs.connected_components(edges)
        .groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    )
    assert bag(sorted(nodes) for _, nodes in components) == bag(
        map(sorted, plain_graphs.components(mixed_graph()))
    )


def test_shortest_distances(edges):
    expected = [
        (*pair, distance)
        for pair, distance in plain_graphs.distances(mixed_graph()).items()
    ]
    assert bag(graphs.shortest_distances(edges)) == bag(expected)


def test_longest_path_lengths(edges):
    assert bag(graphs.longest_path_lengths(edges)) == bag(
        plain_graphs.longest_chains(mixed_graph()).items()
    )


def test_page_rank(edges):
    scores = {row.node: row.score for row in graphs.page_rank(edges).collect()}
    assert scores == pytest.approx(plain_graphs.page_rank(mixed_graph()), rel=1e-8)


def test_page_rank_on_dense_graph(spark):
    rng = random.Random(4)
    dense_graph = {(rng.randrange(40), rng.randrange(40)) for _ in range(800)}
    edges = spark.createDataFrame(sorted(dense_graph), "source long, target long")
    scores = {
        row.node: row.score
        for row in graphs.page_rank(edges, damping=0.5, tolerance=1e-4).collect()
    }
    assert scores == pytest.approx(
        plain_graphs.page_rank(dense_graph, damping=0.5), rel=1e-4
    )
