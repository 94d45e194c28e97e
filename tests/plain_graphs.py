"""Reference implementations of the graph algorithms, operating on a set of (source, target) edges."""

from collections import defaultdict

import numpy as np


def successors(edges) -> dict:
    graph = {node: set() for edge in edges for node in edge}
    for source, target in edges:
        graph[source].add(target)
    return graph


def distances(edges) -> dict:
    graph, lengths = successors(edges), {}
    for source, frontier in graph.items():
        distance = 1
        while frontier:
            lengths.update({(source, target): distance for target in frontier})
            frontier = {
                neighbor
                for node in frontier
                for neighbor in graph[node]
                if (source, neighbor) not in lengths
            }
            distance += 1
    return lengths


def components(edges) -> set[frozenset]:
    undirected_edges = {
        pair for edge in edges if edge[0] != edge[1] for pair in (edge, edge[::-1])
    }
    reachable = defaultdict(set)
    for source, target in distances(undirected_edges):
        reachable[source].add(target)
    return set(map(frozenset, reachable.values()))


def longest_chains(edges) -> dict:
    graph, lengths = successors(edges), {}
    while ready := [
        node
        for node, targets in graph.items()
        if node not in lengths and targets <= lengths.keys()
    ]:
        lengths.update(
            {
                node: max((lengths[target] + 1 for target in graph[node]), default=0)
                for node in ready
            }
        )
    return {node: lengths.get(node) for node in graph}


def page_rank(edges, damping=0.85) -> dict:
    graph = successors(edges)
    n = len(graph)
    transitions = [
        [(node in targets) / len(targets) if targets else 1 / n for node in graph]
        for targets in graph.values()
    ]
    scores = np.linalg.solve(
        np.eye(n) - damping * np.array(transitions).T, np.full(n, (1 - damping) / n)
    )
    return dict(zip(graph, scores, strict=True))
