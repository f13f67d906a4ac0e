"""Brute-force reference implementations of the graph metrics, used to verify the distributed ones."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np

Edges = Iterable[tuple[int | None, int | None]]
Neighbors = dict[int, set[int]]


def build_directed_graph(edges: Edges) -> Neighbors:
    graph: Neighbors = {}
    for src, dst in edges:
        if src is not None and dst is not None:
            graph.setdefault(src, set()).add(dst)
            graph.setdefault(dst, set())
    return graph


def build_undirected_graph(edges: Edges) -> Neighbors:
    non_loop_edges = [(src, dst) for src, dst in edges if src != dst]
    return build_directed_graph(
        non_loop_edges + [edge[::-1] for edge in non_loop_edges]
    )


def distances(
    graph: Neighbors, source: int, max_depth: float = math.inf
) -> dict[int, int]:
    depths, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in graph.get(node, ()) if depths[node] < max_depth else ():
            if neighbor not in depths:
                depths[neighbor] = depths[node] + 1
                queue.append(neighbor)
    return depths


def core_numbers(graph: Neighbors) -> dict[int, int]:
    """Compute the k-core decomposition by repeatedly removing the node with the lowest remaining degree."""
    degrees = {node: len(neighbors) for node, neighbors in graph.items()}
    cores, current_core = {}, 0
    while degrees:
        node = min(degrees, key=degrees.get)
        current_core = cores[node] = max(current_core, degrees.pop(node))
        for neighbor in graph[node] & degrees.keys():
            degrees[neighbor] -= 1
    return cores


def betweenness(graph: Neighbors, max_depth: int = 10) -> dict[int, float]:
    """Compute betweenness centrality from all sources, using powers of the adjacency matrix."""
    nodes = list(graph)
    adjacency = np.array(
        [[other in graph[node] for other in nodes] for node in nodes], dtype=float
    )
    path_counts = np.eye(len(nodes))
    levels = [np.eye(len(nodes), dtype=bool)]
    for _ in range(max_depth):
        frontier_counts = (path_counts * levels[-1]) @ adjacency * (path_counts == 0)
        path_counts = path_counts + frontier_counts
        levels = [*levels, frontier_counts > 0]
    dependency = np.zeros_like(path_counts)
    for depth in range(max_depth, 1, -1):
        dependency += (
            ((1 + dependency) * levels[depth] / np.maximum(path_counts, 1))
            @ adjacency
            * levels[depth - 1]
            * path_counts
        )
    return dict(
        zip(nodes, (dependency.sum(axis=0) / (len(nodes) * (len(nodes) - 1))).tolist())
    )


def link_suggestions(graph: Neighbors, k: int) -> list[tuple]:
    """Return the top ``k`` predicted links per node, scoring every pair with a common neighbor, including hubs."""
    affinities = Counter()
    for neighbors in graph.values():
        pairs = list(combinations(sorted(neighbors), 2))
        closure_rate = (sum(b in graph[a] for a, b in pairs) + 1) / (len(pairs) + 2)
        for pair in pairs:
            affinities[pair] -= math.log1p(-closure_rate)
    candidates_by_node = defaultdict(list)
    for (a, b), total in affinities.items():
        affinity = round(total, 9)
        if b not in graph[a]:
            candidates_by_node[a].append((-affinity, b))
            candidates_by_node[b].append((-affinity, a))
    return [
        (node, rank, candidate, -negated_affinity)
        for node, candidates in candidates_by_node.items()
        for rank, (negated_affinity, candidate) in enumerate(sorted(candidates)[:k], 1)
    ]
