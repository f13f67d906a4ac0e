"""Test graph algorithms against brute-force implementations and on worst-case topologies."""

import random

import pytest

from tallygraph import scratch
from tallygraph.operators.graph import adjacency, centrality, paths, structure
from tallygraph.operators.graph.messaging import Graph
from tallygraph.plans import graph
from tests import brute_force
from tests.support import assert_same_rows, create_dataframe, query, collect_sorted_rows

DIAMOND_WITH_TAIL_EDGES = [
    (1, 2),
    (1, 3),
    (2, 1),
    (2, 4),
    (3, 1),
    (3, 4),
    (4, 2),
    (4, 3),
    (4, 5),
    (5, 4),
]


@pytest.fixture
def writes(monkeypatch):
    """Record the intermediate tables written during the test."""
    saved_tables, original_save = [], scratch.save

    def save_and_record(df, **metrics):
        saved_tables.append(original_save(df, **metrics))
        return saved_tables[-1]

    monkeypatch.setattr(scratch, "save", save_and_record)
    return saved_tables


@pytest.fixture
def senders(monkeypatch):
    """Record the row count of each DataFrame passed to ``Graph.send`` during the test."""
    row_counts, original_send = [], Graph.send
    monkeypatch.setattr(
        Graph,
        "send",
        lambda self, state: row_counts.append(state.count())
        or original_send(self, state),
    )
    return row_counts


@pytest.mark.parametrize(
    ("source", "target", "max_depth", "verdict"),
    [
        (1, 4, 10, (True, 2, 2)),
        (1, 5, 3, (True, 3, 1)),
        (1, 5, 2, (False, None, 0)),
        (1, 6, 10, (False, None, 0)),
        (6, 1, 10, (False, None, 0)),
        (1, 1, 10, (True, 0, 0)),
        (6, 6, 10, (True, 0, 0)),
    ],
)
def test_separation(spark, source, target, max_depth, verdict):
    result = paths.separation(
        create_dataframe(spark, DIAMOND_WITH_TAIL_EDGES, "edges"),
        source,
        target,
        max_depth,
    )
    assert_same_rows(result, [(source, target, *verdict)])


def test_bfs_stops_at_target(spark):
    chain = create_dataframe(spark, [(n, n + 1) for n in range(9)], "edges")
    levels = paths.bfs_levels_to_target(chain, source=0, target=2)
    assert [[row.node_id for row in level.collect()] for level in levels] == [
        [0],
        [1],
        [2],
    ]


def test_bfs_sends_only_from_frontier_and_stops_when_it_is_empty(spark, senders):
    paths.distances(create_dataframe(spark, DIAMOND_WITH_TAIL_EDGES, "edges"), 1)
    assert senders == [1, 2, 1, 1]


def test_core_numbers_recompute_only_neighbors_of_changed_nodes(spark, senders):
    edges = [(n, (n + 1) % 500) for n in range(500)] + [
        (0, 600),
        (600, 601),
        (601, 602),
        (602, 603),
    ]
    assert (
        structure.core_numbers(create_dataframe(spark, edges, "edges"))
        .filter("core_number = 1")
        .count()
        == 4
    )
    assert senders[0] == 504 and max(senders[1:]) <= 2


@pytest.mark.parametrize("seed", range(3))
def test_distances_match_reference_bfs(spark, crowded, seed):
    rng = random.Random(seed)
    edges = [(rng.choice([0, *range(60)]), rng.randrange(60)) for _ in range(90)]
    actual = paths.distances(
        create_dataframe(spark, edges, "edges"), 0, max_depth=7
    ).drop("arrivals")
    assert_same_rows(
        actual,
        brute_force.distances(brute_force.build_directed_graph(edges), 0, 7).items(),
    )


@pytest.mark.parametrize(("target", "chain"), [(5, [1, 2, 4, 5]), (1, [1]), (6, [])])
def test_shortest_path_breaks_ties_by_lowest_predecessor(spark, target, chain):
    assert_same_rows(
        paths.find_shortest_path(
            create_dataframe(spark, DIAMOND_WITH_TAIL_EDGES, "edges"), 1, target
        ),
        enumerate(chain),
    )


def test_hub_with_only_self_loops_reaches_no_nodes(spark):
    actual = paths.hub_closeness(
        create_dataframe(spark, [(1, 1), (1, 1), (2, 3)], "edges"), n_hubs=10
    )
    assert_same_rows(actual, [(1, 2, 0, None, None), (2, 1, 1, 1.0, 1)])


def test_connected_components_converge_quickly_on_long_chain(spark, writes):
    edges = create_dataframe(spark, [(n + 1, n) for n in range(-5, 3000)], "edges")
    assert_same_rows(
        structure.connected_components(edges), [(n, -5, 3006) for n in range(-5, 3001)]
    )
    assert len(writes) < 25


def test_core_numbers_match_reference_peeling(spark, tables):
    expected = brute_force.core_numbers(
        brute_force.build_undirected_graph(query(tables, "FROM edges"))
    )
    assert_same_rows(graph.core_numbers(spark, tables), expected.items())


def test_core_numbers_converge_quickly_on_long_tail_and_preserve_cycle(
    spark, monkeypatch
):
    calls = []
    original_h_indexes = structure._h_indexes
    monkeypatch.setattr(
        structure,
        "_h_indexes",
        lambda *args: calls.append(None) or original_h_indexes(*args),
    )
    cycle = [(n, (n + 1) % 300) for n in range(300)]
    tail = [(0, 1000), *((n, n + 1) for n in range(1000, 2000))]
    triangle_strip = [(n, n + offset) for n in range(3000, 3200) for offset in (1, 2)]
    actual = structure.core_numbers(
        create_dataframe(spark, cycle + tail + triangle_strip, "edges"), patience=5
    )
    assert_same_rows(
        actual,
        brute_force.core_numbers(
            brute_force.build_undirected_graph(cycle + tail + triangle_strip)
        ).items(),
    )
    # The triangle strip converges from both ends in 100 iterations. Peeling the tail node by node would take 1000.
    assert len(calls) < 110


def test_betweenness_from_all_sources_is_exact(spark, crowded):
    edges = (
        DIAMOND_WITH_TAIL_EDGES
        + [(n, n + 1) for n in range(5, 10)]
        + [(20, 21), (21, 22), (30, 30), (None, 1)]
    )
    actual = centrality.sampled_betweenness(
        create_dataframe(spark, edges, "edges"), max_depth=4
    )
    assert_same_rows(
        actual,
        brute_force.betweenness(
            brute_force.build_undirected_graph(edges), max_depth=4
        ).items(),
    )


@pytest.mark.parametrize("n_leaves", [49, 249])
def test_betweenness_finds_star_center_among_many_small_components(spark, n_leaves):
    edges = [(0, leaf) for leaf in range(1, n_leaves + 1)] + [
        (n, n + 1) for n in range(n_leaves + 1, 10_000, 2)
    ]
    actual = centrality.sampled_betweenness(
        create_dataframe(spark, edges, "edges")
    ).filter("approx_betweenness > 0")
    assert dict(collect_sorted_rows(actual)) == pytest.approx(
        {0: n_leaves * (n_leaves - 1) / (10_000 * 9_999)}, rel=0.02
    )


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_pagerank_matches_power_iteration(spark, iterations):
    edges = [(0, 1), (0, 1), (0, 2), (1, 1), (1, 3), (2, 0)]
    ranks = [0.25] * 4
    for _ in range(iterations):
        contributions = [
            (dst, ranks[src] / sum(other_src == src for other_src, _ in edges))
            for src, dst in edges
        ]
        ranks = [
            0.15 / 4
            + 0.85 * (ranks[3] / 4 + sum(c for dst, c in contributions if dst == node))
            for node in range(4)
        ]
    assert_same_rows(
        centrality.pagerank(create_dataframe(spark, edges, "edges"), iterations),
        enumerate(ranks),
    )


def test_adjacency_lists_are_merged_and_paginated(spark, crowded):
    adjacency_lists = [
        (1, [9, 2, 2]),
        (2, []),
        (1, []),
        (1, [1, 2]),
        (2, []),
        (3, [4, 3]),
    ]
    pages = adjacency.paginate_adjacency_lists(
        create_dataframe(spark, adjacency_lists, "node_id long, neighbors array<long>"),
        page_size=2,
    )
    assert_same_rows(
        pages, [(1, 0, [1, 2]), (1, 1, [2, 2]), (1, 2, [9]), (2, 0, []), (3, 0, [3, 4])]
    )


def test_bfs_leaves_no_cached_dataframes(spark):
    paths.distances(
        create_dataframe(spark, DIAMOND_WITH_TAIL_EDGES, "edges"), 1
    ).collect()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
