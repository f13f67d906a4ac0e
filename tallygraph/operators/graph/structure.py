"""Structural graph metrics. Graphs are treated as simple and undirected: direction, duplicates and self-loops are ignored."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.operators.graph.edges import (
    add_reverse_edges,
    most_frequent,
    nodes,
    out_degrees,
    to_undirected,
)
from tallygraph.operators.graph.messaging import Graph, iterate
from tallygraph.operators.skew import join_dimension


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return each node's ``n_neighbors``, ``triangles`` and local ``clustering`` coefficient.

    Each edge is oriented toward its higher-degree endpoint. This bounds the out-degree at sqrt(2 * edge count), even for
    hubs, and each triangle is found exactly once, by intersecting the adjacency lists of an edge's endpoints.
    """
    undirected_edges = scratch.materialize(to_undirected(edges))
    degrees = out_degrees(add_reverse_edges(undirected_edges))
    with_degrees = join_dimension(
        join_dimension(undirected_edges, degrees.toDF("src", "src_size"), "src"),
        degrees.toDF("dst", "dst_size"),
        "dst",
    )
    oriented_edges = with_degrees.selectExpr(
        "if(src_size <= dst_size, src, dst) AS low",
        "if(src_size <= dst_size, dst, src) AS up",
    )
    adjacency = oriented_edges.groupBy("low").agg(F.collect_list("up").alias("above"))
    adjacency_pairs = join_dimension(
        adjacency.withColumn("middle", F.explode("above")),
        adjacency.toDF("middle", "above_middle"),
        "middle",
    )
    common_neighbors = adjacency_pairs.select(
        "low", "middle", F.array_intersect("above", "above_middle").alias("highs")
    )
    triangle_nodes = common_neighbors.selectExpr(
        "size(highs) AS n",
        "posexplode(array(low, middle) || highs) AS (corner, node_id)",
    )
    triangles = triangle_nodes.groupBy("node_id").agg(
        F.expr("sum(if(corner < 2, n, 1))").alias("triangles")
    )
    node_stats = degrees.join(triangles, "node_id", "left").fillna({"triangles": 0})
    max_triangles = F.col("degree").cast("double") * (F.col("degree") - 1) / 2
    clustering = F.coalesce(F.try_divide("triangles", max_triangles), F.lit(0.0))
    return node_stats.select(
        "node_id",
        F.col("degree").alias("n_neighbors"),
        "triangles",
        clustering.alias("clustering"),
    )


def connected_components(
    edges: DataFrame, all_nodes: DataFrame | None = None
) -> DataFrame:
    """Return ``node_id, component_id, component_size``, where ``component_id`` is the component's lowest node id.

    ``all_nodes`` must list every node once and may include isolated nodes; it defaults to the edge endpoints.
    Edges are contracted until none remain. The graph shrinks by a roughly constant factor per iteration, so even a
    long path needs only a logarithmic number of iterations, and all but the first few are cheap.
    """
    labels = (nodes(edges) if all_nodes is None else all_nodes).withColumn(
        "leader", F.col("node_id")
    )
    leader_mappings = []
    active_edges = scratch.save(to_undirected(edges), n=F.count("*"))
    while active_edges.measures["n"]:
        leaders = scratch.materialize(
            _choose_leaders(active_edges.rows, seed=len(leader_mappings))
        )
        leader_mappings.append(leaders)
        contracted = join_dimension(
            join_dimension(active_edges.rows, leaders.toDF("src", "a"), "src"),
            leaders.toDF("dst", "b"),
            "dst",
        )
        remaining_edges = scratch.save(
            to_undirected(contracted.select("a", "b").toDF("src", "dst")),
            n=F.count("*"),
        )
        active_edges.discard()
        active_edges = remaining_edges
    labels = scratch.materialize(
        reduce(
            lambda acc, mapping: _resolve_leaders(mapping, acc),
            [*leader_mappings[::-1], labels],
        )
    )
    components = labels.groupBy("leader").agg(
        F.min("node_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return join_dimension(labels, components, "leader").drop("leader")


def _choose_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash within two hops, then apply one round of pointer jumping."""
    min_hash_leader = F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias(
        "leader"
    )
    symmetric_edges = add_reverse_edges(links).toDF("node_id", "neighbor")
    one_hop_leaders = (
        symmetric_edges.withColumn("leader", F.explode(F.array("node_id", "neighbor")))
        .groupBy("node_id")
        .agg(min_hash_leader)
    )
    leaders = (
        join_dimension(
            symmetric_edges, one_hop_leaders.toDF("neighbor", "leader"), "neighbor"
        )
        .groupBy("node_id")
        .agg(min_hash_leader)
    )
    return _resolve_leaders(leaders, leaders)


def _resolve_leaders(leaders: DataFrame, next_leaders: DataFrame) -> DataFrame:
    """Replace each leader with its own leader from ``next_leaders``, leaving unmatched leaders unchanged."""
    joined = join_dimension(
        leaders, next_leaders.toDF("leader", "next"), "leader", "left"
    )
    return joined.select("node_id", F.coalesce("next", "leader").alias("leader"))


def core_numbers(edges: DataFrame, patience: int = 8) -> DataFrame:
    """Return each node's ``core_number``: the largest k for which it belongs to a subgraph of minimum degree k.

    Each estimate starts at the node's degree and is lowered to the h-index of its neighbours' estimates until
    convergence (Montresor, De Pellegrini and Miorandi, 2013). After the first iteration, a node is recomputed only if
    a neighbour's estimate has just dropped below its own. Updates propagate one hop per iteration, so long chains are
    resolved in a separate pass after ``patience`` iterations without convergence. That pass does not help on every
    topology, so the threshold doubles each time it runs.
    """
    with Graph(add_reverse_edges(to_undirected(edges))) as graph:
        state = scratch.save(graph.nodes().toDF("node_id", "estimate"))
        state, n_iterations = (
            _apply_lower_estimates(state, _h_indexes(graph, state.rows, state.rows)),
            1,
        )
        while state.measures["n_changed"]:
            if n_iterations == patience:
                state, patience = (
                    _apply_lower_estimates(
                        state,
                        _find_cascading_decreases(graph, state.rows),
                        keep_changed=True,
                    ),
                    2 * patience,
                )
            state, n_iterations = (
                _apply_lower_estimates(
                    state,
                    _h_indexes(
                        graph, state.rows, _find_affected_nodes(graph, state.rows)
                    ),
                ),
                n_iterations + 1,
            )
    return state.rows.select(
        "node_id", F.col("estimate").cast("int").alias("core_number")
    )


def _force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Broadcasting either side would route node values through the driver on every iteration."""
    return rows.hint("merge")


def _apply_lower_estimates(
    state: scratch.MaterializedTable, proposals: DataFrame, keep_changed: bool = False
) -> scratch.MaterializedTable:
    """Apply the ``node_id, offer`` proposals that lower an estimate, recording the previous estimate in ``before``."""
    previous_estimate = F.when(F.col("offer") < F.col("estimate"), F.col("estimate"))
    merged = state.rows.join(_force_shuffle_join(proposals), "node_id", "left").select(
        "node_id",
        F.least("estimate", "offer").alias("estimate"),
        (
            F.coalesce("before", previous_estimate)
            if keep_changed
            else previous_estimate
        ).alias("before"),
    )
    new_state = scratch.save(merged, n_changed=F.count("before"))
    state.discard()
    return new_state


def _find_affected_nodes(graph: Graph, state: DataFrame) -> DataFrame:
    """Return the nodes with a neighbour whose estimate has just dropped below their own."""
    changed_nodes = state.filter(F.isnotnull("before")).withColumnRenamed(
        "estimate", "after"
    )
    messages = join_dimension(
        graph.send(changed_nodes), _force_shuffle_join(state.drop("before")), "node_id"
    )
    return (
        messages.filter("after < estimate AND estimate <= before")
        .select("node_id")
        .distinct()
    )


def _h_indexes(graph: Graph, state: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return ``node_id, offer`` for the ``chosen`` nodes: the largest h such that h neighbours have an estimate >= h.

    Counts are pre-aggregated, so the window processes one row per distinct estimate rather than one per neighbour.
    """
    neighbors = graph.send(chosen.select("node_id")).filter("NOT own")
    neighbor_estimates = join_dimension(
        neighbors, _force_shuffle_join(state), "node_id"
    )
    estimate_counts = neighbor_estimates.groupBy(
        F.col("sender").alias("node_id"), "estimate"
    ).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node_id").orderBy(F.desc("estimate"))
    )
    return (
        estimate_counts.withColumn("h", F.least("estimate", cumulative_count))
        .groupBy("node_id")
        .agg(F.max("h").alias("offer"))
    )


def _find_cascading_decreases(graph: Graph, state: DataFrame) -> DataFrame:
    """Return ``node_id, offer`` for estimates that would otherwise decrease one hop at a time, as along a long chain.

    A neighbour supports a node if its estimate is at least as high. A node is critical if it has no surplus support,
    so its estimate drops as soon as that of a neighbour with an equal estimate does. A connected component of critical
    nodes with equal estimates therefore drops as a whole if any of its nodes has too little support.
    """
    state = state.select("node_id", "estimate")
    neighbor_estimates = graph.send(state.toDF("node_id", "offered")).filter("NOT own")
    by_node = join_dimension(
        neighbor_estimates, _force_shuffle_join(state), "node_id"
    ).groupBy("node_id", "estimate")
    support_surplus = by_node.agg(
        (F.count_if(F.col("offered") >= F.col("estimate")) - F.col("estimate")).alias(
            "spare"
        )
    )
    critical_nodes = scratch.materialize(support_surplus.filter("spare <= 0"))
    messages = graph.send(
        critical_nodes.select("node_id", F.col("estimate").alias("offered"))
    )
    equal_estimate_edges = (
        join_dimension(messages, _force_shuffle_join(critical_nodes), "node_id")
        .filter("offered = estimate")
        .select("sender", "node_id")
    )
    components = connected_components(
        equal_estimate_edges.toDF("src", "dst"), critical_nodes.select("node_id")
    )
    unsupported_components = (
        components.join(critical_nodes.filter("spare < 0"), "node_id")
        .select("component_id")
        .distinct()
    )
    nodes_to_decrement = critical_nodes.join(
        join_dimension(components, unsupported_components, "component_id", "left_semi"),
        "node_id",
    )
    return nodes_to_decrement.selectExpr("node_id", "estimate - 1 AS offer")


def detect_communities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities by synchronous label propagation, breaking frequency ties in favour of the lowest label."""
    most_frequent_label = most_frequent("community_id", "votes").alias("community_id")
    with Graph(add_reverse_edges(to_undirected(edges))) as graph:
        labels = iterate(
            graph.nodes().select("node_id", F.col("node_id").alias("community_id")),
            lambda state: graph.tally(state, "community_id")
            .groupBy("node_id")
            .agg(most_frequent_label),
            iterations,
        )
    community_sizes = labels.groupBy("community_id").agg(
        F.count("*").alias("community_size")
    )
    return join_dimension(labels, community_sizes, "community_id")
