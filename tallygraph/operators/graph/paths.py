"""Breadth-first search (BFS) over directed edges and analyses built on it. Distance is the minimum number of hops."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.operators.graph.edges import expand_frontier, find_hubs, out_degrees
from tallygraph.operators.graph.messaging import Graph

MAX_DEPTH = 10


def create_initial_frontier(
    spark: SparkSession, source: int, **initial_values: int
) -> DataFrame:
    """Return the single-row frontier for a search from ``source``, with the ``initial_values`` of its measures."""
    # A literal id would be constant-folded into the first join, leaving it without a join key.
    seed = spark.range(0, 1, 1, 1).select((F.col("id") + source).alias("node_id"))
    return seed.select(
        "*",
        *(
            F.lit(value).cast("long").alias(name)
            for name, value in initial_values.items()
        )
    )


def arrivals() -> dict[str, Column]:
    """Return the measure that counts a node's incoming edges from the previous level, including duplicates."""
    return {"arrivals": F.sum("weight")}


def compute_next_level(
    graph: Graph,
    frontier: DataFrame,
    visited: DataFrame,
    measures: Mapping[str, Column],
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the nodes one hop from ``frontier`` that are not in ``visited``. Only the frontier sends messages.

    ``measures`` are aggregated over the messages that each new node receives.
    Each distinct combination of the ``per`` columns is an independent search, and all of them run together.
    """
    keys = ["node_id", *per]
    aggregates = {"distance": F.min("distance") + 1, **measures}
    reached = graph.send(frontier).filter("NOT own").groupBy(*keys)
    return reached.agg(*(expr.alias(name) for name, expr in aggregates.items())).join(
        visited, keys, "left_anti"
    )


def search(
    edges: DataFrame,
    seeds: DataFrame,
    measures: Mapping[str, Column],
    max_depth: int = MAX_DEPTH,
    per: Sequence[str] = (),
) -> DataFrame:
    """Run BFS and return ``distance`` and ``measures`` for the seeds and all nodes within ``max_depth`` hops of them.

    Each level is materialized once and never rewritten. The search stops at the first empty level.
    """
    frontier = visited = scratch.materialize(seeds.withColumn("distance", F.lit(0)))
    with Graph(edges) as graph:
        for _ in range(max_depth):
            level = scratch.save(
                compute_next_level(graph, frontier, visited, measures, per),
                n=F.count("*"),
            )
            if not level.measures["n"]:
                break
            frontier, visited = level.rows, visited.unionByName(level.rows)
    return visited.select(*per, "node_id", "distance", *measures)


def bfs_levels_to_target(
    edges: DataFrame, source: int, target: int, max_depth: int = MAX_DEPTH
) -> list[DataFrame]:
    """Return one ``node_id, arrivals, parent`` DataFrame per BFS level from ``source``, stopping at ``target``.

    This search usually ends after a few small levels, so the edges are scanned once per level instead of being
    partitioned up front as in ``search``. ``edges`` should therefore be a materialized table. ``parent`` is the
    predecessor with the lowest id.
    """
    levels = [
        create_initial_frontier(edges.sparkSession, source, arrivals=0, parent=source)
    ]
    visited, finished = levels[0], source == target
    while not finished and len(levels) <= max_depth:
        level = scratch.save(
            expand_frontier(
                edges, levels[-1], visited, arrivals=F.count("*"), parent=F.min("src")
            ),
            finished=(F.count("*") == 0) | F.bool_or(F.col("node_id") == target),
        )
        levels.append(level.rows)
        visited = visited.union(level.rows)
        finished = level.measures["finished"]
    return levels


def distances(edges: DataFrame, source: int, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Return ``node_id, distance, arrivals`` for every node reachable from ``source``, including itself at 0."""
    return search(
        edges,
        create_initial_frontier(edges.sparkSession, source, arrivals=0),
        arrivals(),
        max_depth,
    )


def separation(
    edges: DataFrame, source: int, target: int, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return one row with whether ``source`` reaches ``target``, the distance, and the number of last-hop edges."""
    levels = bfs_levels_to_target(edges, source, target, max_depth)
    target_row = (
        levels[-1]
        .filter(F.col("node_id") == target)
        .withColumn("distance", F.lit(len(levels) - 1))
    )
    return target_row.agg(
        F.lit(source).cast("long").alias("source_id"),
        F.lit(target).cast("long").alias("target_id"),
        (F.count("*") > 0).alias("found"),
        F.min("distance").alias("distance"),
        F.coalesce(F.min("arrivals"), F.lit(0)).alias("arrivals"),
    )


def summarize_levels(
    edges: DataFrame, source: int, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Count the nodes and their outgoing edges at each distance from ``source``."""
    reached = search(
        edges, create_initial_frontier(edges.sparkSession, source), {}, max_depth
    )
    levels = reached.join(out_degrees(edges), "node_id", "left").groupBy("distance")
    return levels.agg(
        F.count("*").alias("nodes"),
        F.coalesce(F.sum("degree"), F.lit(0)).alias("out_edges"),
    )


def count_target_arrivals(
    edges: DataFrame, reached: DataFrame, target: int
) -> DataFrame:
    """Count the edges into ``target`` (``arrivals``) and their sources (``via_nodes``) per level of ``reached``."""
    inbound = out_degrees(edges.filter(F.col("dst") == target))
    levels = reached.join(inbound, "node_id").groupBy("distance")
    return levels.agg(
        F.sum("degree").alias("arrivals"), F.count("*").alias("via_nodes")
    )


def find_shortest_path(
    edges: DataFrame, source: int, target: int, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return ``hop, node_id`` along a shortest path, or no rows if there is no path.

    Ties are broken by choosing the predecessor with the lowest id. The path is traced back from the target as a single
    row, so only that row is broadcast.
    """
    *earlier_levels, last_level = bfs_levels_to_target(edges, source, target, max_depth)
    path = last_level.filter(F.col("node_id") == target).select(
        F.array("node_id").alias("nodes"), "parent"
    )
    for level in reversed(earlier_levels):
        joined = level.join(
            F.broadcast(path.withColumnRenamed("parent", "node_id")), "node_id"
        )
        path = joined.select(
            F.array_prepend("nodes", F.col("node_id")).alias("nodes"), "parent"
        )
    return path.select(F.posexplode("nodes").alias("hop", "node_id"))


def count_shortest_paths(
    edges: DataFrame, source: int, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return ``node_id, distance, n_paths``, counting shortest paths from ``source`` as distinct node sequences."""
    return search(
        edges,
        create_initial_frontier(edges.sparkSession, source, n_paths=1),
        {"n_paths": F.sum("n_paths")},
        max_depth,
    )


def find_nearest_hub(
    edges: DataFrame, n_hubs: int, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Find each node's nearest hub with a single multi-source BFS, breaking ties by lowest hub id."""
    seeds = find_hubs(edges, n_hubs).select(F.col("hub_id").alias("node_id"), "hub_id")
    return search(edges, seeds, {"hub_id": F.min("hub_id")}, max_depth).select(
        "node_id", "hub_id", "distance"
    )


def hub_closeness(
    edges: DataFrame, n_hubs: int, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return the number of other nodes each hub reaches, with their mean and maximum distance."""
    hubs = scratch.materialize(find_hubs(edges, n_hubs))
    reached = search(
        edges,
        hubs.select(F.col("hub_id").alias("node_id"), "hub_id"),
        {},
        max_depth,
        per=["hub_id"],
    )
    nonzero_distance = F.nullif(F.col("distance"), F.lit(0))
    closeness = reached.groupBy("hub_id").agg(
        F.count(nonzero_distance).alias("reached"),
        F.avg(nonzero_distance).alias("mean_distance"),
        F.max(nonzero_distance).alias("max_distance"),
    )
    return hubs.join(closeness, "hub_id")
