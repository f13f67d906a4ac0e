"""How central each node is."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.operators.graph.brandes import compute_path_credits
from tallygraph.operators.graph.edges import add_reverse_edges, to_undirected
from tallygraph.operators.graph.locality import BlockPartitioning
from tallygraph.operators.graph.messaging import (
    CHECKPOINT_INTERVAL,
    Graph,
    self_message_value,
)
from tallygraph.operators.graph.paths import MAX_DEPTH
from tallygraph.operators.graph.reach import estimate_reach_by_hops
from tallygraph.operators.ranking import with_global_row_number

# What evenly drawn sources say of one node's betweenness varies with about this standard deviation.
_SOURCE_DEVIATION = 0.25
# Sketches of reach have 2^8 registers, and count this many nodes exactly.
_REACH_PRECISION, _EXACT_REACH = 8, 24


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """PageRank after a fixed number of iterations from 1/N. Repeated edges count, and dead ends share with all.

    An iteration is r ← M·r + c, where M passes the damped values along the edges and c, the same for all nodes, tops
    the sum up to 1. Computing c would stop the cluster at every iteration. But r is a weighted sum of the walks
    Mᵏ·1, which need no c, so the walks run several steps per query and the weights follow from their totals.
    """
    with Graph(edges) as graph:
        state = scratch.materialize(graph.nodes().withColumn("walk_0", F.lit(1.0)))
        tables, totals = [(state, [0])], [float(graph.n_nodes)]
        for first in range(
            1, iterations + 1 if graph.n_nodes else 0, CHECKPOINT_INTERVAL
        ):
            lengths = list(
                range(first, min(first + CHECKPOINT_INTERVAL, iterations + 1))
            )
            for kept in range(len(lengths)):
                state = _extend_walk(graph, state, kept, damping)
            saved = scratch.save(
                state, **{str(k): F.sum(f"walk_{lengths[-1] - k}") for k in lengths}
            )
            state = saved.rows
            tables.append((state, lengths))
            totals += [saved.measures[str(k)] for k in lengths]

    weights = _compute_teleport_terms(totals)[::-1] if graph.n_nodes else [0.0]
    shares = [
        table.select(
            "node_id",
            sum(weights[k] * F.col(f"walk_{lengths[-1] - k}") for k in lengths).alias(
                "share"
            ),
        )
        for table, lengths in tables
    ]
    return (
        reduce(DataFrame.union, shares)
        .groupBy("node_id")
        .agg(F.sum("share").alias("pagerank"))
    )


def _extend_walk(
    graph: Graph, state: DataFrame, kept: int, damping: float
) -> DataFrame:
    """Extend the walk in ``walk_0`` by one step, and keep the last ``kept`` walks as ``walk_1``, ``walk_2``, ..."""
    carried = {
        "degree": "degree",
        **{f"walk_{age + 1}": f"walk_{age}" for age in range(kept)},
    }
    received = F.sum(F.col("walk_0") * F.col("weight") / F.greatest("degree", F.lit(1)))
    return (
        graph.send(state)
        .groupBy("node_id")
        .agg(
            (damping * received).alias("walk_0"),
            *(self_message_value(old).alias(new) for new, old in carried.items()),
        )
    )


def _compute_teleport_terms(walk_totals: list[float]) -> list[float]:
    """What each iteration adds to every node so that the ranks sum to 1, starting with the initial 1/N."""
    top_ups: list[float] = []
    for _ in walk_totals:
        passed_on = math.fsum(
            top_up * total for top_up, total in zip(reversed(top_ups), walk_totals[1:])
        )
        top_ups.append((1 - passed_on) / walk_totals[0])
    return top_ups


def sampled_betweenness(
    edges: DataFrame, error: float = 0.05, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Estimate the share of shortest paths that pass through each node of the undirected graph.

    Brandes' accumulation runs from a sample of sources, all at once. Their number depends on ``error`` alone, which
    is to be three standard errors of a node's value. A node is credited in proportion to how far along a path it
    lies (Geisberger, Sanders and Schultes, 2008), which keeps the neighbours of a source from being overrated.
    """
    with Graph(add_reverse_edges(to_undirected(edges))) as graph:
        blocks = BlockPartitioning(graph)
        sources = scratch.materialize(
            _sample_sources(
                blocks, round((3 * _SOURCE_DEVIATION / error) ** 2), max_depth
            )
        )
        credits = compute_path_credits(blocks, sources, max_depth)
    share = 2 * F.col("credit") / max(graph.n_nodes * (graph.n_nodes - 1.0), 1.0)
    return credits.select("node_id", share.alias("approx_betweenness"))


def _sample_sources(
    blocks: BlockPartitioning, n_sources: int, max_depth: int
) -> DataFrame:
    """``node_id, chance`` of at most ``n_sources`` nodes, each drawn in proportion to the credit that it hands out.

    That credit is the number of inner nodes on the paths from the source, which sketches of its reach foretell. Every
    source then adds about the same to the total, and islands that have nothing to add do not use up the sample.
    Drawing at even steps from an order by surroundings covers each hub's circle and the fringe in true proportion.
    """
    reached = F.array_max("reach")
    inner = F.aggregate(
        F.slice("reach", 2, max_depth),
        F.lit(0.0),
        lambda total, near: total + reached - near,
    )
    # A large sketch may overlook a few far nodes, so a source with such a sketch is never ruled out.
    load = F.greatest(inner, (reached > _EXACT_REACH).cast("double")).alias("load")
    with blocks.as_graph() as graph:
        loads = (
            estimate_reach_by_hops(graph, max_depth, _REACH_PRECISION)
            .select("node_id", load)
            .filter("load > 0")
        )
    loads = scratch.save(
        loads.join(_compute_neighborhood_stats(blocks.graph), "node_id"),
        total=F.sum("load"),
    )
    chance = F.least(
        F.col("load") * n_sources / (loads.measures["total"] or 1.0), F.lit(1.0)
    )
    order = ["hub", "near", F.xxhash64("node_id"), "node_id"]
    ranked = with_global_row_number(
        loads.rows.withColumn("chance", chance.cast("decimal(20,18)")),
        order,
        {"so_far": "chance"},
    )
    drawn = ranked.filter("floor(so_far + 0.5) > floor(so_far - chance + 0.5)")
    return drawn.select("node_id", F.col("chance").cast("double"))


def _compute_neighborhood_stats(graph: Graph) -> DataFrame:
    """For each node, the largest ``hub`` within two hops and the sum of the degrees ``near`` it."""
    around = graph.send(graph.nodes()).groupBy("node_id")
    one_hop = around.agg(
        F.max(F.struct("degree", "sender")).alias("hub"), F.sum("degree").alias("near")
    )
    return (
        graph.send(one_hop)
        .groupBy("node_id")
        .agg(F.max("hub").alias("hub"), self_message_value("near").alias("near"))
    )
