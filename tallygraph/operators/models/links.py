"""Link prediction based on common neighbours.

The model uses triangle counts to estimate each node's closure probability: the probability that two of its neighbours
are linked. Each common neighbour of two nodes is then treated as an independent chance of a link between them.

Enumerating all pairs of a node's neighbours is quadratic in its degree. Instead, each neighbour is paired with a fixed
number of the others, sampled by hash. A pair is then sampled roughly in proportion to the evidence from its common
neighbours, whether those are a few low-degree nodes or many high-degree ones, and the cost is linear in the number
of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.measures import fast_round
from tallygraph.operators.graph.edges import add_reverse_edges, to_undirected
from tallygraph.operators.graph.structure import triangle_counts
from tallygraph.operators.ranking import top_k_per_group, with_global_row_number
from tallygraph.operators.skew import (
    MEMBERS_PER_BLOCK_SETTING,
    KeySalter,
    join_dimension,
)
from tallygraph.scratch import materialize
from tallygraph.session import choose_shuffle_partitions

_SUGGESTION = ["node_id", "candidate_id"]
# Approximate maximum length of the neighbour arrays, which are exploded only after the shuffle.
_LIST_SIZE = 256


def suggest_links(edges: DataFrame, k: int = 10, breadth: int = 3) -> DataFrame:
    """Return ``node_id, place, candidate_id, affinity`` for each node's approximate top ``k`` nodes exactly two hops away.

    ``affinity`` is the sum of -ln(1 - closure probability) over all common neighbours. Up to ``breadth * k`` candidates
    are sampled per edge, and each node's top ``breadth * k`` candidates are then scored exactly.
    """
    undirected_edges = materialize(to_undirected(edges))
    degree = F.col("n_neighbors")
    closure_probability = (F.col("triangles") + 1) / (
        degree.cast("double") * (degree - 1) / 2 + 2
    )
    node_stats = triangle_counts(undirected_edges).select(
        F.col("node_id").alias("via"),
        degree,
        (-F.log1p(-closure_probability)).alias("evidence"),
    )
    node_stats = materialize(node_stats)
    neighbors = join_dimension(
        add_reverse_edges(undirected_edges).toDF("node_id", "via"), node_stats, "via"
    )
    numbered_neighbors = with_global_row_number(
        neighbors, ["via", F.xxhash64("via", "node_id"), "node_id"]
    )

    candidates = _introductions(numbered_neighbors, breadth * k)
    top_pairs = to_undirected(
        _best(candidates, breadth * k).select(*_SUGGESTION).toDF("src", "dst")
    )
    scored_pairs = _compute_affinities(
        top_pairs, numbered_neighbors, node_stats.select("via", degree)
    )
    return _best(
        scored_pairs.selectExpr(
            "stack(2, src, dst, dst, src) AS (node_id, candidate_id)", "affinity"
        ),
        k,
    )


def _introductions(seated: DataFrame, per_link: int) -> DataFrame:
    """Pair each node with its successors in each neighbour's circular adjacency list, and estimate their affinity.

    Each sampled pair is weighted by its inverse sampling probability, which makes the estimate unbiased. Pairs that
    are already linked are excluded.
    """

    def estimate_affinity(rows: DataFrame) -> DataFrame:
        # Prepend the neighbour itself so that step 0 identifies an existing edge.
        candidates = rows.selectExpr(
            "node_id",
            "evidence",
            "posexplode(array(via) || following) AS (step, candidate_id)",
        )
        affinity = fast_round(F.sum("evidence"), 9).alias("affinity")
        return (
            candidates.groupBy(*_SUGGESTION)
            .agg(affinity, F.min("step").alias("step"))
            .filter("step > 0")
            .drop("step")
        )

    return KeySalter(seated, "node_id").per_key(
        _build_candidate_lists(seated, per_link), estimate_affinity
    )


def _get_max_list_size(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(MEMBERS_PER_BLOCK_SETTING, str(_LIST_SIZE)))


def _build_candidate_lists(seated: DataFrame, per_link: int) -> DataFrame:
    """Return ``node_id, via``, the nodes ``following`` it in ``via``'s circular adjacency list, and the ``evidence`` for each.

    Adjacency lists are split into overlapping pages, so each page also includes the successors of its last node.
    """
    degree = F.col("n_neighbors")
    position = F.col("seat")
    page = F.col("page")
    sample_size = F.least(F.lit(per_link), degree - 1)
    page_size = max(_get_max_list_size(seated), per_link)
    start_offsets = seated.groupBy("via").agg(F.min("place").alias("start"))
    paged = (
        join_dimension(seated, start_offsets, "via")
        .withColumn("seat", F.col("place") - F.col("start"))
        .withColumn(
            "seat",
            F.explode(
                F.when(
                    position < sample_size, F.array(position, position + degree)
                ).otherwise(F.array(position))
            ),
        )
        .withColumn(
            "page",
            F.explode(
                F.sequence(
                    F.floor((position - sample_size) / page_size),
                    F.floor(position / page_size),
                )
            ),
        )
        .filter((page >= 0) & (page * page_size < degree))
        .repartition(choose_shuffle_partitions(seated), "via", "page")
    )
    sorted_nodes = F.sort_array(F.collect_list(F.struct(position, "node_id")))[
        "node_id"
    ]
    pages = paged.groupBy("via", page, degree, "evidence").agg(
        sorted_nodes.alias("circle")
    )
    page_nodes = F.slice(
        "circle", 1, F.least(F.lit(page_size), degree - page * page_size).cast("int")
    )
    return pages.select("*", F.posexplode(page_nodes).alias("seat", "node_id")).select(
        "node_id",
        "via",
        F.slice("circle", position + 2, sample_size.cast("int")).alias("following"),
        F.try_divide(F.col("evidence") * (degree - 1), sample_size).alias("evidence"),
    )


def _compute_affinities(
    pairs: DataFrame, neighbors: DataFrame, degrees: DataFrame
) -> DataFrame:
    """Sum the evidence over each pair's common neighbours by scanning the neighbours of its lower-degree endpoint.

    Those are shuffled as one array and intersected with the other endpoint's adjacency list. If the other endpoint is
    a hub whose degree exceeds the list size limit, they are joined row by row instead.
    """
    max_list_size = _get_max_list_size(pairs)
    affinity = fast_round(F.sum("evidence"), 9).alias("affinity")
    with_degrees = join_dimension(
        join_dimension(pairs, degrees.toDF("src", "src_size"), "src"),
        degrees.toDF("dst", "dst_size"),
        "dst",
    )
    oriented_pairs = with_degrees.selectExpr(
        "if(src_size <= dst_size, src, dst) AS src",
        "if(src_size <= dst_size, dst, src) AS dst",
        f"greatest(src_size, dst_size) > {max_list_size} AS at_hub",
    )
    oriented_pairs = materialize(oriented_pairs)
    hubs = materialize(
        degrees.toDF("node_id", "size").filter(F.col("size") > max_list_size)
    )
    hub_neighbors, non_hub_neighbors = (
        join_dimension(neighbors, hubs, "node_id", how)
        for how in ("left_semi", "left_anti")
    )

    probes = join_dimension(
        neighbors.select(F.col("node_id").alias("src"), "via"),
        oriented_pairs.filter("at_hub"),
        "src",
    )
    hub_matches = join_dimension(
        probes,
        hub_neighbors.select(F.col("node_id").alias("dst"), "via", "evidence"),
        ["dst", "via"],
    )

    adjacency = non_hub_neighbors.groupBy("node_id").agg(
        F.collect_list(F.struct("via", "evidence")).alias("around")
    )
    adjacency = materialize(
        adjacency.select("node_id", "around.via", "around.evidence")
    )
    with_src_adjacency = oriented_pairs.filter("NOT at_hub").join(
        adjacency.selectExpr("node_id AS src", "via AS asked").hint("merge"), "src"
    )
    adjacency_pairs = with_src_adjacency.join(
        adjacency.toDF("dst", "known", "weights").hint("merge"), "dst"
    )
    non_hub_matches = adjacency_pairs.withColumn(
        "via", F.explode(F.array_intersect("asked", "known"))
    )
    non_hub_matches = non_hub_matches.withColumn(
        "evidence", F.expr("weights[int(array_position(known, via)) - 1]")
    )
    return (
        non_hub_matches.groupBy("src", "dst")
        .agg(affinity)
        .union(hub_matches.groupBy("src", "dst").agg(affinity))
    )


def _best(candidates: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(
        candidates, "node_id", [F.desc("affinity"), "candidate_id"], k
    )
    return ranked.select("node_id", "place", "candidate_id", "affinity")
