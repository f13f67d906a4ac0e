"""Views and single-pass analyses of an edge table. Rows with a null endpoint are always ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallygraph.operators.ranking import top_k
from tallygraph.operators.skew import join_dimension
from tallygraph.operators.summaries import count_by_key
from tallygraph.scratch import with_size_stats


def to_directed(edges: DataFrame) -> DataFrame:
    """Return the edges with non-null endpoints, keeping duplicates and self-loops."""
    return edges.filter(F.isnotnull("src") & F.isnotnull("dst")).select("src", "dst")


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return the simple undirected graph: deduplicated edges with ``src < dst`` and no self-loops."""
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return _drop_self_loops(edges).select(*endpoints).distinct()


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single pass over ``edges``."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``node_id``."""
    return (
        to_directed(edges)
        .select(F.explode(F.array("src", "dst")).alias("node_id"))
        .distinct()
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``node_id, out_degree, in_degree`` for every node. Supports batch and streaming input."""
    endpoints = to_directed(edges).select(
        F.posexplode(F.array("src", "dst")).alias("end", "node_id")
    )
    return endpoints.groupBy("node_id").agg(
        F.count_if(F.col("end") == 0).alias("out_degree"),
        F.count_if(F.col("end") == 1).alias("in_degree"),
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``node_id, degree`` for the nodes that have outgoing edges."""
    return count_by_key(to_directed(edges), "src").toDF("node_id", "degree")


def find_hubs(edges: DataFrame, k: int) -> DataFrame:
    """Return ``hub_id, degree`` for the top ``k`` nodes by out-degree, breaking ties by lowest id."""
    return top_k(
        out_degrees(edges).toDF("hub_id", "degree"), [F.desc("degree"), "hub_id"], k
    ).drop("place")


def expand_frontier(
    edges: DataFrame, frontier: DataFrame, visited: DataFrame, **measures: Column
) -> DataFrame:
    """Return the unvisited nodes one hop from ``frontier``, aggregating ``measures`` over the edges that reach each.

    ``dst`` may also be an array of nodes, in which case only the frontier's arrays are exploded.
    """
    outgoing = join_dimension(
        to_directed(edges),
        frontier.select(F.col("node_id").alias("src")),
        "src",
        "left_semi",
    )
    if isinstance(edges.schema["dst"].dataType, ArrayType):
        outgoing = outgoing.withColumn("dst", F.explode("dst"))
    reached = outgoing.groupBy(F.col("dst").alias("node_id"))
    return reached.agg(*(expr.alias(name) for name, expr in measures.items())).join(
        visited, "node_id", "left_anti"
    )


def find_two_hop_neighbors(edges: DataFrame, source: int) -> DataFrame:
    """Return the nodes exactly two hops from ``source``, counting the edges and direct neighbors that reach each."""
    neighborhood = with_size_stats(nodes(edges.filter(F.col("src") == source)))
    neighbors = neighborhood.filter(F.col("node_id") != source)
    return expand_frontier(
        edges,
        neighbors,
        neighborhood,
        arrivals=F.count("*"),
        via_nodes=F.count_distinct("src"),
    )


def find_asymmetric_pairs(edges: DataFrame) -> DataFrame:
    """Return the node pairs that have a different number of edges in each direction."""
    is_forward = F.col("src") < F.col("dst")
    return (
        _drop_self_loops(edges)
        .groupBy(
            F.least("src", "dst").alias("node_a"),
            F.greatest("src", "dst").alias("node_b"),
        )
        .agg(
            F.count_if(is_forward).alias("n_forward"),
            F.count_if(~is_forward).alias("n_backward"),
        )
        .filter(F.col("n_forward") != F.col("n_backward"))
    )


def find_strongest_neighbors(edges: DataFrame) -> DataFrame:
    """Return each node's most frequent destination, excluding self-loops and breaking ties by lowest id."""
    counts = count_by_key(_drop_self_loops(edges), "src", "dst")
    return counts.groupBy(F.col("src").alias("node_id")).agg(
        most_frequent("dst", "n").alias("partner_id"), F.max("n").alias("appearances")
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate that selects the lowest ``value_col`` among the rows with the highest ``count_col``."""
    return F.min(F.struct(-F.col(count_col), value_col))[value_col]


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("src") != F.col("dst"))
