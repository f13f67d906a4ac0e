"""HyperLogLog estimates of the number of nodes reachable from each node along directed edges.

A node's sketch for h + 1 hops is the union of its own and its successors' sketches for h hops (Boldi, Rosa and Vigna,
2011). A sketch of 2^``precision`` registers has a fixed size, so a path through a hub costs no more than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.operators.graph.edges import to_directed
from tallygraph.operators.graph.locality import BlockedGraph, BlockPartitioning
from tallygraph.operators.graph.messaging import Graph, iterate, self_message_value


def estimate_reach_by_hops(
    reversed_graph: Graph | BlockedGraph, max_hops: int, precision: int
) -> DataFrame:
    """Return ``node_id, reach``, where ``reach[h]`` estimates the nodes within h hops, including the node itself.

    ``reversed_graph`` must have its edges reversed. The array ends early if all sketches converge.
    """
    merged_sketch = F.hll_union_agg("sketch")
    previous_reach = self_message_value("reach")
    address_columns = [
        self_message_value(column).alias(column) for column in reversed_graph.address
    ]
    step_aggregates = [
        *address_columns,
        merged_sketch.alias("sketch"),
        F.array_append(
            previous_reach,
            F.greatest(
                F.hll_sketch_estimate(merged_sketch), F.element_at(previous_reach, -1)
            ),
        ).alias("reach"),
        (F.xxhash64(merged_sketch) != self_message_value("xxhash64(sketch)")).alias(
            "changed"
        ),
    ]
    one_hop = (
        reversed_graph.send(reversed_graph.nodes())
        .groupBy("node_id")
        .agg(
            *address_columns,
            F.hll_sketch_agg("sender", precision).alias("sketch"),
            F.array(F.lit(1), F.count("*")).alias("reach"),
            F.lit(True).alias("changed"),
        )
    )
    state = iterate(
        one_hop,
        lambda sketches: reversed_graph.send(sketches, active="changed")
        .groupBy("node_id")
        .agg(*step_aggregates),
        max_hops - 1,
        until=F.count_if("changed") == 0,
    )
    return state.select("node_id", "reach")


def estimate_two_hop_reach(edges: DataFrame, precision: int = 11) -> DataFrame:
    """Return ``node_id, approx_reach`` within two hops. The default precision has a standard error of 2.3%."""
    with _build_reversed_graph(edges) as graph:
        return estimate_reach_by_hops(graph, 2, precision).select(
            "node_id", F.col("reach")[2].alias("approx_reach")
        )


def estimate_neighborhood_function(
    edges: DataFrame, max_hops: int = 10, precision: int = 9
) -> DataFrame:
    """Return ``hops, approx_pairs``: the number of ordered node pairs within each hop count. Hops 0 and 1 are exact."""
    reach = F.col("reach")
    totals = [
        F.coalesce(
            F.sum(F.coalesce(F.get(reach, hops), F.element_at(reach, -1))), F.lit(0)
        )
        for hops in range(max_hops + 1)
    ]
    with _build_reversed_graph(edges) as reversed_graph, BlockPartitioning(
        reversed_graph
    ).as_graph() as graph:
        pair_counts = estimate_reach_by_hops(graph, max_hops, precision).agg(
            F.array(*totals).alias("totals")
        )
    return pair_counts.select(F.posexplode("totals").alias("hops", "approx_pairs"))


def _build_reversed_graph(edges: DataFrame) -> Graph:
    return Graph(to_directed(edges).toDF("dst", "src"))
