"""Jobs that analyze the character co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession

from tallygraph.incremental import resumable_search
from tallygraph.operators.graph import (
    adjacency,
    centrality,
    edges,
    paths,
    reach,
    structure,
)
from tallygraph.operators.graph.paths import MAX_DEPTH
from tallygraph.plans.common import (
    SOURCE,
    TARGET,
    TOP,
    Output,
    load_node_names,
    resolve_output_folder,
    materialize_adjacency_lists,
)
from tallygraph.sources import layouts
from tallygraph.sources.inputs import Inputs, read_records, read_table
from tallygraph.sources.store import Store


def node_degrees(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each node's degree and line count in the adjacency files.

    Reads ``adjacency_lines``.
    """
    return adjacency.node_degrees(read_records(spark, inputs, layouts.ADJACENCY))


def degree_distribution(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the degree distribution, including isolated nodes.

    Reads ``adjacency_lines``.
    """
    return adjacency.degree_distribution(read_records(spark, inputs, layouts.ADJACENCY))


def merge_adjacency(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Merge each node's adjacency lines into one sorted adjacency list.

    Reads ``adjacency_lines``.
    """
    return adjacency.merge_adjacency_lists(
        read_records(spark, inputs, layouts.ADJACENCY)
    )


def adjacency_pages(
    spark: SparkSession, inputs: Inputs, *, page_size: int = 500
) -> DataFrame:
    """Merge each node's adjacency lines into sorted pages, for hubs whose full list would not fit in one row.

    Reads ``adjacency_lines``.
    """
    return adjacency.paginate_adjacency_lists(
        read_records(spark, inputs, layouts.ADJACENCY), page_size
    )


def one_way_edges(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the node pairs whose edge counts differ between the two directions.

    Reads ``edges``.
    """
    return edges.find_asymmetric_pairs(read_table(spark, inputs, "edges"))


def strongest_partners(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the ID and name of each node's most frequently co-occurring neighbor.

    Reads ``edges`` and ``node_name_lines``.
    """
    name_lookup = load_node_names(spark, inputs).called("partner_id", "partner_name")
    neighbors_df = name_lookup.attach(
        edges.find_strongest_neighbors(read_table(spark, inputs, "edges"))
    )
    return neighbors_df.select("node_id", "partner_id", "partner_name", "appearances")


def expand_frontier(
    spark: SparkSession, inputs: Inputs, *, source: int = SOURCE
) -> DataFrame:
    """Find the two-hop neighbors of ``source``, counting the edges and intermediate nodes that lead to each.

    Reads ``edges``.
    """
    return edges.find_two_hop_neighbors(read_table(spark, inputs, "edges"), source)


def bfs_distances(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    source: int = SOURCE,
    max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Compute BFS distances from ``source``. Rerunning with the same ``output`` resumes from the last level.

    Reads ``edges``.
    """
    store = Store(spark, resolve_output_folder(spark, output))
    return resumable_search.search(
        store, read_table(spark, inputs, "edges"), source, max_depth
    )


def bfs_level_profile(
    spark: SparkSession,
    inputs: Inputs,
    *,
    source: int = SOURCE,
    max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Count the nodes and outgoing edges at each level of a BFS from ``source``.

    Reads ``edges``.
    """
    return paths.summarize_levels(read_table(spark, inputs, "edges"), source, max_depth)


def target_arrivals(
    spark: SparkSession,
    inputs: Inputs,
    *,
    source: int = SOURCE,
    target: int = TARGET,
    max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Count the edges into ``target`` from each BFS level, covering both shortest and longer paths.

    Reads ``edges``.
    """
    edges_df = read_table(spark, inputs, "edges")
    return paths.count_target_arrivals(
        edges_df, paths.distances(edges_df, source, max_depth - 1), target
    )


def shortest_path_chain(
    spark: SparkSession,
    inputs: Inputs,
    *,
    source: int = SOURCE,
    target: int = TARGET,
    max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return a shortest path from ``source`` to ``target``, with node names.

    Reads ``adjacency_lines`` and ``node_name_lines``.
    """
    path_df = paths.find_shortest_path(
        materialize_adjacency_lists(spark, inputs), source, target, max_depth
    )
    named_path_df = load_node_names(spark, inputs).rank_then_name(
        path_df, ["hop"], max_depth + 1
    )
    return named_path_df.select("hop", "node_id", "node_name")


def shortest_path_counts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    source: int = SOURCE,
    max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Count the distinct shortest paths from ``source`` to each node, as a measure of path redundancy.

    Reads ``edges``.
    """
    return paths.count_shortest_paths(
        read_table(spark, inputs, "edges"), source, max_depth
    )


def nearest_hub(
    spark: SparkSession, inputs: Inputs, *, hubs: int = TOP, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Assign every node to its nearest hub, where hubs are the highest-degree nodes.

    Reads ``edges``.
    """
    return paths.find_nearest_hub(read_table(spark, inputs, "edges"), hubs, max_depth)


def hub_closeness(
    spark: SparkSession, inputs: Inputs, *, hubs: int = TOP, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Compute the reachable node count and the mean and maximum distance for the highest-degree nodes.

    Reads ``edges``.
    """
    return paths.hub_closeness(read_table(spark, inputs, "edges"), hubs, max_depth)


def triangle_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each node's triangle count and local clustering coefficient.

    Reads ``edges``.
    """
    return structure.triangle_counts(read_table(spark, inputs, "edges"))


def connected_components(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the connected components of the graph, ignoring edge direction.

    Reads ``edges``.
    """
    return structure.connected_components(read_table(spark, inputs, "edges"))


def core_numbers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each node's core number (k-core decomposition).

    Reads ``edges``.
    """
    return structure.core_numbers(read_table(spark, inputs, "edges"))


def node_communities(
    spark: SparkSession, inputs: Inputs, *, iterations: int = 10
) -> DataFrame:
    """Detect communities using label propagation.

    Reads ``edges``.
    """
    return structure.detect_communities(read_table(spark, inputs, "edges"), iterations)


def node_pagerank(
    spark: SparkSession, inputs: Inputs, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's PageRank.

    Reads ``edges``.
    """
    return centrality.pagerank(read_table(spark, inputs, "edges"), iterations, damping)


def approx_betweenness(
    spark: SparkSession,
    inputs: Inputs,
    *,
    error: float = 0.05,
    max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Estimate each node's betweenness centrality to identify bridging nodes.

    Source nodes are sampled, with a sample large enough to keep each estimate within about ``error`` of the exact value.

    Reads ``edges``.
    """
    return centrality.sampled_betweenness(
        read_table(spark, inputs, "edges"), error, max_depth
    )


def approx_two_hop_reach(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the number of nodes within two hops of each node.

    Reads ``edges``.
    """
    return reach.estimate_two_hop_reach(read_table(spark, inputs, "edges"))


def approx_separation_profile(
    spark: SparkSession, inputs: Inputs, *, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Estimate the neighborhood function: the number of ordered node pairs within each hop count.

    Reads ``edges``.
    """
    return reach.estimate_neighborhood_function(
        read_table(spark, inputs, "edges"), max_depth
    )
