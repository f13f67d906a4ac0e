"""Adjacency list (``node_id, neighbors``) operators. A node may have many rows; duplicate edges and self-loops count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.measures import truncating_divide
from tallygraph.operators.ranking import with_global_row_number
from tallygraph.operators.skew import join_dimension


def to_edges(adjacency_df: DataFrame) -> DataFrame:
    """Explode adjacency lists into one ``src, dst`` row per neighbour. No reverse edges are added."""
    return adjacency_df.select(
        F.col("node_id").alias("src"), F.explode("neighbors").alias("dst")
    )


def node_degrees(adjacency_df: DataFrame) -> DataFrame:
    """Return the ``degree`` and row count (``n_lines``) of each source node, without exploding the lists."""
    return adjacency_df.groupBy("node_id").agg(
        F.sum(F.array_size("neighbors")).alias("degree"), F.count("*").alias("n_lines")
    )


def degree_distribution(adjacency_df: DataFrame) -> DataFrame:
    """Count the nodes with exactly, and with at least, each degree. Nodes that appear only as neighbours have degree 0."""
    exploded_df = adjacency_df.select(
        F.array_size("neighbors").alias("listed"),
        F.posexplode(F.array_prepend("neighbors", F.col("node_id"))),
    )
    degrees_df = exploded_df.groupBy("col").agg(
        F.sum(F.when(F.col("pos") == 0, F.col("listed")).otherwise(0)).alias("degree")
    )
    counts_df = degrees_df.groupBy("degree").agg(F.count("*").alias("nodes"))
    return with_global_row_number(
        counts_df, [F.desc("degree")], running={"nodes_at_least": "nodes"}
    ).drop("place")


def merge_adjacency_lists(adjacency_df: DataFrame) -> DataFrame:
    """Merge each node's rows into a single neighbour list, sorted in ascending order.

    Each list is a single value, which Spark limits to 2 GB. Use ``paginate_adjacency_lists`` if a high-degree node could
    approach that limit.
    """
    return adjacency_df.groupBy("node_id").agg(
        F.sort_array(F.flatten(F.collect_list("neighbors"))).alias("neighbors")
    )


def paginate_adjacency_lists(adjacency_df: DataFrame, page_size: int) -> DataFrame:
    """Return the lists of ``merge_adjacency_lists`` as zero-indexed pages, without collecting a whole list in one task.

    Duplicate neighbours are run-length encoded for the shuffle, and each run is expanded only in the pages it overlaps.
    """
    edges_df = adjacency_df.select(
        "node_id", F.explode_outer("neighbors").alias("neighbor")
    )
    runs_df = edges_df.groupBy("node_id", "neighbor").agg(
        F.count("neighbor").alias("n")
    )
    runs_df = with_global_row_number(
        runs_df, ["node_id", "neighbor"], running={"through": "n"}
    )
    node_offsets_df = runs_df.groupBy("node_id").agg(
        F.min(F.col("through") - F.col("n")).alias("origin")
    )

    size = F.lit(page_size)
    page = F.col("page")
    run_end = F.col("through") - F.col("origin")
    run_start = run_end - F.col("n")
    page_numbers = F.sequence(
        truncating_divide(run_start, size),
        truncating_divide(F.greatest(run_end - 1, run_start), size),
    )
    repeats = (
        F.least(run_end, (page + 1) * size) - F.greatest(run_start, page * size)
    ).cast("int")
    page_runs = F.sort_array(
        F.collect_list(F.struct("neighbor", repeats.alias("repeats")))
    )
    neighbors = F.flatten(
        F.transform(
            page_runs, lambda run: F.array_repeat(run["neighbor"], run["repeats"])
        )
    )
    grouped_by_page = (
        join_dimension(runs_df, node_offsets_df, "node_id")
        .withColumn("page", F.explode(page_numbers))
        .groupBy("node_id", "page")
    )
    return grouped_by_page.agg(neighbors.alias("neighbors"))
