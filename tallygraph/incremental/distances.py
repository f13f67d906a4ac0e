"""Incrementally maintained single-source shortest-path distances. Adding edges can only decrease distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.operators.graph import paths
from tallygraph.operators.graph.edges import to_directed
from tallygraph.operators.skew import join_dimension
from tallygraph.scratch import materialize, save
from tallygraph.sources.store import Store, Table

EDGES = Table("edges", "src long, dst long", order=("src", "dst"))
DISTANCES = Table(
    "distances",
    "node_id long, distance int",
    keys=("node_id",),
    order=("node_id",),
    remarks=("old_distance",),
)


def initialize(
    store: Store, edges: DataFrame, source: int, max_depth: int = paths.MAX_DEPTH
) -> None:
    """Store the graph and the distances from ``source``."""
    tables = {
        EDGES: to_directed(edges).distinct(),
        DISTANCES: paths.distances(edges, source, max_depth),
    }
    store.create(tables, source=source, max_depth=max_depth)


def apply(store: Store, batch: DataFrame) -> DataFrame:
    """Add edges and return ``node_id, old_distance, distance`` for nodes that are now closer or newly reachable.

    The first iteration relaxes only the new edges; later ones relax only the outgoing edges of nodes that just
    improved. The cost therefore scales with the size of the change, and a batch with no new edges returns early.
    """
    new_edges = save(
        store.absent(EDGES, materialize(to_directed(batch).distinct())), n=F.count("*")
    )
    closer = (
        store.read(DISTANCES)
        .selectExpr("node_id", "distance AS old_distance", "distance")
        .limit(0)
    )
    if not new_edges.measures["n"]:
        return closer

    edges = new_edges.rows
    frontier = store.read_matching(
        DISTANCES, edges.select(F.col("src").alias("node_id")).distinct()
    )
    while (
        improved := save(_relax(store, edges, frontier, closer), n=F.count("*"))
    ).measures["n"]:
        frontier = improved.rows
        closer = closer.unionByName(improved.rows)
        edges = store.read_near(
            EDGES, frontier.select(F.col("node_id").alias("src"))
        ).union(new_edges.rows)
    min_distances = closer.groupBy("node_id", "old_distance").agg(
        F.min("distance").alias("distance")
    )
    return store.commit({EDGES: new_edges.rows, DISTANCES: min_distances})[
        DISTANCES
    ].select(*closer.columns)


def _relax(
    store: Store, edges: DataFrame, frontier: DataFrame, closer: DataFrame
) -> DataFrame:
    """Relax the edges leaving ``frontier``. Return nodes whose distance improves on both the store and ``closer``."""
    src_distances = frontier.filter(
        F.col("distance") < store.notes["max_depth"]
    ).selectExpr("node_id AS src", "distance")
    edges_by_dst = join_dimension(edges, src_distances, "src").groupBy(
        F.col("dst").alias("node_id")
    )
    candidates = materialize(
        edges_by_dst.agg((F.min("distance") + 1).alias("distance"))
    )
    stored = store.read_matching(DISTANCES, candidates).toDF("node_id", "old_distance")
    best_distances = closer.groupBy("node_id").agg(F.min("distance").alias("so_far"))
    joined = candidates.join(stored, "node_id", "left").join(
        best_distances, "node_id", "left"
    )
    return joined.filter("coalesce(distance < least(old_distance, so_far), true)").drop(
        "so_far"
    )
