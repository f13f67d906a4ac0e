"""Breadth-first search that checkpoints every level, so a new process can resume an interrupted run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.operators.graph import paths
from tallygraph.operators.graph.messaging import Graph
from tallygraph.sources.store import Store, Table

LEVELS_TABLE = Table("levels", "node_id long, distance int, arrivals long")


def search(
    store: Store, edges: DataFrame, source: int, max_depth: int = paths.MAX_DEPTH
) -> DataFrame:
    """Return the same rows as ``paths.distances``, computing only the levels not yet in the store.

    Raises an error if the store was initialized with a different source node or different edges.
    """
    with Graph(edges) as graph:
        metadata = {"source": source, "graph": graph.fingerprint}
        store.require(**metadata)
        if store.is_empty:
            store.create(
                {
                    LEVELS_TABLE: paths.create_initial_frontier(
                        graph.spark, source, distance=0, arrivals=0
                    )
                },
                **metadata
            )
        # Level d is committed as version d + 1. An empty level does not increment the version, which ends the loop.
        depth = store.version - 1
        while depth < min(store.version, max_depth):
            visited = store.read(LEVELS_TABLE)
            frontier = visited.filter(F.col("distance") == depth)
            store.commit(
                {
                    LEVELS_TABLE: paths.compute_next_level(
                        graph, frontier, visited, paths.arrivals()
                    )
                }
            )
            depth += 1
    return store.read(LEVELS_TABLE).filter(F.col("distance") <= max_depth)
