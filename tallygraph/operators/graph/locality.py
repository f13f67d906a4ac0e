"""Locality-aware partitioning of a graph into blocks of bounded size that co-locate neighbors.

Most messages to a node then originate in one block, where they are combined before the shuffle. When messages are
much larger than a node id, the savings outweigh the few passes needed to compute the blocks.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.operators.blocks import repartition_round_robin, resident
from tallygraph.operators.graph.messaging import Graph, iterate, self_message_value
from tallygraph.operators.ranking import with_global_row_number
from tallygraph.operators.skew import ROWS_PER_SHARD_SETTING, join_dimension

_MIN_EDGES_PER_TASK = 1 << 14
_MAX_EDGES_PER_BLOCK = 1 << 18
# Up to this many edges, shuffling all messages is cheaper than clustering the graph.
_SMALL_GRAPH_EDGES = 100_000
_LABEL_PROPAGATION_STEPS = 4
# A node with more than this multiple of the average edge count is a hub and belongs to no single cluster.
_HUB_FACTOR = 16


class BlockPartitioning:
    """Assignment of nodes to blocks.

    ``seats`` holds each ``node_id``, its ``home`` block, and its ``span``: the number of blocks its edges are spread
    over. Only hubs have a span above 1. ``width`` is the number of partitions to distribute the blocks across.
    """

    def __init__(self, graph: Graph):
        self.graph, spark = graph, graph.spark
        loads = graph.nodes().selectExpr("node_id", "degree + 1 AS load")
        nodes = scratch.save(
            loads, total=F.sum("load"), hub_load=_HUB_FACTOR * F.avg("load")
        )
        total_load = nodes.measures["total"] or 1
        self._hub_load = nodes.measures["hub_load"]
        max_block_size = min(
            int(spark.conf.get(ROWS_PER_SHARD_SETTING, str(_MAX_EDGES_PER_BLOCK))),
            _MAX_EDGES_PER_BLOCK,
        )
        block_size = min(
            max(
                -(-total_load // spark.sparkContext.defaultParallelism),
                _MIN_EDGES_PER_TASK,
            ),
            max_block_size,
        )
        self.width = -(-total_load // max(block_size, _MIN_EDGES_PER_TASK))
        self._clustered = total_load > min(max_block_size, _SMALL_GRAPH_EDGES)
        labeled = nodes.rows.withColumn("label", F.col("node_id"))
        if self._clustered:
            labeled = iterate(labeled, self._relabel, _LABEL_PROPAGATION_STEPS)
            # Pointer jumping: labels are node ids, so adopting that node's label merges clusters that are still split.
            next_labels = labeled.selectExpr("node_id AS label", "label AS next")
            labeled = join_dimension(labeled, next_labels, "label").selectExpr(
                "node_id", "load", "next AS label"
            )
        assignments = with_global_row_number(
            labeled, ["label", "node_id"], {"so_far": "load"}
        ).selectExpr(
            "node_id",
            f"int((so_far - load) div {block_size}) AS home",
            f"int(greatest(load div {block_size}, 1)) AS span",
        )
        self.seats = scratch.materialize(assignments)

    def _relabel(self, labeled: DataFrame) -> DataFrame:
        """Run one step of label propagation.

        Votes are weighted by degree for fast convergence. Hub votes are excluded because they would merge all labels.
        """
        load = F.col("load")
        votes = F.sum(F.when(F.col("own"), 0).otherwise(load)).alias("votes")
        messages = self.graph.send(labeled).filter(
            F.col("own") | (load <= self._hub_load)
        )
        vote_totals = messages.groupBy("node_id", "label").agg(
            votes, self_message_value("load").alias("load")
        )
        top_label = F.max_by("label", F.col("votes") + F.xxhash64("label") / 2.0**65)
        return vote_totals.groupBy("node_id").agg(
            F.max(load).alias("load"), top_label.alias("label")
        )

    def links(self, assignments: DataFrame) -> DataFrame:
        """Send ``assignments``, including any extra columns, along all edges and assign each message a ``block``."""
        block = F.col("home") + F.pmod(F.xxhash64("node_id"), F.col("span")).cast("int")
        return self.graph.send(assignments).withColumn("block", block)

    @contextmanager
    def as_graph(self) -> Iterator["Graph | BlockedGraph"]:
        """Yield the graph, with its edges cached by block if it is large enough to benefit."""
        if not self._clustered:
            yield self.graph
            return
        links = self.links(self.seats).select("block", "sender", "node_id", "own")
        with resident(links, self.width, "sender") as cached:
            yield BlockedGraph(self, cached)


class BlockedGraph:
    """Unweighted, block-partitioned variant of ``Graph``. Node state must keep the ``address`` columns of ``nodes``."""

    address = ("home", "span")

    def __init__(self, partitioning: BlockPartitioning, links: DataFrame):
        self._blocks, self._links = partitioning, links

    def nodes(self) -> DataFrame:
        """Return ``node_id`` and the ``address`` columns for every node."""
        return self._blocks.seats

    def send(self, state: DataFrame, active: str | None = None) -> DataFrame:
        """See ``Graph.send``."""
        senders = state.withColumnRenamed("node_id", "sender")
        senders = senders.withColumn(
            "block", F.expr("explode(sequence(home, home + span - 1))")
        )
        messages = self._links.join(
            repartition_round_robin(senders, self._blocks.width).hint("merge"),
            ["block", "sender"],
        ).drop("block")
        return messages.filter(F.col("own") | F.col(active)) if active else messages
