"""Message-passing primitives for iterative graph algorithms, which repeatedly join node state to the edges."""

import uuid
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.operators.graph.edges import to_directed
from tallygraph.operators.skew import SHARD_COLUMN, KeySalter
from tallygraph.session import CODEGEN_CACHE_SETTINGS, default_settings

# Number of steps per query. Bounds recomputation after an executor failure and keeps the plan small enough to optimize.
CHECKPOINT_INTERVAL = 5


class Graph:
    """A directed graph whose edges are partitioned and sorted once, so that each step shuffles only node state.

    Duplicate edges are aggregated into a ``weight``, and hub edges are salted across several partitions. Every node
    also has a self-edge, flagged ``own``, that carries its state from one step to the next; its weight is the number
    of actual self-loops. Use the graph as a context manager so that the cached edges are unpersisted on exit.
    """

    # Columns from ``nodes`` that ``send`` requires in the state, in addition to ``node_id``.
    address: tuple[str, ...] = ()

    def __init__(self, edges: DataFrame):
        self.spark = edges.sparkSession
        edges = to_directed(edges)
        self._salt = KeySalter(edges.withColumnRenamed("src", "sender"), "sender")
        self._keys = ["sender", SHARD_COLUMN] if self._salt.needed else ["sender"]
        # A small graph has fewer partitions than spark.sql.shuffle.partitions, and Spark would reshuffle it to match.
        self._narrowed = self._salt.width < int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        with_self_edges = edges.selectExpr(
            "stack(3, src, dst, 1, src, src, 0, dst, dst, 0) AS (sender, node_id, weight)"
        )
        weighted_edges = with_self_edges.groupBy("sender", "node_id").agg(
            F.sum("weight").alias("weight")
        )
        self._cached = (
            self._salt.scatter(weighted_edges, "node_id")
            .select(
                *self._keys,
                "node_id",
                "weight",
                (F.col("sender") == F.col("node_id")).alias("own"),
            )
            .repartition(self._salt.width, *self._keys)
            .sortWithinPartitions(*self._keys)
            # Identical plans share a cache entry. Make this one unique so another job cannot unpersist it mid-step.
            .withColumn("_owner", F.lit(uuid.uuid4().hex))
            .persist()
        )
        self._links = self._cached.drop("_owner")
        summary = self._links.agg(
            F.count_if("own"), F.bit_xor(F.xxhash64("sender", "node_id", "weight"))
        )
        self.n_nodes, self.fingerprint = summary.first()

    def __enter__(self) -> "Graph":
        self._cleanup = ExitStack()
        self._cleanup.callback(self._cached.unpersist)
        self._cleanup.enter_context(
            default_settings(self.spark, CODEGEN_CACHE_SETTINGS)
        )
        return self

    def __exit__(self, *_) -> None:
        self._cleanup.close()

    def nodes(self) -> DataFrame:
        """Return ``node_id, degree`` for every node, where ``degree`` is the out-degree."""
        return self._links.groupBy(F.col("sender").alias("node_id")).agg(
            F.sum("weight").alias("degree")
        )

    def send(self, state: DataFrame, active: str | None = None) -> DataFrame:
        """Send each row of ``state`` as a message along the outgoing edges of its ``node_id``.

        Each message has the receiver as ``node_id``, plus ``sender``, ``weight``, ``own`` and the remaining state
        columns. If ``active`` names a boolean column, inactive nodes send a message only to themselves.
        """
        senders = self._salt.replicate(state.withColumnRenamed("node_id", "sender"))
        if self._narrowed:
            senders = senders.repartition(self._salt.width, *self._keys)
        messages = self._links.join(senders.hint("merge"), self._keys).drop(
            SHARD_COLUMN
        )
        return messages.filter(F.col("own") | F.col(active)) if active else messages

    def tally(self, state: DataFrame, value_col: str) -> DataFrame:
        """Count the ``votes`` for each value of ``value_col`` among a node and its neighbors.

        Requires edges in both directions. Without hubs, a single shuffle by node serves both this count and the
        caller's next aggregation by node. With hubs, votes are partially aggregated before the shuffle.
        """
        messages = self.send(state).select("node_id", value_col)
        if not self._salt.needed:
            messages = messages.repartition(self._salt.width, "node_id")
        return messages.groupBy("node_id", value_col).agg(F.count("*").alias("votes"))


def self_message_value(column: str) -> Column:
    """Return an aggregate that selects ``column`` from a node's message to itself, or null if there is none."""
    return F.expr(f"first(if(own, {column}, NULL), true)")


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    max_steps: int | None = None,
    until: Column | None = None,
) -> DataFrame:
    """Apply ``step`` up to ``max_steps`` times or until the aggregate ``until`` is true, checkpointing periodically.

    ``until`` is evaluated during each checkpoint write, so it needs no extra pass over the data.
    """
    measures = {} if until is None else {"finished": until}
    previous_checkpoint, steps_done = None, 0
    while max_steps is None or steps_done < max_steps:
        batch_size = (
            CHECKPOINT_INTERVAL
            if max_steps is None
            else min(CHECKPOINT_INTERVAL, max_steps - steps_done)
        )
        for _ in range(batch_size):
            state = step(state)
        checkpoint = scratch.save(state, **measures)
        if previous_checkpoint:
            previous_checkpoint.discard()
        previous_checkpoint = checkpoint
        state = checkpoint.rows
        steps_done = steps_done + batch_size
        if checkpoint.measures.get("finished"):
            break
    return state
