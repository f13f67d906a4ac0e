"""Batched multi-source implementation of Brandes' shortest-path accumulation.

Nodes are partitioned into blocks with roughly equal edge counts, and sources are split into batches. The state of
each (block, batch) pair is a chunk: a sparse source-by-node matrix serialized in the ``piece`` column. Each step
multiplies every chunk by its block's adjacency matrix, shuffles the products to their destination blocks, and sums
them there.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.operators.blocks import repartition_round_robin, pack, resident, unpack
from tallygraph.operators.graph.locality import BlockPartitioning
from tallygraph.operators.skew import join_dimension
from tallygraph.shipping import ship_package

# Together with the block size, this bounds the size of each task's matrices regardless of graph size.
_SOURCES_PER_BATCH = 32

_CHUNK_SCHEMA = "block int, batch int, piece binary"
_CHUNK_ARROW_SCHEMA = pa.schema(
    {"block": pa.int32(), "batch": pa.int32(), "piece": pa.binary()}
)
_CREDIT_ARROW_SCHEMA = _CHUNK_ARROW_SCHEMA.append(
    pa.field("credits", pa.list_(pa.float64()))
)


def compute_path_credits(
    partitioning: BlockPartitioning, sources: DataFrame, max_depth: int
) -> DataFrame:
    """Return ``node_id, credit`` for every node of a graph that has edges in both directions.

    ``sources`` is a small sample of ``node_id, chance`` rows, where ``chance`` is the sampling probability. A node's
    credit is the sum, over all source-target pairs, of the fraction of shortest paths that pass through the node,
    multiplied by its relative position along those paths and divided by the source's sampling probability.
    """
    spark = partitioning.graph.spark
    ship_package(spark)
    slot = F.row_number().over(Window.partitionBy("home").orderBy("node_id")) - 1
    assignments = scratch.materialize(partitioning.seats.withColumn("slot", slot))
    source_rows = sorted(
        assignments.join(F.broadcast(sources), "node_id")
        .select("home", "slot", "chance")
        .collect()
    )
    credits = assignments.selectExpr("home AS block", "slot", "node_id", "0D AS credit")
    if source_rows:
        probabilities = np.ones(
            (-(-len(source_rows) // _SOURCES_PER_BATCH), _SOURCES_PER_BATCH)
        )
        probabilities.flat[: len(source_rows)] = [
            source.chance for source in source_rows
        ]
        spans = dict(assignments.filter("span > 1").select("home", "span").collect())
        with resident(
            _build_edge_blocks(partitioning, assignments), partitioning.width
        ) as cached:
            links = _EdgeBlocks(cached, spans, partitioning.width)
            levels = _count_shortest_paths(
                links,
                spark.createDataFrame(_build_initial_level(source_rows)),
                max_depth,
            )
            for level in _backpropagate_credits(links, levels, probabilities):
                level_credits = level.select(
                    "block", F.posexplode("credits").alias("slot", "credit")
                ).filter("credit > 0")
                credits = credits.unionByName(level_credits, allowMissingColumns=True)
    totals = credits.groupBy("block", "slot").agg(
        F.max("node_id").alias("node_id"), F.sum("credit").alias("credit")
    )
    return totals.select("node_id", "credit")


def _build_edge_blocks(
    partitioning: BlockPartitioning, assignments: DataFrame
) -> DataFrame:
    """Return one row per block, with its outgoing edges serialized in the ``links`` column."""
    receivers = assignments.selectExpr("node_id", "home AS to_block", "slot AS to_slot")
    links = join_dimension(
        partitioning.links(assignments).filter("NOT own"), receivers, "node_id"
    )
    links = repartition_round_robin(
        links.select("block", "slot", "to_block", "to_slot"), partitioning.width
    )
    return links.groupBy("block").applyInArrow(_index_edges, "block int, links binary")


def _index_edges(links: pa.Table) -> pa.Table:
    links = links.sort_by("slot")
    addresses = (
        links["to_block"].to_numpy().astype(np.int64) << 32
        | links["to_slot"].to_numpy()
    )
    receivers, receiver_indices = np.unique(addresses, return_inverse=True)
    packed = pack(
        links["slot"].to_numpy(), receiver_indices.astype(np.int32), receivers
    )
    return pa.table({"block": links["block"][:1], "links": [packed]})


class _EdgeBlocks:
    """Cached edge blocks. ``spans`` maps each hub's home block to the number of blocks its edges are spread over."""

    def __init__(self, blocks: DataFrame, spans: dict[int, int], width: int):
        self._blocks = blocks
        self._spans = spans
        self._width = width

    def step(
        self, frontier: DataFrame | None, retained_levels: Sequence[DataFrame]
    ) -> GroupedData:
        """Propagate ``frontier`` one hop, union it with ``retained_levels``, and group by block and batch."""
        chunk_dfs = [level.withColumn("kept", F.lit(True)) for level in retained_levels]
        if frontier is not None:
            frontier = frontier.select(*_CHUNK_ARROW_SCHEMA.names)
            if self._spans:
                spans = F.map_from_arrays(
                    F.lit(list(self._spans)), F.lit(list(self._spans.values()))
                )
                last_block = (
                    F.col("block")
                    + F.coalesce(F.try_element_at(spans, "block"), F.lit(1))
                    - 1
                )
                frontier = frontier.withColumn(
                    "block", F.explode(F.sequence("block", last_block))
                )
            joined = repartition_round_robin(frontier, self._width).join(
                self._blocks.hint("merge"), "block"
            )
            chunk_dfs.append(
                joined.mapInArrow(_multiply_by_adjacency, _CHUNK_SCHEMA).withColumn(
                    "kept", F.lit(False)
                )
            )
        return repartition_round_robin(
            reduce(DataFrame.union, chunk_dfs), self._width
        ).groupBy("block", "batch")


def _pack_chunk(slots: np.ndarray, matrix: np.ndarray) -> bytes | None:
    """Serialize the positive entries of a matrix with one column per slot, or return None if there are none."""
    positive_mask = matrix > 0
    column_mask = positive_mask.any(axis=0)
    if not column_mask.any():
        return None
    return pack(
        np.diff(slots[column_mask], prepend=0).astype(np.int32),
        np.packbits(positive_mask[:, column_mask]),
        matrix[positive_mask],
    )


def _unpack_chunk(
    chunk: bytes,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Deserialize a chunk into its slots and one ``(indices, values)`` pair per source, indexing into those slots."""
    slot_deltas, bitmap, values = unpack(chunk)
    indices = [
        np.flatnonzero(row)
        for row in np.unpackbits(bitmap).view(bool).reshape(_SOURCES_PER_BATCH, -1)
    ]
    return slot_deltas.cumsum(), list(
        zip(indices, np.split(values, np.cumsum([len(row) for row in indices])))
    )


def _multiply_by_adjacency(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        senders, receiver_indices, receivers = unpack(row["links"])
        slots, entries = _unpack_chunk(row["piece"])
        edge_offsets = np.searchsorted(senders, slots)
        degrees = np.searchsorted(senders, slots, "right") - edge_offsets
        sums = np.empty((_SOURCES_PER_BATCH, len(receivers)))
        for source, (indices, values) in enumerate(entries):
            counts = degrees[indices]
            edge_indices = np.repeat(
                edge_offsets[indices] + counts - counts.cumsum(), counts
            ) + np.arange(counts.sum())
            sums[source] = np.bincount(
                receiver_indices[edge_indices],
                np.repeat(values, counts),
                len(receivers),
            )
        blocks, starts = np.unique(receivers >> 32, return_index=True)
        chunks = map(
            _pack_chunk,
            np.split(receivers & 0xFFFFFFFF, starts[1:]),
            np.split(sums, starts[1:], axis=1),
        )
        yield pa.record_batch(
            [blocks.tolist(), [row["batch"]] * len(blocks), list(chunks)],
            _CHUNK_ARROW_SCHEMA,
        ).drop_null()


def _sum_chunks(group: pa.Table) -> np.ndarray:
    """Return two source-by-slot matrices: the sum of the incoming chunks and the sum of the retained chunks."""
    sums = np.zeros((2, _SOURCES_PER_BATCH, 0))
    for chunk, is_retained in zip(group["piece"], group["kept"].to_pylist()):
        slots, entries = _unpack_chunk(chunk.as_py())
        if slots[-1] >= sums.shape[2]:
            sums = np.pad(sums, [(0, 0), (0, 0), (0, slots[-1] + 1 - sums.shape[2])])
        for total, (indices, values) in zip(sums[int(is_retained)], entries):
            total[slots[indices]] += values
    return sums


def _to_chunk_row(group: pa.Table, matrix: np.ndarray) -> dict[str, Sequence]:
    chunk = _pack_chunk(np.arange(matrix.shape[1]), matrix)
    return {"block": group["block"][:1], "batch": group["batch"][:1], "piece": [chunk]}


def _build_initial_level(sources: Sequence[tuple[int, int, float]]) -> pa.Table:
    rows, identity = [], np.eye(_SOURCES_PER_BATCH)
    for index, (block, slot, _) in enumerate(sources):
        batch, source = divmod(index, _SOURCES_PER_BATCH)
        rows.append(
            {
                "block": block,
                "batch": batch,
                "piece": _pack_chunk(np.array([slot]), identity[:, [source]]),
            }
        )
    return pa.Table.from_pylist(rows, _CHUNK_ARROW_SCHEMA)


def _count_shortest_paths(
    links: _EdgeBlocks, initial_level: DataFrame, max_depth: int
) -> list[DataFrame]:
    """Return one DataFrame per BFS level with the number of shortest paths from each source.

    In an undirected graph, a step can only revisit nodes in the last two levels, so only those need to be checked.
    """
    levels = [initial_level]
    while len(levels) <= max_depth:
        level = scratch.save(
            links.step(levels[-1], levels[-2:]).applyInArrow(
                _filter_newly_reached, _CHUNK_SCHEMA
            ),
            n=F.count("*"),
        )
        if not level.measures["n"]:
            break
        levels.append(level.rows)
    return levels


def _filter_newly_reached(group: pa.Table) -> pa.Table:
    path_counts, visited = _sum_chunks(group)
    return pa.table(
        _to_chunk_row(group, np.where(visited > 0, 0.0, path_counts)),
        _CHUNK_ARROW_SCHEMA,
    ).drop_null()


def _backpropagate_credits(
    links: _EdgeBlocks, levels: list[DataFrame], probabilities: np.ndarray
) -> list[DataFrame]:
    """Process the levels deepest first, computing per-slot ``credits`` and the chunks to propagate to the next one."""
    frontier, credit_levels = None, []
    for distance in range(len(levels) - 1, 0, -1):
        credit_fn = _make_credit_fn(distance, probabilities)
        groups = links.step(frontier, [levels[distance]])
        frontier = scratch.materialize(
            groups.applyInArrow(credit_fn, f"{_CHUNK_SCHEMA}, credits array<double>")
        )
        credit_levels.append(frontier)
    return credit_levels[1:]


def _make_credit_fn(
    distance: int, probabilities: np.ndarray
) -> Callable[[pa.Table], pa.Table]:
    """Build the ``applyInArrow`` function that computes credits for the level at ``distance``.

    ``dependencies`` sums ``1 / (path count * path length)`` over the shortest-path continuations to deeper targets.
    """

    def compute_credits(group: pa.Table) -> pa.Table:
        dependencies, path_counts = _sum_chunks(group)
        credits = (
            dependencies
            * path_counts
            * distance
            / probabilities[group["batch"][0].as_py(), :, None]
        ).sum(axis=0)
        propagated = np.where(
            path_counts > 0,
            dependencies + 1 / (np.maximum(path_counts, 1) * distance),
            0.0,
        )
        return pa.table(
            {**_to_chunk_row(group, propagated), "credits": [credits]},
            _CREDIT_ARROW_SCHEMA,
        ).drop_null()

    return compute_credits
