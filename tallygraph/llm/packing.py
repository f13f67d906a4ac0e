"""Best-fit bin packing of pieces into training sequences, with lower bounds as optimality certificates.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit decreasing. A
dual-feasible function (Fekete and Schepers, 2001) gives a lower bound on the number of sequences a partition needs.
All partitions use the function with the tightest bound on the whole corpus, so a partition that meets its bound is
optimally packed and also cannot benefit from exchanging pieces with another. The remaining partitions are rebalanced
in pairs: each pair repacks its underfilled sequences together, one partition takes the fuller sequences and the other
the emptier ones, and new pairs are formed for the next round. Only lengths are shuffled during packing; the token ids
are joined to the result once at the end.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.llm.batches import Columns, map_groups, lengths_to_offsets
from tallygraph.operators.ranking import with_global_row_number
from tallygraph.operators.skew import join_dimension
from tallygraph.operators.summaries import count_by_key

PIECES_PER_PARTITION = 50_000

_PLACEMENT_SCHEMA = "item long, length long, partition long, bin long, offset long, n_sequences long, lower_bound long"
_BIN_BITS = 32
_STAIRCASE_STEPS = 16
_MAX_CUTOFFS = 512


@dataclass(frozen=True)
class DualFunction:
    """A dual-feasible function: a weight per length, such that items fitting in one bin total at most ``bin_weight``."""

    weights: np.ndarray
    bin_weight: int

    @classmethod
    def strongest(cls, counts: np.ndarray) -> "DualFunction":
        """Return the function with the highest lower bound, given the item count per length from 0 to the capacity.

        Each candidate applies a cutoff, which zeroes out short items and rounds up to the capacity any item that could
        only share a bin with short ones, optionally followed by a staircase function that rounds down to whole steps.
        """
        capacity = len(counts) - 1
        lengths = np.arange(len(counts))

        def generate_candidates() -> Iterator[DualFunction]:
            for cutoff in np.unique(
                np.linspace(0, capacity // 2, _MAX_CUTOFFS + 1).astype(np.int64)
            ):
                weights = np.where(
                    lengths > capacity - cutoff,
                    capacity,
                    np.where(lengths < cutoff, 0, lengths),
                )
                yield cls(weights, capacity)
                for n_steps in range(1, _STAIRCASE_STEPS + 1):
                    quotient, remainder = np.divmod(weights * (n_steps + 1), capacity)
                    yield cls(
                        np.where(
                            remainder == 0, weights * n_steps, quotient * capacity
                        ),
                        capacity * n_steps,
                    )

        return max(
            generate_candidates(),
            key=lambda candidate: candidate.weights @ counts / candidate.bin_weight,
        )

    def lower_bound(self, lengths: np.ndarray) -> int:
        """Return a lower bound on the number of bins needed to pack these items."""
        return int(-(-self.weights[lengths].sum() // self.bin_weight))


@dataclass(frozen=True)
class PackingResult:
    """The packed ``pieces``, plus ``certificates`` with each partition's ``n_sequences`` and ``lower_bound``."""

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Build the training sequences as ``sequence_id, length, ids, doc_ids, offsets``. Pieces must have ``ids``."""
        parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "parts"
        )
        return (
            self.pieces.groupBy("sequence_id")
            .agg(F.sum("length").alias("length"), parts)
            .select(
                "sequence_id",
                "length",
                F.aggregate(
                    "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
                ).alias("ids"),
                F.col("parts.doc_id").alias("doc_ids"),
                F.col("parts.offset").alias("offsets"),
            )
        )


def pack(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    max_exchanges: int = 3,
) -> PackingResult:
    """Assign a ``sequence_id`` and an ``offset`` to every row of ``pieces``, overwriting any existing such columns.

    The pieces in a sequence are contiguous from offset 0, and their total ``length`` is at most ``capacity``.
    Duplicate rows are packed as separate pieces, and pieces of equal length are placed in stored order. Rows whose
    length is null or not between 1 and ``capacity`` cannot be packed and get nulls. Empty input gives empty output.
    Exchange rounds never increase the sequence count, and they stop early once a round fails to reduce it.
    """
    input_df = pieces.drop("sequence_id", "offset")
    is_valid_length = F.col("length").between(1, capacity)
    indexed = input_df.select(
        F.monotonically_increasing_id().alias("item"),
        "length",
        F.struct("*").alias("row"),
    )
    items = scratch.materialize(indexed)
    counts = np.zeros(capacity + 1)
    for length, count in count_by_key(
        items.filter(is_valid_length), "length"
    ).collect():
        counts[length] = count
    dual = DualFunction.strongest(counts)
    partition = F.pmod(
        F.xxhash64("item"), F.lit(max(1, int(-(-counts.sum() // pieces_per_partition))))
    )
    partitioned = items.filter(is_valid_length).select(
        "item", F.col("length").cast("long"), partition.alias("partition")
    )
    initial_placements = map_groups(
        partitioned,
        ["partition"],
        partial(_pack_partition, capacity, dual),
        _PLACEMENT_SCHEMA,
    )
    placements = _rebalance_partitions(
        initial_placements,
        partial(_repack_partition_pair, capacity, dual),
        max_exchanges,
    )
    sequence_id = (F.shiftleft("partition", _BIN_BITS) + F.col("bin")).alias(
        "sequence_id"
    )
    joined = items.join(
        placements.select("item", sequence_id, "offset"), "item", "left"
    )
    return PackingResult(
        joined.select("row.*", "sequence_id", "offset"),
        _extract_certificates(placements),
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing items longest first into the fullest bin that can hold them."""
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r of the mask is set while some bin has exactly r units of free space.
    free_space_mask, n_bins, assignments = 0, 0, []
    order = np.argsort(-lengths, kind="stable")
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            target_bin = n_bins
            n_bins = n_bins + 1
        bins_by_free_space[free_space - length].append(target_bin)
        free_space_mask |= 1 << (free_space - length)
        assignments.append(target_bin)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def _rebalance_partitions(
    placements: DataFrame,
    repack_pair: Callable[[pa.Table], Columns],
    max_exchanges: int,
) -> DataFrame:
    """Exchange pieces between pairs of partitions that exceed their lower bound, forming new pairs each round."""
    exceeds_bound = F.col("n_sequences") > F.col("lower_bound")
    is_sequence_start = F.col("offset") == 0
    metrics = {
        "sequences": F.count_if(is_sequence_start),
        "open_sequences": F.count_if(is_sequence_start & exceeds_bound),
        "open_partitions": F.count_if(
            is_sequence_start & exceeds_bound & (F.col("bin") == 0)
        ),
    }
    current = scratch.save(placements, **metrics)
    optimal_dfs = []
    for seed in range(max_exchanges):
        if current.measures["open_partitions"] < 2:
            break
        n_sequences_before = current.measures["open_sequences"]
        optimal_dfs.append(current.rows.filter(~exceeds_bound))
        order = [F.xxhash64("partition", F.lit(seed)), "partition"]
        ranked = with_global_row_number(
            _extract_certificates(current.rows).filter(exceeds_bound), order
        )
        paired = join_dimension(
            current.rows,
            ranked.selectExpr("partition", "(place - 1) div 2 AS pair"),
            "partition",
        )
        current = scratch.save(
            map_groups(paired, ["pair"], repack_pair, _PLACEMENT_SCHEMA), **metrics
        )
        if current.measures["sequences"] == n_sequences_before:
            break
    return reduce(DataFrame.unionByName, optimal_dfs, current.rows)


def _extract_certificates(placements: DataFrame) -> DataFrame:
    return placements.filter("bin = 0 AND offset = 0").select(
        "partition", "n_sequences", "lower_bound"
    )


def _pack_partition(capacity: int, dual: DualFunction, group: pa.Table) -> Columns:
    items, lengths, partitions = _to_sorted_arrays(group, "item", "length", "partition")
    return _build_placements(
        items, lengths, partitions, best_fit_decreasing(lengths, capacity), dual
    )


def _repack_partition_pair(
    capacity: int, dual: DualFunction, pair: pa.Table
) -> Columns:
    """Repack two partitions' underfilled bins together, then give one the fullest bins, up to half of the items."""
    items, lengths, partitions, bins = _to_sorted_arrays(
        pair, "item", "length", "partition", "bin"
    )
    bins = np.unique((partitions << _BIN_BITS) + bins, return_inverse=True)[1]
    in_underfilled_bin = np.bincount(bins, lengths)[bins] < capacity
    repacked = best_fit_decreasing(lengths[in_underfilled_bin], capacity)
    if len(np.unique(repacked)) <= len(np.unique(bins[in_underfilled_bin])):
        bins[in_underfilled_bin] = bins.max() + 1 + repacked
    bins_by_fill = np.argsort(-np.bincount(bins, lengths), kind="stable")
    fullest_bins = bins_by_fill[
        np.cumsum(np.bincount(bins)[bins_by_fill]) <= len(items) // 2
    ]
    partitions = np.where(
        np.isin(bins, fullest_bins), partitions.min(), partitions.max()
    )
    return _build_placements(items, lengths, partitions, bins, dual)


def _to_sorted_arrays(group: pa.Table, *names: str) -> list[np.ndarray]:
    return [column.to_numpy() for column in group.sort_by("item").select(names).columns]


def _build_placements(
    items: np.ndarray,
    lengths: np.ndarray,
    partitions: np.ndarray,
    bins: np.ndarray,
    dual: DualFunction,
) -> Columns:
    """Renumber each partition's bins from 0, compute item offsets, and add its bin count and lower bound."""
    columns = {
        name: np.empty(len(items), np.int64)
        for name in ("bin", "offset", "n_sequences", "lower_bound")
    }
    for partition in np.unique(partitions):
        rows = np.flatnonzero(partitions == partition)
        rows = rows[np.lexsort((-lengths[rows], bins[rows]))]
        _, bin_starts, bin_ids = np.unique(
            bins[rows], return_index=True, return_inverse=True
        )
        offsets = lengths_to_offsets(lengths[rows])[:-1]
        columns["bin"][rows], columns["offset"][rows] = (
            bin_ids,
            offsets - offsets[bin_starts][bin_ids],
        )
        columns["n_sequences"][rows], columns["lower_bound"][rows] = len(
            bin_starts
        ), dual.lower_bound(lengths[rows])
    return {"item": items, "length": lengths, "partition": partitions, **columns}
