"""Block-partitioned alternating least squares (ALS).

The cells of the user-item matrix are partitioned into blocks by user, once. Each block solves its own users, so user
factors need no shuffle. Each item is assigned to one owner block. The other blocks send the owner a report with their
contribution to the item's normal equations, and the owner responds with the item's factors. A report holds either
partial sums or the raters' factors, whichever is smaller. This bounds the data an owner receives from each block,
regardless of item popularity.

Each additional block is another destination for an item's factors. A task therefore streams its block one slice at a
time and retains only per-item state, so that more cells result in larger blocks rather than more blocks.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.operators.blocks import (
    repartition_round_robin,
    pack_bytewise,
    resident,
    unpack_bytewise,
)
from tallygraph.operators.combining import get_rows_per_run
from tallygraph.operators.ratings import USER_ITEM_KEYS
from tallygraph.operators.skew import SHARD_COLUMN, KeySalter
from tallygraph.shipping import ship_package

# Use one block per core, adding more only when a task would otherwise hold too many items in memory.
_MAX_CELLS_PER_BLOCK = 32_000_000
_MAX_ITEMS_PER_OWNER = 250_000
# Each cell is processed with a factor vector, so it uses as much memory as several plain rows.
_ROWS_PER_CELL = 4
_IDS_PER_SOLVE = 1 << 15

# Block-level header rows have a negative slice number so they sort first. Block id = slice number modulo block count.
_SLICE_SCHEMA = "slice int, cells binary, users array<long>"
_MESSAGE_SCHEMA = "block int, slice int, content binary"
# Sentinel block id for the message in which an owner outputs the factors of all its items.
_RESULT_MARKER = -1

Batches = Iterable[pa.RecordBatch]


def fit_als_factors(
    cells: DataFrame,
    regularization: float,
    implicit: bool,
    rank: int,
    iterations: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return ``user_id, factors`` and ``item_id, factors`` after ``iterations`` rounds of solving items, then users."""
    ship_package(cells.sparkSession)
    salter = KeySalter(cells, "user_id")
    n_blocks = _choose_num_blocks(cells, salter)
    solver = _AlsSolver(rank, regularization, implicit, n_blocks, salter.hot_sizes)
    initial_factors = F.transform(
        "users",
        lambda user: F.array(
            *(
                F.xxhash64(F.lit(seed), F.lit(dim), user) / 2.0**63
                for dim in range(rank)
            )
        ),
    )
    with resident(
        _build_user_slices(cells, salter, n_blocks), n_blocks, "slice"
    ) as blocks:

        def map_blocks(
            func, responses: DataFrame, schema: str, *extra_columns
        ) -> DataFrame:
            """Apply ``func`` to each block. Responses join only the header row, so they are read once, before the cells."""
            received = repartition_round_robin(
                responses.filter(F.col("block") != _RESULT_MARKER), n_blocks
            ).selectExpr("block AS to", "content")
            joined = blocks.join(
                received.hint("merge"), F.expr("block = to AND slice < 0"), "left"
            )
            return joined.select(
                "block", "slice", "content", "cells", *extra_columns
            ).mapInArrow(func, schema)

        item_metadata = blocks.drop("users").mapInArrow(
            solver.count_items, _MESSAGE_SCHEMA
        )
        reports = map_blocks(
            solver.begin,
            item_metadata,
            _MESSAGE_SCHEMA,
            F.flatten(initial_factors).alias("start"),
        )
        for remaining_iterations in reversed(range(iterations)):
            responses = (
                repartition_round_robin(reports, n_blocks)
                .sortWithinPartitions("block", "slice")
                .mapInArrow(solver.answer, _MESSAGE_SCHEMA)
            )
            if salter.needed or not remaining_iterations:
                responses = scratch.materialize(responses)
            hot_equations = {}
            if salter.needed:
                partial_sums = map_blocks(
                    solver.hot_shares, responses, "id long, sums array<double>"
                )
                totals = F.array(
                    *(F.sum(F.col("sums")[term]) for term in range(solver.n_terms))
                )
                hot_equations = dict(partial_sums.groupBy("id").agg(totals).collect())
            if remaining_iterations:
                reports = map_blocks(
                    partial(solver.report, hot_equations), responses, _MESSAGE_SCHEMA
                )
        users = map_blocks(
            partial(solver.list_users, hot_equations),
            responses,
            "id long, factors array<double>",
        )
        items = responses.filter(F.col("block") == _RESULT_MARKER).mapInArrow(
            _unpack_item_vectors, "id long, factors array<double>"
        )
        users, items = (
            scratch.materialize(df.toDF(key, "factors"))
            for key, df in zip(USER_ITEM_KEYS, (users, items))
        )
    if salter.needed:
        is_hot = F.col("user_id").isin(list(hot_equations))
        users = users.filter(~is_hot).union(
            users.filter(is_hot).dropDuplicates(["user_id"])
        )
    return users, items


def _choose_num_blocks(cells: DataFrame, salter: KeySalter) -> int:
    n_cores = min(salter.width, cells.sparkSession.sparkContext.defaultParallelism)
    if salter.n_rows <= n_cores * _MAX_ITEMS_PER_OWNER:
        return n_cores
    n_items = cells.agg(F.approx_count_distinct("item_id")).first()[0]
    return max(
        n_cores,
        -(-salter.n_rows // _MAX_CELLS_PER_BLOCK),
        -(-n_items // _MAX_ITEMS_PER_OWNER),
    )


def _build_user_slices(cells: DataFrame, salter: KeySalter, n_blocks: int) -> DataFrame:
    """Return one row per slice of users with their packed cells, plus an empty header row for each ``block``."""
    n_slices = n_blocks * (
        salter.n_rows * _ROWS_PER_CELL // (n_blocks * get_rows_per_run(cells)) + 1
    )
    slice_id = F.pmod(
        F.pmod(F.xxhash64("user_id"), F.lit(n_slices)) + F.col(SHARD_COLUMN),
        F.lit(n_slices),
    ).cast("int")
    assigned_cells = salter.scatter(cells, "item_id").select(
        slice_id.alias("slice"),
        *(F.col(key).cast("long") for key in USER_ITEM_KEYS),
        F.col("value").cast("double"),
    )
    slices = (
        assigned_cells.repartitionById(n_slices, F.col("slice"))
        .groupBy("slice")
        .applyInArrow(_index_slice, _SLICE_SCHEMA)
    )
    headers = cells.sparkSession.range(-n_blocks, 0, numPartitions=1).selectExpr(
        "int(id) AS slice"
    )
    return slices.unionByName(headers, allowMissingColumns=True).withColumn(
        "block", F.pmod("slice", F.lit(n_blocks))
    )


def _index_slice(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by([(key, "ascending") for key in USER_ITEM_KEYS])
    user_ids, user_indices = np.unique(cells["user_id"].to_numpy(), return_inverse=True)
    item_ids, item_indices = np.unique(cells["item_id"].to_numpy(), return_inverse=True)
    packed = pack_bytewise(
        user_ids,
        item_ids,
        user_indices.astype(np.int32),
        item_indices.astype(np.int32),
        cells["value"].to_numpy(),
    )
    return pa.table(
        {"slice": cells["slice"][:1], "cells": [packed], "users": [user_ids]}
    )


def _group_by_block(
    batches: Batches,
) -> Iterator[tuple[int, list[pa.RecordBatch], Batches]]:
    """Yield each block's id, its header rows (negative slices), and an iterator over its data rows, or ``()`` if none."""
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for block_id, block_rows in groupby(rows, lambda row: row["block"][0].as_py()):
        headers, data_rows = [], ()
        for row in block_rows:
            if row["slice"][0].as_py() >= 0:
                data_rows = chain([row], block_rows)
                break
            headers.append(row)
        yield block_id, headers, data_rows


class _Slice:
    """A slice's sorted user and item ids, with each cell's user index (``raters``) and item index (``rated``)."""

    def __init__(self, row: pa.RecordBatch):
        self.row = row
        self.number = row["slice"][0].as_py()
        self.users, self.items, user_indices, item_indices, self.values = (
            unpack_bytewise(row["cells"][0].as_py())
        )
        self.raters = user_indices.astype(np.intp)
        self.rated = item_indices.astype(np.intp)


class _Block:
    """A block's sorted item ids, their factors, and a mask of those reported as sums. ``slices`` can be iterated only once."""

    def __init__(self, block_id: int, responses: list[pa.RecordBatch], rows: Batches):
        self.number = block_id
        self.slices = map(_Slice, rows)
        responses.sort(key=lambda row: row["content"][0].as_py())
        payloads = [_unpack_message(responses.pop()) for _ in range(len(responses))]
        self.items = np.sort(np.concatenate([payload[0] for payload in payloads]))
        self.summed = np.empty(len(self.items), bool)
        self.background = 0.0
        self.traits = np.empty((len(self.items), payloads[0][2].shape[1]))
        while payloads:
            ids, is_summed, item_factors, gram = payloads.pop()
            indices = np.searchsorted(self.items, ids)
            self.summed[indices], self.traits[indices] = is_summed, item_factors
            self.background += gram


def _blocks(batches: Batches) -> Iterator[_Block]:
    return (
        _Block(block_id, responses, rows)
        for block_id, responses, rows in _group_by_block(batches)
        if rows
    )


@dataclass(frozen=True)
class _AlsSolver:
    """Executor-side ALS computations. ``hot_sizes`` holds the cell counts of the few hot users salted across slices."""

    rank: int
    regularization: float
    implicit: bool
    width: int
    hot_sizes: dict[int, int]

    @property
    def n_terms(self) -> int:
        """Length of one id's packed normal equations: cell count, right-hand side, and the matrix's upper triangle."""
        return 1 + self.rank + self.rank * (self.rank + 1) // 2

    def count_items(self, batches: Batches) -> Batches:
        """Emit each block's item ids, without factors, flagging the items for which partial sums are the smaller report."""
        for block_id, _, rows in _group_by_block(batches):
            item_ids = np.empty(0, np.int64)
            counts = np.empty(0)
            for cells in map(_Slice, rows):
                item_ids, indices = np.unique(
                    np.r_[item_ids, cells.items], return_inverse=True
                )
                counts = np.bincount(indices, np.r_[counts, np.bincount(cells.rated)])
            is_summed = counts * self.rank > self.n_terms
            yield _pack_message(
                block_id,
                block_id - self.width,
                item_ids,
                is_summed,
                np.empty((len(item_ids), 0)),
                np.empty((0, 0)),
            )

    def begin(self, batches: Batches) -> Batches:
        """Emit the first reports, using the initial user factors in the ``start`` column."""
        for block in _blocks(batches):
            initial_factors = (
                (cells, cells.row["start"].flatten().to_numpy().reshape(-1, self.rank))
                for cells in block.slices
            )
            yield from self._report(block, initial_factors)

    def report(
        self, hot_equations: dict[int, list[float]], batches: Batches
    ) -> Batches:
        """Solve each block's user factors from the owners' responses and emit the next reports."""
        for block in _blocks(batches):
            yield from self._report(block, self._solve_users(block, hot_equations))

    def answer(self, batches: Batches) -> Batches:
        """Solve each owner's item factors and send every block the factors of the items it contains."""
        for owner, headers, slice_reports in _group_by_block(batches):
            items_by_block = {
                row["slice"][0].as_py() % self.width: _unpack_message(row)[:2]
                for row in headers
            }
            item_ids = np.unique(
                np.concatenate([ids for ids, _ in items_by_block.values()])
            )
            equations = np.zeros((len(item_ids), self.n_terms))
            user_gram = 0.0
            while headers:
                ids, is_summed, partial_sums, gram = _unpack_message(headers.pop())
                equations[np.searchsorted(item_ids, ids[is_summed])] += partial_sums
                user_gram += gram
            for ids, item_indices, user_factors, user_indices, values in map(
                _unpack_message, slice_reports
            ):
                equations[np.searchsorted(item_ids, ids)] += self._equations(
                    item_indices, len(ids), user_factors, user_indices, values
                )
            item_factors = self._solve(equations, user_gram)
            gram = item_factors.T @ item_factors
            for block_id, (ids, is_summed) in items_by_block.items():
                yield _pack_message(
                    block_id,
                    owner - self.width,
                    ids,
                    is_summed,
                    item_factors[np.searchsorted(item_ids, ids)],
                    gram,
                )
            yield _pack_message(
                _RESULT_MARKER, owner - self.width, item_ids, item_factors
            )

    def hot_shares(self, batches: Batches) -> Batches:
        """Emit each slice's partial sums for the normal equations of the hot users."""
        for block in _blocks(batches):
            for cells in block.slices:
                if (is_hot := np.isin(cells.users, list(self.hot_sizes))).any():
                    yield _to_vector_batch(
                        cells.users[is_hot],
                        self._user_equations(block, cells)[is_hot],
                        "sums",
                    )

    def list_users(
        self, hot_equations: dict[int, list[float]], batches: Batches
    ) -> Batches:
        """Emit each block's user factors. A hot user gets a duplicate row from each slice that contains it."""
        for block in _blocks(batches):
            yield from (
                _to_vector_batch(cells.users, user_factors)
                for cells, user_factors in self._solve_users(block, hot_equations)
            )

    def _report(
        self, block: _Block, solved_slices: Iterator[tuple[_Slice, np.ndarray]]
    ) -> Batches:
        """Emit individual raters' factors per slice, and partial sums once, after the whole block is aggregated."""
        owners = (
            block.items.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        ).astype(int) % self.width
        sum_indices = block.summed.cumsum() - 1
        partial_sums = np.zeros((block.summed.sum(), self.n_terms))
        gram = 0.0
        for cells, user_factors in solved_slices:
            user_weights = np.ones(len(cells.users))
            for index in np.flatnonzero(np.isin(cells.users, list(self.hot_sizes))):
                user_weights[index] = (
                    np.count_nonzero(cells.raters == index)
                    / self.hot_sizes[cells.users[index]]
                )
            gram += user_factors.T * user_weights @ user_factors
            block_indices = np.searchsorted(block.items, cells.items)
            is_summed = block.summed[block_indices]
            is_summed_cell = is_summed[cells.rated]
            item_indices = (is_summed.cumsum() - 1)[cells.rated[is_summed_cell]]
            partial_sums[sum_indices[block_indices[is_summed]]] += self._equations(
                item_indices,
                is_summed.sum(),
                user_factors,
                cells.raters[is_summed_cell],
                cells.values[is_summed_cell],
            )
            unsummed_cells = np.flatnonzero(~is_summed_cell)
            for owner, owner_indices in enumerate(
                self._by_owner(owners[block_indices[cells.rated[unsummed_cells]]])
            ):
                if len(owner_cells := unsummed_cells[owner_indices]):
                    owner_items, item_indices = np.unique(
                        cells.rated[owner_cells], return_inverse=True
                    )
                    required_users, user_indices = np.unique(
                        cells.raters[owner_cells], return_inverse=True
                    )
                    payload = (
                        cells.items[owner_items],
                        item_indices,
                        user_factors[required_users],
                        user_indices,
                        cells.values[owner_cells],
                    )
                    yield _pack_message(owner, cells.number, *payload)
        for owner, owner_items in enumerate(self._by_owner(owners)):
            is_summed = block.summed[owner_items]
            payload = (
                block.items[owner_items],
                is_summed,
                partial_sums[sum_indices[owner_items[is_summed]]],
                gram,
            )
            yield _pack_message(owner, block.number - self.width, *payload)

    def _by_owner(self, owners: np.ndarray) -> list[np.ndarray]:
        return np.split(
            np.argsort(owners, kind="stable"),
            np.bincount(owners, minlength=self.width).cumsum()[:-1],
        )

    def _user_equations(self, block: _Block, cells: _Slice) -> np.ndarray:
        item_factors = block.traits[np.searchsorted(block.items, cells.items)]
        return self._equations(
            cells.raters, len(cells.users), item_factors, cells.rated, cells.values
        )

    def _solve_users(
        self, block: _Block, hot_equations: dict[int, list[float]]
    ) -> Iterator[tuple[_Slice, np.ndarray]]:
        for cells in block.slices:
            equations = self._user_equations(block, cells)
            for index in np.flatnonzero(np.isin(cells.users, list(hot_equations))):
                equations[index] = hot_equations[cells.users[index]]
            yield cells, self._solve(equations, block.background)

    def _equations(
        self,
        ids: np.ndarray,
        n_ids: int,
        factors: np.ndarray,
        factor_indices: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        """Sum the cells' normal equation terms by id. An implicit value is the extra confidence in a preference of 1."""
        weight, target = (values, 1 + values) if self.implicit else (1.0, values)
        factor_columns = [
            np.ascontiguousarray(column)[factor_indices] for column in factors.T
        ]

        def iter_terms() -> Iterator[np.ndarray | None]:
            yield None
            yield from (target * column for column in factor_columns)
            for dim, column in enumerate(factor_columns):
                weighted = weight * column
                yield from (weighted * other for other in factor_columns[dim:])

        sums = np.empty((self.n_terms, n_ids))
        for index, term in enumerate(iter_terms()):
            sums[index] = np.bincount(ids, term, n_ids)
        return sums.T

    def _solve(self, equations: np.ndarray, gram: np.ndarray) -> np.ndarray:
        """Solve the normal equations. With implicit feedback, the fixed side's Gram matrix accounts for unobserved cells."""
        rank, (rows, columns) = self.rank, np.triu_indices(self.rank)
        factors = []
        for chunk in np.split(
            equations, range(_IDS_PER_SOLVE, len(equations), _IDS_PER_SOLVE)
        ):
            matrices = np.zeros((len(chunk), rank, rank))
            matrices[:, rows, columns] = matrices[:, columns, rows] = chunk[
                :, 1 + rank :
            ]
            matrices += (gram if self.implicit else 0.0) + self.regularization * chunk[
                :, :1, None
            ] * np.eye(rank)
            factors.append(
                np.linalg.solve(matrices, chunk[:, 1 : 1 + rank, None])[:, :, 0]
            )
        return np.concatenate(factors)


def _unpack_item_vectors(batches: Batches) -> Batches:
    for payload in (payload for batch in batches for payload in batch["content"]):
        yield _to_vector_batch(*unpack_bytewise(payload.as_py()))


def _pack_message(block_id: int, sender: int, *arrays: np.ndarray) -> pa.RecordBatch:
    routing_columns = {
        "block": pa.array([block_id], pa.int32()),
        "slice": pa.array([sender], pa.int32()),
    }
    return pa.record_batch({**routing_columns, "content": [pack_bytewise(*arrays)]})


def _unpack_message(message: pa.RecordBatch) -> list[np.ndarray]:
    return unpack_bytewise(message["content"][0].as_py())


def _to_vector_batch(
    ids: Sequence[int], matrix: np.ndarray, column_name: str = "factors"
) -> pa.RecordBatch:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.record_batch(
        {
            "id": pa.array(ids, pa.int64()),
            column_name: pa.ListArray.from_arrays(offsets, matrix.ravel()),
        }
    )
