"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Data vectors are projected onto a sphere by adding one dimension, and queries are normalized onto it. A higher inner
product then means a shorter distance (Bachrach et al., 2014), so the triangle inequality applies.

1. Assign each vector to the cell of its nearest pivot and compute summary statistics per cell.
2. Use the statistics to bound the distance from any query in a cell to its k-th nearest neighbor.
3. Group nearby query cells, and send each group only the data vectors that may lie within its bound.
4. Search each group in tiles of bounded size, then merge the per-tile results into the top k for each query.

The choice of pivots affects only how much is pruned, never the result. If the vectors have no cluster structure,
nothing can be pruned and the search degrades to a blocked cross join of the queries and the data.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.llm.batches import Columns, add_computed_columns, map_groups
from tallygraph.llm.sampling import sample_keys
from tallygraph.operators.ranking import top_k_per_group

_TILE_KEYS = ["group", "query_share", "data_share"]
_SAMPLE_PER_PIVOT = 16
_PIVOT_REFINEMENT_STEPS = 4
_MAX_SCORES_PER_BATCH = 2_000_000
# Distances on the unit sphere are computed in floating point, so widen the bounds by well over the rounding error.
_DISTANCE_TOLERANCE = 1e-5


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector is null or has a null or non-finite one."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.isnotnull(x) & (F.abs(x) < float("inf")))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(scale * x)))


@dataclass(frozen=True)
class _SphereProjection:
    """Projects vectors onto the unit sphere. ``radius`` is the maximum norm of the data vectors."""

    width: int
    radius: float

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Convert the vectors to rows of an integer matrix, zero-padding short ones."""
        matrix = np.zeros((len(vectors), self.width), np.int64)
        matrix[np.arange(self.width) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return matrix

    def points(self, vectors: pa.ListArray, are_queries: bool) -> np.ndarray:
        """Project the vectors onto the sphere. A zero query stays at the origin, equidistant from all data vectors."""
        matrix = self.matrix(vectors).astype(float)
        if are_queries:
            return np.pad(
                matrix / np.maximum(1, np.linalg.norm(matrix, axis=1, keepdims=True)),
                ((0, 0), (0, 1)),
            )
        matrix /= self.radius
        return np.column_stack(
            [matrix, np.sqrt(np.maximum(0, 1 - np.sum(matrix**2, axis=1)))]
        )


@dataclass(frozen=True)
class TopKJoin:
    """Finds the ``k`` data vectors with the highest inner product for each query.

    A tile holds about ``queries_per_tile`` queries and ``data_per_tile`` data vectors. Only summaries are collected
    (``k + 3`` rows for each of at most ``max_pivots`` cells), and only the cell-to-group routing tables are broadcast.
    """

    k: int
    max_pivots: int = 512
    queries_per_tile: int = 4_096
    data_per_tile: int = 8_192

    def search(
        self, queries: DataFrame, data: DataFrame, exclude_own_id: bool = True
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for two DataFrames with ``vec_id`` and an integer ``vector``.

        Each query gets ``k`` rows, or all data vectors if there are fewer, with ties broken by the lower id. Rows with
        a null id, vector or component are dropped. Rows are deduplicated by id, keeping the minimum vector. Short and
        empty vectors are zero-padded, and other columns are ignored. The result is empty if either input is empty.
        Raises ``ValueError`` if the norms are so large that a score could overflow 64 bits.
        """
        query_table = _materialize_vectors(queries)
        data_table = _materialize_vectors(data)
        query_stats = query_table.measures
        data_stats = data_table.measures
        if not (query_stats["n"] and data_stats["n"]):
            return queries.sparkSession.createDataFrame(
                [], "query_id long, rank int, vec_id long, score long"
            )
        max_score = query_stats["radius"] * data_stats["radius"]
        if max_score >= 2.0**62:
            raise ValueError(
                "These vectors are too long for their inner products to fit in 64 bits"
            )
        space = _SphereProjection(
            max(query_stats["width"], data_stats["width"]),
            max(1.0, data_stats["radius"]),
        )
        pivots = self._pivots(data_table.rows, space, data_stats["n"])
        assigned_queries = _assign_cells(query_table, space, pivots, are_queries=True)
        tiles = self.tiles(
            assigned_queries,
            _assign_cells(data_table, space, pivots, are_queries=False),
            pivots,
        )
        # Floating-point multiplication is much faster, and is exact as long as the sums stay below 2^53.
        search_tile = partial(
            _solve,
            space,
            self.k,
            exclude_own_id,
            np.float64 if max_score < 2.0**52 else np.int64,
        )
        candidates = map_groups(
            tiles, _TILE_KEYS, search_tile, "query_id long, vec_id long, score long"
        )
        ranked = top_k_per_group(
            candidates, "query_id", [F.desc("score"), "vec_id"], self.k
        )
        return ranked.select(
            "query_id", F.col("place").cast("int").alias("rank"), "vec_id", "score"
        )

    def tiles(
        self, queries: DataFrame, data: DataFrame, pivots: np.ndarray
    ) -> DataFrame:
        """Replicate each vector to every tile that needs it. Both inputs must have ``cell`` and ``distance`` columns.

        To handle skew, such as a third of all vectors being equal, groups with many queries or data vectors are
        hash-partitioned into shards (``query_share`` and ``data_share``).
        """
        spark = queries.sparkSession
        pivot_distances = _pairwise_distances(pivots, pivots)
        n_queries, query_radii = _summarize_cells(queries, len(pivots))
        n_data, data_radii = _summarize_cells(data, len(pivots))
        # Take k + 1 per cell, since one of them may be the query's own row.
        nearest = top_k_per_group(
            data.drop("vector"), "cell", ["distance", "vec_id"], self.k + 1
        ).toArrow()
        search_radii = _compute_search_radii(
            pivot_distances[:, nearest["cell"].to_numpy()]
            + nearest["distance"].to_numpy(),
            self.k,
            query_radii,
        )
        # Pruning bound: a data vector closer than this to its own pivot is too far from every query in the query cell.
        min_distances = (
            pivot_distances
            - (query_radii + search_radii + _DISTANCE_TOLERANCE)[:, None]
        )
        query_routes, data_routes = [], []
        for group, query_cells in enumerate(
            _group_query_cells(pivot_distances, n_queries, self.queries_per_tile)
        ):
            group_bounds = min_distances[query_cells].min(axis=0)
            data_cells = np.flatnonzero((n_data > 0) & (data_radii >= group_bounds))
            n_query_shards = int(
                -(-n_queries[query_cells].sum() // self.queries_per_tile)
            )
            n_data_shards = int(-(-n_data[data_cells].sum() // self.data_per_tile))
            query_routes.append(
                _build_routing_table(
                    query_cells,
                    np.zeros(len(query_cells)),
                    group,
                    n_query_shards,
                    n_data_shards,
                )
            )
            data_routes.append(
                _build_routing_table(
                    data_cells,
                    group_bounds[data_cells],
                    group,
                    n_query_shards,
                    n_data_shards,
                )
            )

        def route_to_tiles(
            vectors: DataFrame, routes: list[pa.Table], side: str, other_side: str
        ) -> DataFrame:
            joined = vectors.join(
                F.broadcast(
                    spark.createDataFrame(pa.concat_tables(routes).combine_chunks())
                ),
                "cell",
            )
            return joined.filter("distance >= least").select(
                "group",
                F.pmod(F.xxhash64("vec_id"), F.col(f"{side}_shares")).alias(
                    f"{side}_share"
                ),
                F.explode(
                    F.sequence(F.lit(0), F.col(f"{other_side}_shares") - 1)
                ).alias(f"{other_side}_share"),
                F.lit(side == "query").alias("is_query"),
                "vec_id",
                "vector",
            )

        return route_to_tiles(queries, query_routes, "query", "data").unionByName(
            route_to_tiles(data, data_routes, "data", "query")
        )

    def _pivots(
        self, data: DataFrame, space: _SphereProjection, n_rows: int
    ) -> np.ndarray:
        """Select pivots by running a few k-means iterations on a small hash-based sample of the data vectors."""
        n_pivots = min(self.max_pivots, int(np.ceil(np.sqrt(n_rows))))
        sample = sample_keys(
            data,
            "vec_id",
            _SAMPLE_PER_PIVOT * n_pivots,
            F.min("vector").alias("vector"),
        ).toArrow()
        points = space.points(sample["vector"].combine_chunks(), are_queries=False)
        pivots = np.unique(points[:n_pivots], axis=0)
        for _ in range(_PIVOT_REFINEMENT_STEPS):
            cells = _pairwise_distances(points, pivots).argmin(axis=1)
            pivots = np.array(
                [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
            )
        return pivots


def _materialize_vectors(vectors: DataFrame) -> scratch.MaterializedTable:
    """Materialize the valid vectors, deduplicated by id, and record their count, maximum dimension and maximum norm."""
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid = typed.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    deduplicated = valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return scratch.save(
        deduplicated,
        n=F.count("*"),
        width=F.max(F.size("vector")),
        radius=F.sqrt(F.max(squared_norm)),
    )


def _assign_cells(
    table: scratch.MaterializedTable,
    space: _SphereProjection,
    pivots: np.ndarray,
    are_queries: bool,
) -> DataFrame:
    """Add each vector's ``cell`` and ``distance`` to its pivot, materialize the result and discard the input table."""

    def find_nearest_pivots(vectors: pa.ListArray) -> Columns:
        distances = _pairwise_distances(space.points(vectors, are_queries), pivots)
        return {"cell": distances.argmin(axis=1), "distance": distances.min(axis=1)}

    assigned = scratch.materialize(
        add_computed_columns(
            table.rows,
            F.col("vector"),
            find_nearest_pivots,
            "cell long, distance double",
        )
    )
    table.discard()
    return assigned


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = np.sum(left**2, axis=1)[:, None] - 2 * left @ right.T
    squared_distances += np.sum(right**2, axis=1)
    return np.sqrt(
        np.maximum(squared_distances, 0, out=squared_distances), out=squared_distances
    )


def _summarize_cells(vectors: DataFrame, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's vector count and radius (the maximum distance from its pivot)."""
    summary = (
        vectors.groupBy("cell")
        .agg(F.count("*").alias("n"), F.max("distance").alias("radius"))
        .toArrow()
    )
    counts, radii = (
        np.bincount(summary["cell"], summary[name], n_cells) for name in ("n", "radius")
    )
    return counts, radii


def _compute_search_radii(
    distance_bounds: np.ndarray, k: int, query_radii: np.ndarray
) -> np.ndarray:
    """Return, for each query cell, a radius within which every query is guaranteed to find ``k + 1`` data vectors."""
    if distance_bounds.shape[1] <= k:
        return np.full(len(query_radii), np.inf)
    return query_radii + np.partition(distance_bounds, k, axis=1)[:, k]


def _group_query_cells(
    pivot_distances: np.ndarray, n_queries: np.ndarray, max_queries: int
) -> list[np.ndarray]:
    """Group non-empty query cells by proximity. Only a single-cell group may exceed ``max_queries``."""
    groups, remaining = [], np.flatnonzero(n_queries)
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[0], remaining], kind="stable")
        ]
        n_cells = max(
            1,
            np.searchsorted(np.cumsum(n_queries[remaining]), max_queries, side="right"),
        )
        groups.append(remaining[:n_cells])
        remaining = remaining[n_cells:]
    return groups


def _build_routing_table(
    cells: np.ndarray,
    min_distances: np.ndarray,
    group: int,
    n_query_shards: int,
    n_data_shards: int,
) -> pa.Table:
    constants = {
        "group": group,
        "query_shares": n_query_shards,
        "data_shares": n_data_shards,
    }
    return pa.table(
        {
            "cell": cells,
            "least": min_distances,
            **{name: np.full(len(cells), constants[name]) for name in constants},
        }
    )


def _solve(
    space: _SphereProjection,
    k: int,
    exclude_own_id: bool,
    number_type: type,
    tile: pa.Table,
) -> Columns:
    """Return each query's top-k candidates among the data vectors in one tile."""
    queries = tile.filter(tile["is_query"])
    data = tile.filter(pc.invert(tile["is_query"])).sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    if not (len(queries) and len(data)):
        return {"query_id": [], "vec_id": [], "score": []}
    query_matrix, data_matrix = (
        space.matrix(side["vector"].combine_chunks()).astype(number_type)
        for side in (queries, data)
    )
    results = []
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(data))
    for start in range(0, len(queries), batch_size):
        scores = query_matrix[start : start + batch_size] @ data_matrix.T
        rows, columns = _top_k_indices(scores, k + exclude_own_id)
        results.append(
            (
                query_ids[start + rows],
                data_ids[columns],
                scores[rows, columns].astype(np.int64),
            )
        )
    result_query_ids, neighbor_ids, scores = map(np.concatenate, zip(*results))
    keep_mask = (result_query_ids != neighbor_ids) | (not exclude_own_id)
    return {
        "query_id": result_query_ids[keep_mask],
        "vec_id": neighbor_ids[keep_mask],
        "score": scores[keep_mask],
    }


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``k`` highest scores in each row, breaking ties by the lowest column index."""
    kth_index = max(0, scores.shape[1] - k)
    kth_score = np.partition(scores, kth_index, axis=1)[:, kth_index, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above
        | (is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= remaining_slots))
    )
