"""Top-k search over learned vectors (a ``factors`` column) that avoids a full cross join.

The NumPy steps are closures, so executors do not need this package installed to run them.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.functions.measures import dot_product, fast_round, truncating_divide
from tallygraph.operators.ranking import top_k_per_group, with_global_row_number
from tallygraph.operators.skew import join_dimension
from tallygraph.session import choose_shuffle_partitions

# Limits on the number of users a task scores against one block, and on the number of scores it holds in memory.
_USERS_PER_TILE = 16_384
_MAX_SCORES = 1 << 18
# Norms are bucketed into log-scale bands, four per halving from the maximum. The last band holds all smaller norms.
_BANDS = 128

_SIGN_BITS = 32
# Limit on the number of vectors, and of candidate lists, that a task sorts.
_LISTS_PER_TASK = 250_000


def top_k_unseen_items(
    users: DataFrame, items: DataFrame, seen: DataFrame, k: int, block_size: int = 512
) -> DataFrame:
    """Return each user's exact top ``k`` items by inner product, excluding ``seen`` pairs.

    The output columns are ``user_id, place, item_id, affinity``.

    A score is bounded by the product of the item and user norms (Teflioudi, Gemulla and Mykytiuk, 2015), so the
    catalogue is split into blocks by descending norm. All users are scored against the first block, then only against
    blocks that could beat their ``k``-th best score. Popular items have by far the largest norms, so most users need
    only the first block. Scores are rounded to 10 decimals, and ties are broken by the lower id.
    """
    norm = F.sqrt(dot_product("factors", "factors"))
    saved_items = scratch.save(
        items.withColumn("length", norm), longest=F.max("length")
    )
    catalogue = with_global_row_number(saved_items.rows, [F.desc("length"), "item_id"])
    catalogue = catalogue.withColumn(
        "block", truncating_divide(F.col("place") - 1, F.lit(block_size))
    )
    shard = F.pmod(
        F.xxhash64("user_id"),
        F.lit(max(choose_shuffle_partitions(users), users.count() // _USERS_PER_TILE)),
    )
    users = users.select("user_id", "factors", shard.alias("shard"))

    def search_blocks(
        block_filter: str, queries: DataFrame, seen_pairs: DataFrame
    ) -> DataFrame:
        block_items = catalogue.where(block_filter)
        exclusions = join_dimension(
            seen_pairs,
            scratch.with_size_stats(block_items.select("item_id", "block")),
            "item_id",
        )
        return _top_k_per_tile(queries, block_items, exclusions, k)

    first_pass = scratch.materialize(
        search_blocks(
            "block = 0", users.withColumn("block", F.lit(0).cast("long")), seen
        )
    )
    thresholds = first_pass.groupBy("user_id").agg(
        F.when(F.count("*") == k, F.min("affinity") - 1e-9).alias("bar")
    )
    last_block = _last_block_with_min_norm(
        F.try_divide("bar", "length"), catalogue, saved_items.measures["longest"] or 1.0
    )
    pending_users = users.select("user_id", norm.alias("length")).join(
        thresholds, "user_id", "left"
    )
    pending_users = scratch.materialize(
        pending_users.select("user_id", last_block.alias("last")).where("last > 0")
    )
    pending_queries = users.join(pending_users, "user_id").select(
        *users.columns, F.expr("explode(sequence(1, last)) AS block")
    )
    pending_seen = join_dimension(seen, pending_users, "user_id", "left_semi")
    candidates = first_pass.union(
        search_blocks("block > 0", scratch.materialize(pending_queries), pending_seen)
    )
    ranked = top_k_per_group(candidates, "user_id", [F.desc("affinity"), "item_id"], k)
    return ranked.select("user_id", "place", "item_id", "affinity")


def _last_block_with_min_norm(
    min_norm: Column, catalogue: DataFrame, max_norm: float
) -> Column:
    """Return a block index after which no item reaches ``min_norm``, or the final block if ``min_norm`` is null."""

    def band_index(norm: Column) -> Column:
        return F.greatest(
            F.least(F.floor(-4 * F.log2(norm / max_norm)), F.lit(_BANDS - 1)), F.lit(0)
        ).cast("int")

    last_blocks = np.zeros(_BANDS, np.int64)
    for band, block in (
        catalogue.groupBy(band_index(F.col("length"))).agg(F.max("block")).collect()
    ):
        last_blocks[band] = block
    return F.lit(np.maximum.accumulate(last_blocks))[band_index(min_norm)]


def _top_k_per_tile(
    queries: DataFrame, catalogue: DataFrame, exclusions: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` items for each user and block in ``queries``. A tile is one item block and one user shard."""

    def score_tile(tile: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("item_id")
        result_batches = []
        ids = block["item_id"].to_numpy()
        item_factors = np.array(block["traits"].to_pylist())
        for batch in (
            tile.to_batches(max(1, _MAX_SCORES // len(ids))) if len(ids) else ()
        ):
            scores = np.round(
                batch["factors"].flatten().to_numpy().reshape(len(batch), -1)
                @ item_factors.T,
                10,
            )
            user_indices = np.repeat(
                np.arange(len(batch)),
                batch["hidden"].value_lengths().fill_null(0).to_numpy(),
            )
            scores[
                user_indices, np.searchsorted(ids, batch["hidden"].flatten().to_numpy())
            ] = -np.inf
            threshold = np.partition(scores, -min(k, len(ids)), axis=1)[
                :, -min(k, len(ids)), None
            ]
            above = scores > threshold
            tied = (scores == threshold) & (threshold > -np.inf)
            rows, columns = np.nonzero(
                above
                | tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
            )
            result_batches.append(
                pa.record_batch(
                    [batch["user_id"].take(rows), ids[columns], scores[rows, columns]],
                    schema,
                )
            )
        return pa.Table.from_batches(result_batches, schema)

    schema = pa.schema(
        {"user_id": pa.int64(), "item_id": pa.int64(), "affinity": pa.float64()}
    )
    exclusion_lists = exclusions.groupBy("user_id", "block").agg(
        F.collect_set("item_id").alias("hidden")
    )
    tiles = queries.join(exclusion_lists, ["user_id", "block"], "left").groupBy(
        "block", "shard"
    )
    blocks = join_dimension(
        queries.select("block", "shard").distinct(), catalogue, "block"
    )
    blocks = blocks.selectExpr(
        "block AS of", "shard AS to", "item_id", "factors AS traits"
    ).groupBy("of", "to")
    return tiles.cogroup(blocks).applyInArrow(
        score_tile, "user_id long, item_id long, affinity double"
    )


def find_nearest_items(
    items: DataFrame, k: int, orderings: int = 8, block_size: int = 1024, seed: int = 1
) -> DataFrame:
    """Return each item's approximate ``k`` nearest neighbours by cosine similarity of ``factors``.

    The output columns are ``item_id, place, neighbor_id, similarity``.

    Items are sorted by a locality-sensitive hash (the signs of random projections) and split into equal blocks that
    are searched exhaustively. Several independent orderings recover neighbours that one ordering puts in different
    blocks. No block exceeds ``block_size``, even if many items have the same vector.

    On random vectors of 8 factors, the hardest case, the defaults reach a recall@10 of at least 95% for up to 200,000
    items. Recall drops slowly with more items; increase ``orderings`` to raise it.
    """
    saved_items = scratch.save(
        items, n=F.count("*"), rank=F.max(F.array_size("factors"))
    )
    n_items = max(saved_items.measures["n"], 1)
    rank = saved_items.measures["rank"] or 1
    hyperplanes = np.random.default_rng(seed).normal(
        size=(rank, orderings * _SIGN_BITS)
    )
    bit_values = 1 << np.arange(_SIGN_BITS, dtype=np.int64)

    @F.pandas_udf("array<long>")
    def hash_vectors(factors: pd.Series) -> pd.Series:
        signs = (np.stack(factors) @ hyperplanes > 0).reshape(
            len(factors), orderings, -1
        )
        return pd.Series(list(signs @ bit_values))

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item_id")
        ids = block["item_id"].to_numpy().astype(np.int64)
        vectors = (
            block["factors"]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(ids), -1)
        )
        vectors = vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
        )
        cosines = vectors @ vectors.T
        np.fill_diagonal(cosines, -np.inf)
        n_neighbors = min(k, len(ids) - 1)
        top_indices = np.argpartition(-cosines, n_neighbors, axis=1)[:, :n_neighbors]
        offsets = np.arange(len(ids) + 1, dtype=np.int32) * n_neighbors
        neighbors = {
            "ids": ids[top_indices],
            "cosines": np.take_along_axis(cosines, top_indices, 1).astype(float),
        }
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values.ravel())
            for name, values in neighbors.items()
        }
        return pa.table({"item_id": ids, **list_columns})

    hashes = saved_items.rows.select(
        "item_id", F.posexplode(hash_vectors("factors")).alias("ordering", "code")
    )
    ranked = with_global_row_number(hashes, ["ordering", "code", "item_id"])
    blocks_per_ordering = -(-n_items // max(block_size, 2 * k + 2))
    block = truncating_divide(
        (F.col("place") - 1) * blocks_per_ordering, F.lit(n_items)
    )
    n_partitions = max(
        choose_shuffle_partitions(ranked), -(-n_items * orderings // _LISTS_PER_TASK)
    )
    candidates = (
        join_dimension(
            ranked.select("item_id", block.alias("block")), saved_items.rows, "item_id"
        )
        .repartition(n_partitions, "block")
        .groupBy("block")
        .applyInArrow(
            search_block, "item_id long, ids array<long>, cosines array<double>"
        )
    )
    return _merge_neighbor_lists(candidates.repartition(n_partitions, "item_id"), k)


def _merge_neighbor_lists(candidates: DataFrame, k: int) -> DataFrame:
    """Merge and deduplicate each item's candidate lists (one per ordering), exploding only the ``k`` nearest."""
    # Invert the id bits so that a descending sort breaks ties by the lower id.
    entries = F.zip_with(
        "cosines",
        "ids",
        lambda cosine, neighbor_id: F.struct(
            fast_round(cosine, 9).alias("cosine"),
            F.bitwise_not(neighbor_id).alias("id"),
        ),
    )
    merged = candidates.groupBy("item_id").agg(
        F.sort_array(F.flatten(F.collect_list(entries)), False).alias("found")
    )
    neighbor_lists = merged.selectExpr(
        "item_id", "found.id AS ids", "found.cosine AS cosines"
    )
    top_neighbors = F.transform(
        F.slice(F.array_distinct("ids"), 1, k),
        lambda inverted_id, index: F.struct(
            (index + 1).cast("long").alias("place"),
            F.bitwise_not(inverted_id).alias("neighbor_id"),
            F.element_at(
                "cosines", F.array_position("ids", inverted_id).cast("int")
            ).alias("similarity"),
        ),
    )
    return neighbor_lists.select("item_id", F.inline(top_neighbors))
