"""Skew-resistant joins that keep work distributed when one key dominates the data, without dropping rows."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallygraph.scratch import with_size_stats
from tallygraph.session import choose_shuffle_partitions

SHARD_COLUMN = "_shard"

ROWS_PER_SHARD_SETTING = "spark.tallygraph.rowsPerShard"
MEMBERS_PER_BLOCK_SETTING = "spark.tallygraph.membersPerBlock"

_MIN_ROWS_PER_SHARD = 100_000
_MEMBERS_PER_BLOCK = 256


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with few rows per key (inner, left, left_semi or left_anti).

    Spark broadcasts the dimension if it is small enough; otherwise adaptive query execution (AQE) splits the skewed
    partitions. AQE skips that optimization if it would break a partitioning shared with an aggregation before or
    after the join. Joining on a one-to-one function of the key prevents the partitioning from being shared.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_keys = {key: f"_lookup_{key}" for key in join_keys}
    conditions = []
    for key, lookup_key in lookup_keys.items():
        key_fn = (
            "~" if isinstance(fact_df.schema[key].dataType, IntegralType) else "array"
        )
        conditions.append(
            f"`{lookup_key}` IS NOT NULL AND {key_fn}(`{key}`) = {key_fn}(`{lookup_key}`)"
        )
    joined_df = fact_df.join(
        dimension_df.withColumnsRenamed(lookup_keys),
        F.expr(" AND ".join(conditions)),
        how,
    )
    return joined_df.drop(*lookup_keys.values())


class KeySalter:
    """Salts hot keys across shards, for data that adaptive query execution cannot repartition.

    A key is hot if its row count exceeds the shard size: by default half an average partition, and at least 100,000.
    Only the ``width`` most frequent keys are considered, which bounds the data collected and broadcast. Any other
    key has fewer rows than an average partition.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.width = choose_shuffle_partitions(rows)
        self._key = key
        counts_df = rows.filter(F.isnotnull(key)).rollup(key).count()
        # The first row is the rollup's grand total.
        top_keys = (
            counts_df.orderBy(F.desc("count"), F.asc_nulls_first(key))
            .limit(1 + self.width)
            .toArrow()
        )
        total_rows, *key_counts = top_keys["count"].to_pylist() or [0]
        default_shard_size = max(_MIN_ROWS_PER_SHARD, total_rows // (2 * self.width))
        shard_size = int(
            rows.sparkSession.conf.get(ROWS_PER_SHARD_SETTING, str(default_shard_size))
        )
        shard_counts = [
            min(self.width, math.ceil(count / shard_size))
            for count in key_counts
            if count > shard_size
        ]
        self.n_rows = total_rows
        self.needed = bool(shard_counts)
        self.hot_sizes = dict(
            zip(top_keys[key].to_pylist()[1:], key_counts[: len(shard_counts)])
        )
        if self.needed:
            hot_keys = pa.table(
                {
                    key: top_keys[key].slice(1, len(shard_counts)),
                    "_shards": pa.array(shard_counts, pa.int32()),
                }
            )
            self._shards = F.broadcast(rows.sparkSession.createDataFrame(hot_keys))

    def scatter(self, rows: DataFrame, hash_col: str) -> DataFrame:
        """Add ``SHARD_COLUMN``, assigning each row to one shard of its key by hashing ``hash_col``."""
        return self._with_shard(
            rows, F.pmod(F.xxhash64(hash_col), F.col("_shards")).cast("int")
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Add ``SHARD_COLUMN``, replicating each row to every shard of its key."""
        return self._with_shard(
            rows, F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
        )

    def per_key(
        self, rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a ``transform`` that expands rows and then aggregates or ranks them within each key.

        Non-skewed keys are repartitioned by key first, so their expanded rows are never shuffled. Hot keys stay
        distributed across partitions, and Spark shuffles their partial results.
        """
        if not self.needed:
            return transform(rows.repartition(self.width, self._key))
        non_skewed_df, skewed_df = (
            rows.join(self._shards, self._key, how)
            for how in ("left_anti", "left_semi")
        )
        return transform(non_skewed_df.repartition(self.width, self._key)).unionByName(
            transform(skewed_df)
        )

    def _with_shard(self, rows: DataFrame, shard_expr: Column) -> DataFrame:
        if not self.needed:
            return rows.withColumn(SHARD_COLUMN, F.lit(0))
        joined_df = rows.join(self._shards, self._key, "left").fillna({"_shards": 1})
        return joined_df.withColumn(SHARD_COLUMN, shard_expr).drop("_shards")


def self_join_within_groups(
    members_df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    flag_col: str | None = None,
) -> DataFrame:
    """Generate the pairs of members within each group, for computing pairwise metrics.

    ``members_df`` has one row per group and member. The result has the group columns and the structs ``a`` and ``b``
    of the remaining columns, with the lower member in ``a``. If ``flag_col`` names a boolean column, only pairs
    with at least one flagged member are generated.

    Large groups are hashed into blocks, and each pair of blocks is joined in its own tile. Tiles are distributed
    across the cluster, so the work per task does not grow with the group size.
    """
    payload_cols = [column for column in members_df.columns if column not in group_cols]
    tile_keys = [*group_cols, "_tile_low", "_tile_high"]
    tiled_df = _replicate_to_tiles(members_df, group_cols, member_col).repartition(
        choose_shuffle_partitions(members_df), *tile_keys
    )
    left_df = tiled_df.alias("x")
    right_df = tiled_df.alias("y").hint("merge")
    is_ascending = f"x.`{member_col}` < y.`{member_col}`"
    if flag_col is None:
        pairs_df, keep_order = (
            left_df.join(right_df, tile_keys).filter(is_ascending),
            "true",
        )
    else:
        pairs_df = (
            left_df.filter(flag_col)
            .join(right_df, tile_keys)
            .filter(f"{is_ascending} OR NOT y.`{flag_col}`")
        )
        keep_order = is_ascending

    def build_struct_expr(name: str, default_alias: str, swapped_alias: str) -> str:
        fields = (
            f"if({keep_order}, {default_alias}.`{column}`, {swapped_alias}.`{column}`) AS `{column}`"
            for column in payload_cols
        )
        return f"struct({', '.join(fields)}) AS {name}"

    # Members of the same block share all of its tiles, so keep their pair only in the diagonal tile to avoid duplicates.
    unique_pairs_df = pairs_df.filter("_tile_low = _tile_high OR x._block <> y._block")
    return unique_pairs_df.selectExpr(
        *group_cols, build_struct_expr("a", "x", "y"), build_struct_expr("b", "y", "x")
    )


def _replicate_to_tiles(
    members_df: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Replicate each member to every tile that includes its block. A small group has a single tile."""
    block_size = int(
        members_df.sparkSession.conf.get(
            MEMBERS_PER_BLOCK_SETTING, str(_MEMBERS_PER_BLOCK)
        )
    )
    large_groups_df = (
        members_df.groupBy(*group_cols)
        .agg(F.ceil(F.count("*") / block_size).alias("_blocks"))
        .filter("_blocks > 1")
    )
    n_blocks = F.coalesce("_blocks", F.lit(1))
    return (
        join_dimension(members_df, with_size_stats(large_groups_df), group_cols, "left")
        .withColumn("_block", F.pmod(F.xxhash64(member_col), n_blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {
                "_tile_low": F.least("_block", "_other"),
                "_tile_high": F.greatest("_block", "_other"),
            }
        )
        .drop("_blocks", "_other")
    )
