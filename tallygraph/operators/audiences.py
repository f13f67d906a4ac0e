"""Sketch-based audience statistics, for tables where exact distinct counts and set overlaps are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.operators.ratings import select_user_item_pairs
from tallygraph.operators.similarity import ITEM_PAIR_KEYS
from tallygraph.operators.skew import KeySalter, join_dimension, self_join_within_groups
from tallygraph.operators.summaries import count_by_key
from tallygraph.scratch import materialize, save


def count_raters_per_item(ratings: DataFrame, precision: int = 13) -> DataFrame:
    """Return the exact row count and approximate distinct user count for each item.

    The HyperLogLog sketch has 2^``precision`` registers and a standard error of 1.1% by default. It stays small and
    practically exact for the many items with few users.
    """
    row_count = F.count("*")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision))
    return (
        select_user_item_pairs(ratings)
        .groupBy("item_id")
        .agg(row_count.alias("n"), F.least(estimate, row_count).alias("approx_raters"))
    )


def find_frequent_items(ratings: DataFrame, share: float = 0.005) -> DataFrame:
    """Return the heavy hitters: items in more than ``share`` of the rows. The long tail is never shuffled.

    A Misra-Gries summary with 2 / ``share`` counters finds every such item plus some false positives. A second scan
    counts only these candidates to remove the false positives.
    """
    items_df = ratings.select("item_id").filter(F.isnotnull("item_id"))
    candidates = items_df.freqItems(["item_id"], share / 2).first()[0]
    candidate_id = F.when(F.col("item_id").isin(candidates), F.col("item_id"))
    counts = save(
        count_by_key(items_df.select(candidate_id.alias("item_id")), "item_id"),
        total=F.sum("n"),
    )
    is_frequent = F.isnotnull("item_id") & (
        F.col("n") > share * (counts.measures["total"] or 0)
    )
    return counts.rows.filter(is_frequent).withColumnRenamed("n", "approx_n")


def find_audience_overlaps(
    ratings: DataFrame, min_overlap: float = 0.5, bands: int = 32, band_size: int = 3
) -> DataFrame:
    """Return item pairs whose user sets have a Jaccard similarity of at least ``min_overlap``.

    Items with identical user sets are deduplicated to one representative. MinHash LSH pairs up representatives that
    match on a whole band. With the defaults, the false negative rate is 1.4% at similarity 0.5 and lower above it. Each
    candidate pair is then verified exactly, so there are no false positives.
    """
    user_items_df = materialize(select_user_item_pairs(ratings).distinct())
    signatures = materialize(
        _compute_minhash_signatures(user_items_df, bands * band_size)
    )
    representatives_df = materialize(
        signatures.groupBy("size", "digest").agg(F.min("item_id").alias("leader"))
    )
    group_members_df = materialize(
        join_dimension(signatures, representatives_df, ["size", "digest"]).select(
            "leader", "item_id"
        )
    )
    distinct_signatures_df = signatures.join(
        representatives_df.select(F.col("leader").alias("item_id")), "item_id"
    ).drop("digest")

    candidates_df = materialize(
        minhash_candidates(
            materialize(distinct_signatures_df), min_overlap, bands, band_size
        )
    )
    probes_df = join_dimension(
        user_items_df.toDF("user_id", "smaller"), candidates_df, "smaller"
    )
    shared_users_df = join_dimension(
        probes_df,
        user_items_df.toDF("user_id", "larger"),
        ["user_id", "larger"],
        "left_semi",
    )
    jaccard = (F.col("n") / (F.col("sizes") - F.col("n"))).alias("approx_overlap")
    verified_df = count_by_key(shared_users_df, "smaller", "larger", "sizes").filter(
        jaccard >= min_overlap
    )
    expanded_df = join_dimension(
        join_dimension(verified_df, group_members_df.toDF("smaller", "a"), "smaller"),
        group_members_df.toDF("larger", "b"),
        "larger",
    )
    cross_group_df = expanded_df.select(
        F.least("a", "b").alias(ITEM_PAIR_KEYS[0]),
        F.greatest("a", "b").alias(ITEM_PAIR_KEYS[1]),
        jaccard,
    )
    return cross_group_df.union(
        self_join_within_groups(group_members_df, ["leader"], "item_id").select(
            "a.item_id", "b.item_id", F.lit(1.0)
        )
    )


def minhash_candidates(
    signatures: DataFrame, min_overlap: float, bands: int, band_size: int
) -> DataFrame:
    """Return ``smaller, larger, sizes`` for item pairs that share an LSH bucket and have similar enough signatures.

    A pair at ``min_overlap`` fails the signature filter only if its match count is four standard deviations too low.
    """
    buckets = (
        F.xxhash64(F.lit(band), F.slice("minima", 1 + band * band_size, band_size))
        for band in range(bands)
    )
    bucketed_df = signatures.select(
        F.explode(F.array(*buckets)).alias("bucket"),
        F.struct("size", "item_id").alias("item"),
    )
    pairs_df = (
        self_join_within_groups(bucketed_df, ["bucket"], "item")
        .filter(F.col("a.item.size") >= min_overlap * F.col("b.item.size"))
        .selectExpr(
            "a.item.item_id AS smaller",
            "b.item.item_id AS larger",
            "a.item.size + b.item.size AS sizes",
        )
        .distinct()
    )
    for side in ("smaller", "larger"):
        pairs_df = join_dimension(
            pairs_df,
            signatures.select("item_id", "minima").toDF(side, f"{side}_minima"),
            side,
        )
    n_hashes = bands * band_size
    n_matches = F.size(F.array_intersect("smaller_minima", "larger_minima"))
    return pairs_df.filter(
        n_matches >= min_overlap * n_hashes - 2 * n_hashes**0.5
    ).select("smaller", "larger", "sizes")


def _compute_minhash_signatures(user_items_df: DataFrame, n_hashes: int) -> DataFrame:
    """Return the ``size``, MinHash signature (``minima``) and 128-bit ``digest`` of each item's user set."""
    minhash_sql = ", ".join(
        f"min(xxhash64({seed}, user_id))" for seed in range(n_hashes)
    )
    agg_exprs = [
        F.count("*").alias("size"),
        F.expr(f"array({minhash_sql})").alias("minima"),
        F.expr(
            "concat_ws(':', bit_xor(xxhash64(-1, user_id)), bit_xor(xxhash64(-2, user_id)))"
        ).alias("digest"),
    ]
    return KeySalter(user_items_df, "item_id").per_key(
        user_items_df, lambda df: df.groupBy("item_id").agg(*agg_exprs)
    )
