"""Cosine similarity over co-ratings.

For two items, a *co-rating* is a pair of rows from one user, one for each item, with ratings x and y. ``strength`` is
the number of co-ratings and ``score`` is ``sum(xy) / (sqrt(sum(x^2)) * sqrt(sum(y^2)))`` over them. Both norms cover
only users who rated both items, and ratings are not mean-centred, so this is not the cosine of two full columns of
the rating matrix.

A *cell* is one row of ``aggregate_by_user_item``, and an item's *partners* are the items it is paired with.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.measures import cosine
from tallygraph.operators.combining import Columns, add_up, combine_by_key_range
from tallygraph.operators.graph.structure import connected_components
from tallygraph.operators.ranking import top_k, top_k_per_group
from tallygraph.operators.ratings import (
    is_valid_rating,
    aggregate_by_user_item,
    rating_sum_aggregates,
)
from tallygraph.operators.skew import join_dimension, self_join_within_groups
from tallygraph.operators.summaries import count_by_key
from tallygraph.scratch import materialize, with_size_stats

# Two items are similar if both their score and their co-rating count exceed these thresholds.
MIN_SCORE = 0.97
MIN_STRENGTH = 50

# Sampling safety factor: allows for pairs that are co-rated this many times less often than expected by chance.
_MAJOR_ITEM_FACTOR = 8

ITEM_PAIR_KEYS = ["item_a", "item_b"]
COSINE_SUM_COLUMNS = ["xy", "xx", "yy", "strength"]


def cosine_terms(a: Column, b: Column) -> dict[str, Column]:
    """Return what two cells, given as structs of ``rating_sum_aggregates``, contribute to ``COSINE_SUM_COLUMNS``."""
    return {
        "xy": a["total"] * b["total"],
        "xx": a["squares"] * b["n"],
        "yy": a["n"] * b["squares"],
        "strength": a["n"] * b["n"],
    }


def cosine_by_key(
    df: DataFrame, keys: Sequence[str], terms: Mapping[str, Column], *extra_aggs: Column
) -> DataFrame:
    """Sum ``terms`` into ``COSINE_SUM_COLUMNS`` per key and compute ``score``, along with any ``extra_aggs``."""
    return with_cosine_score(
        df.groupBy(*keys).agg(
            *(F.sum(terms[name]).alias(name) for name in COSINE_SUM_COLUMNS),
            *extra_aggs,
        )
    )


def with_cosine_score(sums: DataFrame) -> DataFrame:
    """Add a ``score`` column computed from ``COSINE_SUM_COLUMNS``."""
    return sums.withColumn("score", cosine(F.col("xy"), F.col("xx"), F.col("yy")))


def is_similar(
    min_score: float = MIN_SCORE, min_strength: int = MIN_STRENGTH
) -> Column:
    """Return whether a pair is strictly above both thresholds. NaN is excluded, as Spark orders it above any number."""
    return (
        (F.col("score") > min_score)
        & ~F.isnan("score")
        & (F.col("strength") > min_strength)
    )


def similarity_sort_order(id_column: str) -> list[Column]:
    """Return the sort order shared by all similarity rankings."""
    return [F.desc("score"), F.desc("strength"), F.asc(id_column)]


def co_rating_pairs(
    cells: DataFrame,
    group_keys: Sequence[str] = ("user_id",),
    involving: str | None = None,
) -> DataFrame:
    """Self-join each user's cells into pairs of structs ``a`` and ``b``, with ``item_a < item_b``."""
    pairs = self_join_within_groups(cells, group_keys, "item_id", involving)
    return pairs.withColumns(
        {"item_a": F.col("a.item_id"), "item_b": F.col("b.item_id")}
    )


def select_pair_terms(pairs: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
    """Select the two item ids and the given ``terms`` from the output of ``co_rating_pairs``."""
    term_columns = (
        term.cast("long" if name == "strength" else "double").alias(name)
        for name, term in terms.items()
    )
    return pairs.select(
        *(F.col(key).cast("long") for key in ITEM_PAIR_KEYS), *term_columns
    )


def draw_pairs(cells: DataFrame, involving: str | None, fraction: float) -> DataFrame:
    """Sample the item ids of about ``fraction`` of the ``co_rating_pairs``, without generating the other pairs."""
    sampled_cells = cells.filter(
        F.xxhash64("user_id", "item_id") / 2.0**64 + 0.5 <= fraction**0.5
    )
    return select_pair_terms(co_rating_pairs(sampled_cells, involving=involving), {})


def score_item_pairs(cells: DataFrame, involving: str | None = None) -> DataFrame:
    """Compute ``COSINE_SUM_COLUMNS`` and ``score`` for every co-rated item pair in ``cells``, in sorted key ranges."""
    terms = select_pair_terms(
        co_rating_pairs(cells, involving=involving),
        cosine_terms(F.col("a"), F.col("b")),
    )
    return with_cosine_score(
        combine_by_key_range(
            terms, ITEM_PAIR_KEYS, partial(draw_pairs, cells, involving)
        )
    )


def prune_cells_by_support(cells: DataFrame, min_strength: int) -> DataFrame:
    """Keep the cells of items that could be in a pair above ``min_strength``, and add a ``major`` flag.

    Two upper bounds on strength prune most of the self-join without losing a qualifying pair. First, a user contributes
    at most their row count for the item times their maximum row count for any item, which rules items out. Second, by
    the Cauchy-Schwarz inequality, at least one item of a qualifying pair is major: its squared per-user row counts sum
    to more than ``min_strength``. Long-tail items are therefore never paired with each other, even for a user who has
    rated all of them.
    """
    n = F.col("n").cast("double")
    user_max_counts = with_size_stats(
        cells.filter("n > 1").groupBy("user_id").agg(F.max("n").alias("peak"))
    )
    bounds = (
        join_dimension(cells, user_max_counts, "user_id", "left")
        .groupBy("item_id")
        .agg(
            F.sum(n * F.coalesce("peak", F.lit(1))).alias("ceiling"),
            (F.sum(n * n) > min_strength).alias("major"),
        )
    )
    return join_dimension(
        cells,
        materialize(bounds.filter(F.col("ceiling") > min_strength).drop("ceiling")),
        "item_id",
    )


def item_pair_similarity(ratings: DataFrame) -> DataFrame:
    """Return ``item_a, item_b, score, strength`` for every co-rated item pair, in sorted key ranges."""
    return score_item_pairs(materialize(aggregate_by_user_item(ratings))).select(
        *ITEM_PAIR_KEYS, "score", "strength"
    )


def find_similar_pairs(
    cells: DataFrame, min_score: float = MIN_SCORE, min_strength: int = MIN_STRENGTH
) -> DataFrame:
    """Return the item pairs above both thresholds. ``cells`` is scanned several times, so it should be materialized."""
    scored = score_item_pairs(
        prune_cells_by_support(cells, min_strength), involving="major"
    )
    return scored.filter(is_similar(min_score, min_strength)).select(
        *ITEM_PAIR_KEYS, "score", "strength"
    )


def partners(pairs: DataFrame) -> DataFrame:
    """Expand each pair into both directions, returning ``item_id, partner_id, score, strength``."""
    both_directions = F.stack(F.lit(2), "item_a", "item_b", "item_b", "item_a").alias(
        "item_id", "partner_id"
    )
    return pairs.select(both_directions, "score", "strength")


def top_partners(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` partners of each item, with their rank in ``place``."""
    return top_k_per_group(
        partners(pairs), "item_id", similarity_sort_order("partner_id"), k
    )


def lookup_partners(pairs: DataFrame, item_id: int) -> DataFrame:
    """Look up one item's partners, as ``item_id, score, strength``, in a table of pairs or of ``partners``.

    The filter is pushed down to the scan, so a partners table clustered by item is read only where it has that item.
    """
    if "partner_id" in pairs.columns:
        return pairs.filter(F.col("item_id") == item_id).selectExpr(
            "partner_id AS item_id", "score", "strength"
        )
    is_item_a = F.col("item_a") == item_id
    partner_id = F.when(is_item_a, F.col("item_b")).otherwise(F.col("item_a"))
    return pairs.filter(is_item_a | (F.col("item_b") == item_id)).select(
        partner_id.alias("item_id"), "score", "strength"
    )


def compute_item_partners(ratings: DataFrame, item_id: int) -> DataFrame:
    """Compute one item's partners directly from the ratings. The cost is linear, as no other pairs are generated."""
    valid_ratings = ratings.filter(is_valid_rating())
    is_anchor = F.col("item_id") == item_id
    anchor = (
        valid_ratings.filter(is_anchor)
        .groupBy("user_id")
        .agg(F.struct(*rating_sum_aggregates()).alias("anchor"))
    )
    return _score_against_anchor(
        join_dimension(
            valid_ratings.filter(~is_anchor), with_size_stats(anchor), "user_id"
        ),
        ["item_id"],
    )


def score_users_against_most_active(ratings: DataFrame) -> DataFrame:
    """Return ``anchor_id, user_id, score, strength`` between the most active user and all users who share an item."""
    valid_ratings = ratings.filter(is_valid_rating())
    most_active_user = top_k(
        count_by_key(valid_ratings, "user_id"), [F.desc("n"), "user_id"], 1
    )
    anchor = (
        valid_ratings.join(F.broadcast(most_active_user), "user_id", "left_semi")
        .groupBy(F.col("user_id").alias("anchor_id"), "item_id")
        .agg(F.struct(*rating_sum_aggregates()).alias("anchor"))
    )
    other_ratings = join_dimension(
        valid_ratings, with_size_stats(anchor), "item_id"
    ).filter(F.col("user_id") != F.col("anchor_id"))
    return _score_against_anchor(other_ratings, ["anchor_id", "user_id"])


def _score_against_anchor(df: DataFrame, keys: list[str]) -> DataFrame:
    rating = F.col("rating")
    row_sums = F.struct(
        F.lit(1).alias("n"), rating.alias("total"), (rating * rating).alias("squares")
    )
    return cosine_by_key(df, keys, cosine_terms(F.col("anchor"), row_sums)).select(
        *keys, "score", "strength"
    )


def sweep_thresholds(
    ratings: DataFrame, score_pcts: Sequence[int], strengths: Sequence[int]
) -> DataFrame:
    """Count the pairs and items that pass each combination of thresholds, scoring the pairs only once."""
    grid = list(product(score_pcts, strengths))
    pairs = find_similar_pairs(
        materialize(aggregate_by_user_item(ratings)),
        min(score_pcts) / 100,
        min(strengths),
    )
    pass_counts = F.array(
        *(F.count_if(is_similar(pct / 100, strength)) for pct, strength in grid)
    )
    per_item = partners(pairs).groupBy("item_id").agg(pass_counts.alias("passing"))
    grid_results = [
        F.struct(
            F.lit(pct).alias("min_score_pct"),
            F.lit(strength).alias("min_strength"),
            F.expr(f"coalesce(sum(passing[{i}]), 0) div 2").alias("n_pairs"),
            F.count_if(F.col("passing")[i] > 0).alias("n_items"),
        )
        for i, (pct, strength) in enumerate(grid)
    ]
    return per_item.agg(F.array(*grid_results).alias("outcomes")).select(
        F.inline("outcomes")
    )


def pair_correlation(ratings: DataFrame, min_strength: int = MIN_STRENGTH) -> DataFrame:
    """Compute the cosine similarity and Pearson correlation of the pairs above ``min_strength``.

    The correlation is null if either side has zero variance. All moments are centred on the means within the pair, so
    neither an offset in the rating scale nor an outlier outside the pair reduces precision.
    """
    stat_funcs = {"low": F.min, "high": F.max, "mean": F.avg, "variance": F.var_pop}
    cells = materialize(
        aggregate_by_user_item(
            ratings, *(func("rating").alias(name) for name, func in stat_funcs.items())
        )
    )
    terms = {**cosine_terms(F.col("a"), F.col("b")), "ab": F.lit(0.0)}
    for side in "ab":
        terms |= {
            f"{name}_{side}": F.col(f"{side}.{name}")
            for name in ("low", "high", "mean")
        }
        terms[side * 2] = terms["strength"] * F.col(f"{side}.variance")
    cells = prune_cells_by_support(cells, min_strength)
    partial_moments = select_pair_terms(
        co_rating_pairs(cells, involving="major"), terms
    )
    moments = combine_by_key_range(
        partial_moments,
        ITEM_PAIR_KEYS,
        partial(draw_pairs, cells, "major"),
        _merge_moments,
    )
    strong_pairs = moments.filter(F.col("strength") > min_strength)
    has_variance = (F.col("low_a") < F.col("high_a")) & (
        F.col("low_b") < F.col("high_b")
    )
    correlation = F.when(
        has_variance, F.round(cosine(F.col("ab"), F.col("aa"), F.col("bb")), 9)
    )
    return with_cosine_score(strong_pairs).select(
        *ITEM_PAIR_KEYS, "strength", "score", correlation.alias("correlation")
    )


def _merge_moments(parts: Columns, starts: np.ndarray) -> Columns:
    """Merge each pair's partial aggregates. ``aa``, ``ab`` and ``bb`` sum products of deviations from partial means."""
    n, mean_deltas = parts["strength"], {}
    merged = add_up({name: parts[name] for name in COSINE_SUM_COLUMNS}, starts)
    for side in "ab":
        low, high, mean = (f"{name}_{side}" for name in ("low", "high", "mean"))
        merged[low], merged[high] = np.minimum.reduceat(
            parts[low], starts
        ), np.maximum.reduceat(parts[high], starts)
        merged[mean] = np.add.reduceat(n * parts[mean], starts) / merged["strength"]
        mean_deltas[side] = parts[mean] - np.repeat(
            merged[mean], np.diff(starts, append=len(n))
        )
    for name in ("aa", "ab", "bb"):
        merged[name] = np.add.reduceat(
            parts[name] + n * mean_deltas[name[0]] * mean_deltas[name[1]], starts
        )
    return {name: merged[name] for name in parts}


def sample_co_ratings(cells: DataFrame, min_strength: int, error: float) -> DataFrame:
    """Sample the cell pairs that ``find_similar_pairs`` generates. ``a.chance`` holds the inclusion probability.

    The less rated item sets the probability: the lowest that estimates a target strength with relative standard error
    ``error``. The target is ``min_strength`` or the lowest strength expected of two items with that support, whichever
    is greater, so pairs with more support are sampled at a lower rate. Cells with repeated ratings carry too much
    weight to sample and are always paired.
    """
    degree = F.col("n").cast("double")
    baseline_rate = F.try_divide(F.sum(degree * (degree - 1)), F.sum(degree) ** 2)
    co_rating_rate = (
        count_by_key(cells, "user_id").agg(baseline_rate).first()[0] or 0.0
    ) / _MAJOR_ITEM_FACTOR
    support = F.col("support")
    is_repeated = F.col("n") > 1
    target_strength = F.greatest(
        F.least(support * co_rating_rate, F.lit(1.0)) * support, F.lit(min_strength)
    )
    # Tiers order each pair so that side a is a repeated cell if there is one, and side b is major unless a is both.
    tier = F.when(is_repeated, (~F.col("major")).cast("int")).otherwise(
        2 + F.col("major").cast("int")
    )
    item_support = with_size_stats(
        count_by_key(cells, "item_id").toDF("item_id", "support")
    )
    candidate_cells = join_dimension(
        prune_cells_by_support(cells, min_strength), item_support, "item_id"
    ).withColumns(
        {
            "standing": F.struct(tier.alias("tier"), support, "item_id"),
            "chance": F.when(is_repeated, 1.0).otherwise(
                1 / (1 + error**2 * target_strength)
            ),
            "draw": F.xxhash64("user_id", "item_id") / 2.0**64 + 0.5,
        }
    )
    # Each predicate references only one side, so Spark pushes it down below the self-join.
    pairs = self_join_within_groups(
        materialize(candidate_cells.drop("support")), ["user_id"], "standing"
    )
    sampled_pairs = pairs.filter(
        "a.standing.tier > 0 AND a.draw <= a.chance AND b.major"
    )
    return pairs.filter("a.standing.tier = 0").union(sampled_pairs)


def estimate_similar_pairs(
    ratings: DataFrame,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
    error: float = 0.15,
) -> DataFrame:
    """Estimate similar pairs from ``sample_co_ratings``, using inverse probability weights to keep the sums unbiased."""
    sampled_pairs = sample_co_ratings(
        materialize(aggregate_by_user_item(ratings)), min_strength, error
    )
    id_columns = "a.item_id", "b.item_id"
    ordered_pairs = sampled_pairs.withColumns(
        {"item_a": F.least(*id_columns), "item_b": F.greatest(*id_columns)}
    )
    cell_a, cell_b = (
        F.when(F.col("a.item_id") == F.col(key), F.col("a")).otherwise(F.col("b"))
        for key in ITEM_PAIR_KEYS
    )
    terms = {
        name: term / F.col("a.chance")
        for name, term in cosine_terms(cell_a, cell_b).items()
    }
    estimates = cosine_by_key(ordered_pairs, ITEM_PAIR_KEYS, terms).withColumn(
        "strength", F.rint("strength").cast("long")
    )
    similar_pairs = estimates.filter(is_similar(min_score, min_strength))
    return similar_pairs.select(
        *ITEM_PAIR_KEYS,
        F.col("score").alias("approx_score"),
        F.col("strength").alias("approx_strength"),
    )


def cluster_items(
    ratings: DataFrame, min_score: float = MIN_SCORE, min_strength: int = MIN_STRENGTH
) -> DataFrame:
    """Cluster items by the connected components of the similarity graph. Isolated items form singleton clusters."""
    cells = materialize(aggregate_by_user_item(ratings))
    edges = (
        find_similar_pairs(cells, min_score, min_strength)
        .select(*ITEM_PAIR_KEYS)
        .toDF("src", "dst")
    )
    nodes = cells.select(F.col("item_id").alias("node_id")).distinct()
    return connected_components(edges, nodes).toDF(
        "item_id", "cluster_id", "cluster_size"
    )
