"""Recommendations and rating predictions using item-based collaborative filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.measures import fast_round
from tallygraph.operators.ranking import top_k, top_k_per_group
from tallygraph.operators.ratings import (
    USER_ITEM_KEYS,
    is_valid_rating,
    aggregate_by_user_item,
)
from tallygraph.operators.similarity import (
    MIN_SCORE,
    MIN_STRENGTH,
    ITEM_PAIR_KEYS,
    co_rating_pairs,
    partners,
    find_similar_pairs,
    top_partners,
)
from tallygraph.operators.skew import KeySalter, join_dimension
from tallygraph.scratch import materialize, save


def recommend_similar(
    ratings: DataFrame,
    k: int = 10,
    n_neighbors: int = 10,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
) -> DataFrame:
    """Recommend the top ``k`` unseen items for each user.

    Each rating contributes ``score * rating`` to the ``n_neighbors`` items most similar to the rated item. ``weight``
    is the sum of those contributions, rounded before ranking so that summation order cannot affect tie-breaking.
    """
    cells = materialize(aggregate_by_user_item(ratings))
    neighbors = top_partners(
        find_similar_pairs(cells, min_score, min_strength), n_neighbors
    )
    neighbor_lists = neighbors.groupBy("item_id").agg(
        F.collect_list(F.struct("partner_id", "score")).alias("offers")
    )
    rated_items = join_dimension(
        cells.select(*USER_ITEM_KEYS, "total"), materialize(neighbor_lists), "item_id"
    )

    def rank_unseen_items(df: DataFrame) -> DataFrame:
        # Add each rated item as its own candidate with a null score, which marks it as seen.
        seen_marker = F.struct(
            F.col("item_id").alias("partner_id"),
            F.lit(None).cast("double").alias("score"),
        )
        candidates = df.select(
            "user_id", "total", F.inline(F.array_append("offers", seen_marker))
        )
        weights = candidates.groupBy(
            "user_id", F.col("partner_id").alias("item_id")
        ).agg(
            fast_round(F.sum(F.col("score") * F.col("total")), 6).alias("weight"),
            F.bool_and(F.isnotnull("score")).alias("unseen"),
        )
        return top_k_per_group(
            weights.filter("unseen"), "user_id", [F.desc("weight"), "item_id"], k
        )

    return (
        KeySalter(cells, "user_id")
        .per_key(rated_items, rank_unseen_items)
        .select("user_id", "place", "item_id", "weight")
    )


def predict_from_similar(
    training: DataFrame,
    targets: DataFrame,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
) -> DataFrame:
    """Add ``support`` and ``predicted`` to ``targets``, which must be distinct user-item pairs not in ``training``.

    The prediction is the score-weighted mean of the user's ratings of similar items, and ``support`` is their count.
    """
    cells = materialize(aggregate_by_user_item(training))
    similar_pairs = materialize(find_similar_pairs(cells, min_score, min_strength))
    training_cells = cells.select(
        *USER_ITEM_KEYS, "n", "total", F.lit(False).alias("wanted")
    )
    user_items = training_cells.unionByName(
        targets.select(*USER_ITEM_KEYS, F.lit(True).alias("wanted")),
        allowMissingColumns=True,
    )
    user_items = join_dimension(
        user_items,
        partners(similar_pairs).select("item_id").distinct(),
        "item_id",
        "left_semi",
    )

    a_is_target = F.col("a.wanted")
    supporting_ratings = (
        co_rating_pairs(user_items, involving="wanted")
        .filter(a_is_target != F.col("b.wanted"))
        .select(
            *ITEM_PAIR_KEYS,
            "user_id",
            F.when(a_is_target, F.col("item_a"))
            .otherwise(F.col("item_b"))
            .alias("item_id"),
            F.coalesce("a.n", "b.n").alias("n"),
            F.coalesce("a.total", "b.total").alias("total"),
        )
    )
    score = F.col("score")
    predictions = (
        join_dimension(supporting_ratings, similar_pairs, ITEM_PAIR_KEYS)
        .groupBy(*USER_ITEM_KEYS)
        .agg(
            F.sum("n").alias("support"),
            F.try_divide(
                F.sum(score * F.col("total")), F.sum(score * F.col("n"))
            ).alias("predicted"),
        )
    )
    return targets.join(predictions, USER_ITEM_KEYS, "left").fillna({"support": 0})


def backtest(
    ratings: DataFrame,
    cutoff: Column,
    k: int = 10,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
) -> DataFrame:
    """Evaluate two top-``k`` recommenders, trained on ratings before ``cutoff``, on the items users first rate later.

    The ``similar`` method recommends the items most similar to the user's last rated item, and ``popular`` recommends
    the most rated items. Both exclude items that the user rated before the cutoff.
    """
    valid_ratings = ratings.filter(is_valid_rating())
    cells = materialize(
        aggregate_by_user_item(
            valid_ratings.filter(F.col("rated_at") < cutoff),
            F.max("rated_at").alias("last_at"),
        )
    )
    test_pairs = (
        valid_ratings.filter(F.col("rated_at") >= cutoff)
        .select(*USER_ITEM_KEYS)
        .distinct()
    )
    targets = materialize(test_pairs.join(cells, USER_ITEM_KEYS, "left_anti"))
    latest_item = F.min_by(
        "item_id", F.struct(-F.unix_micros("last_at"), "item_id")
    ).alias("item_id")
    test_users = (
        targets.groupBy("user_id")
        .count()
        .join(cells.groupBy("user_id").agg(latest_item), "user_id")
    )
    saved_users = save(
        test_users, n_users=F.count("*"), n_targets=F.zeroifnull(F.sum("count"))
    )

    most_rated = top_k(
        cells.groupBy("item_id").agg(F.sum("n").alias("n")), [F.desc("n"), "item_id"], k
    )
    popular_ids = F.lit([row.item_id for row in most_rated.collect()]).cast(
        "array<long>"
    )
    neighbors = top_partners(find_similar_pairs(cells, min_score, min_strength), k)
    similar_recs = join_dimension(saved_users.rows, neighbors, "item_id").select(
        F.lit("similar"), "user_id", "partner_id"
    )
    all_recs = similar_recs.union(
        saved_users.rows.select(F.lit("popular"), "user_id", F.explode(popular_ids))
    )
    unseen_recs = all_recs.toDF("method", *USER_ITEM_KEYS).join(
        cells, USER_ITEM_KEYS, "left_anti"
    )
    labeled_recs = unseen_recs.join(
        targets.withColumn("hit", F.lit(True)), USER_ITEM_KEYS, "left"
    )

    def build_metrics(method: str) -> Column:
        n_users, n_targets = (
            F.lit(saved_users.measures[name]).cast("long").alias(name)
            for name in ("n_users", "n_targets")
        )
        n_recs = F.count_if(F.col("method") == method).alias("n_offers")
        n_hits = F.count_if((F.col("method") == method) & F.col("hit")).alias("n_hits")
        rates = F.try_divide(n_hits, n_recs).alias("hit_rate"), F.try_divide(
            n_hits, n_targets
        ).alias("recall")
        return F.struct(
            F.lit(method).alias("method"), n_users, n_targets, n_recs, n_hits, *rates
        )

    return labeled_recs.agg(
        F.array(build_metrics("similar"), build_metrics("popular")).alias("outcomes")
    ).select(F.inline("outcomes"))
