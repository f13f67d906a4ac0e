"""Item cosine similarity jobs. See ``tallygraph.operators.similarity`` for the definitions of score and strength."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.operators import associations, recommend, similarity
from tallygraph.operators.ranking import top_k
from tallygraph.operators.ratings import (
    actual_ratings,
    split_train_test,
    aggregate_by_user_item,
)
from tallygraph.operators.similarity import MIN_SCORE, MIN_STRENGTH
from tallygraph.plans.common import ITEM, TOP, Output, item_names, resolve_output_folder
from tallygraph.scratch import materialize
from tallygraph.sources.inputs import Inputs, read_table
from tallygraph.sources.sinks import range_partition_and_sort, write_table


def item_pair_similarity(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Score every co-rated item pair and write the pairs to ``output/table`` for lookups.

    Reads ``ratings``.
    """
    pairs = similarity.item_pair_similarity(read_table(spark, inputs, "ratings"))
    return write_table(pairs, f"{resolve_output_folder(spark, output)}/table")


def similar_items_from_table(
    spark: SparkSession,
    inputs: Inputs,
    *,
    pairs: str | None = None,
    item_id: int = ITEM,
    k: int = TOP,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
) -> DataFrame:
    """Look up the top-k items most similar to ``item_id``, with titles, in a precomputed pair table.

    ``pairs`` is the path of a table written by ``similar_items_for_all`` or ``item_pair_similarity``. If it is omitted,
    a table containing only the pairs above both thresholds is materialized first, with each pair in both directions.

    Reads ``ratings`` and ``item_names``.
    """
    if pairs:
        pair_table = spark.read.parquet(pairs)
    else:
        similar_pairs = _materialize_similar_pairs(
            spark, inputs, min_score, min_strength
        )
        pair_table = materialize(
            range_partition_and_sort(
                similarity.partners(similar_pairs), "item_id", "partner_id"
            )
        )
    neighbors = similarity.lookup_partners(pair_table, item_id).filter(
        similarity.is_similar(min_score, min_strength)
    )
    top_items = item_names(spark, inputs).rank_then_name(
        neighbors, similarity.similarity_sort_order("item_id"), k
    )
    return top_items.select("place", "item_id", "item_name", "score", "strength")


def similar_items_for_all(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    k: int = TOP,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
) -> DataFrame:
    """Write each item's top-k most similar items, with titles, to ``output/table``, sorted for lookup by item.

    Reads ``ratings`` and ``item_names``.
    """
    top_neighbors = similarity.top_partners(
        _materialize_similar_pairs(spark, inputs, min_score, min_strength), k
    )
    named_neighbors = (
        item_names(spark, inputs)
        .called("partner_id", "partner_name")
        .attach(top_neighbors)
    )
    table = named_neighbors.select(
        "item_id", "place", "partner_id", "partner_name", "score", "strength"
    )
    return write_table(
        range_partition_and_sort(table, "item_id", "place"),
        f"{resolve_output_folder(spark, output)}/table",
    )


def user_recommendations(
    spark: SparkSession,
    inputs: Inputs,
    *,
    k: int = TOP,
    neighbors: int = TOP,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
) -> DataFrame:
    """Recommend to every user the unseen items that are most similar to those they rated highly.

    Reads ``ratings``.
    """
    return recommend.recommend_similar(
        read_table(spark, inputs, "ratings"), k, neighbors, min_score, min_strength
    )


def predict_ratings_by_similarity(
    spark: SparkSession,
    inputs: Inputs,
    *,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
) -> DataFrame:
    """Evaluate the similarity recommender by predicting a 10% holdout set from the remaining ratings.

    Reads ``ratings``.
    """
    train, test = split_train_test(read_table(spark, inputs, "ratings"))
    return recommend.predict_from_similar(
        train, actual_ratings(test), min_score, min_strength
    )


def similarity_threshold_sweep(
    spark: SparkSession,
    inputs: Inputs,
    *,
    score_pcts: Sequence[int] = (90, 95, 97, 99),
    strengths: Sequence[int] = (1, 10, 50, 100),
) -> DataFrame:
    """Count the pairs and items that pass each combination of thresholds, for tuning the recommender.

    Reads ``ratings``.
    """
    return similarity.sweep_thresholds(
        read_table(spark, inputs, "ratings"), score_pcts, strengths
    )


def item_pair_correlation(
    spark: SparkSession, inputs: Inputs, *, min_strength: int = MIN_STRENGTH
) -> DataFrame:
    """Compute the Pearson correlation and cosine similarity of item pairs.

    The correlation exposes pairs whose cosine similarity is high only because ratings are positive.

    Reads ``ratings``.
    """
    return similarity.pair_correlation(
        read_table(spark, inputs, "ratings"), min_strength
    )


def similar_users(
    spark: SparkSession, inputs: Inputs, *, k: int = TOP, min_shared: int = 5
) -> DataFrame:
    """Find the users most similar to the most active user, requiring at least ``min_shared`` co-ratings.

    Reads ``ratings``.
    """
    scores = similarity.score_users_against_most_active(
        read_table(spark, inputs, "ratings")
    )
    top_users = top_k(
        scores.filter(F.col("strength") >= min_shared),
        similarity.similarity_sort_order("user_id"),
        k,
    )
    return top_users.select("place", "anchor_id", "user_id", "score", "strength")


def similar_item_clusters(
    spark: SparkSession,
    inputs: Inputs,
    *,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
) -> DataFrame:
    """Cluster items into the connected components of the similarity graph. Recommendations never cross components.

    Reads ``ratings``.
    """
    return similarity.cluster_items(
        read_table(spark, inputs, "ratings"), min_score, min_strength
    )


def approx_pair_similarity(
    spark: SparkSession,
    inputs: Inputs,
    *,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
    error: float = 0.15,
) -> DataFrame:
    """Estimate similar item pairs from a sample of the co-ratings, for when exact scoring is too expensive.

    ``error`` is the relative standard error of the strength estimate. Sampling saves the most on frequently rated
    items.

    Reads ``ratings``.
    """
    return similarity.estimate_similar_pairs(
        read_table(spark, inputs, "ratings"), min_score, min_strength, error
    )


def item_association_rules(
    spark: SparkSession,
    inputs: Inputs,
    *,
    min_rating: float = 4.0,
    min_users: int = 20,
    one_user_in: int = 1000,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules from frequent itemsets of liked items. Each rule has a single item as its consequent.

    Reads ``ratings``.
    """
    ratings = read_table(spark, inputs, "ratings")
    return associations.mine_association_rules(
        ratings, min_rating, min_users, one_user_in, min_confidence
    )


def recommender_backtest(
    spark: SparkSession,
    inputs: Inputs,
    *,
    cutoff: str = "2023-10-01T00:00:00Z",
    k: int = TOP,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
) -> DataFrame:
    """Backtest the similarity recommender against a popularity baseline on the items users rate from ``cutoff`` on.

    Reads ``ratings``.
    """
    ratings = read_table(spark, inputs, "ratings")
    return recommend.backtest(
        ratings, F.lit(cutoff).cast("timestamp"), k, min_score, min_strength
    )


def _materialize_similar_pairs(
    spark: SparkSession, inputs: Inputs, min_score: float, min_strength: int
) -> DataFrame:
    user_item_stats = materialize(
        aggregate_by_user_item(read_table(spark, inputs, "ratings"))
    )
    return materialize(
        similarity.find_similar_pairs(user_item_stats, min_score, min_strength)
    )
