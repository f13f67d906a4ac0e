"""Association rule mining over liked items: users who liked one set of items also liked another item."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.operators.ratings import USER_ITEM_KEYS, is_valid_rating
from tallygraph.operators.skew import join_dimension, self_join_within_groups
from tallygraph.operators.summaries import count_by_key


def mine_association_rules(
    ratings_df: DataFrame,
    min_rating: float,
    min_users: int,
    support_divisor: int,
    min_confidence: float,
) -> DataFrame:
    """Return ``liked_items, item_id, n_users, confidence, lift`` for rules meeting minimum support and confidence.

    A rule must be supported by at least ``min_users`` users and at least 1 / ``support_divisor`` of all users with a like.
    """
    likes_df = scratch.materialize(
        ratings_df.filter(is_valid_rating() & (F.col("rating") >= min_rating))
        .select(*USER_ITEM_KEYS)
        .distinct()
    )
    n_users = likes_df.select("user_id").distinct().count()
    itemsets_df = find_frequent_itemsets(
        likes_df, max(min_users, -(-n_users // support_divisor))
    )
    rules_df = itemsets_df.filter(F.size("items") > 1).selectExpr(
        "items", "n AS n_users", "explode(items) AS item_id"
    )
    rules_df = rules_df.withColumn(
        "liked_items", F.array_remove("items", F.col("item_id"))
    )
    item_support_df = itemsets_df.filter(F.size("items") == 1).selectExpr(
        "items[0] AS item_id", "n AS n_item"
    )
    rule_support_df = join_dimension(
        join_dimension(
            rules_df, itemsets_df.toDF("liked_items", "n_liked"), "liked_items"
        ),
        item_support_df,
        "item_id",
    )
    confidence = (F.col("n_users") / F.col("n_liked")).alias("confidence")
    lift = (confidence * n_users / F.col("n_item")).alias("lift")
    return rule_support_df.filter(confidence >= min_confidence).select(
        "liked_items", "item_id", "n_users", confidence, lift
    )


def find_frequent_itemsets(likes_df: DataFrame, min_users: int) -> DataFrame:
    """Return ``items, n`` for each sorted itemset liked by at least ``min_users`` users. Likes must be deduplicated.

    As in Apriori, itemsets grow one item per level: two of a user's frequent itemsets that differ only in their last
    item form a candidate. The self-join is tiled, so popular items and highly active users do not skew a single task.
    """
    candidates_df = likes_df.select("user_id", F.array("item_id").alias("items"))
    frequent_dfs = []
    while True:
        level = scratch.save(
            count_by_key(candidates_df, "items").filter(F.col("n") >= min_users),
            n=F.count("*"),
        )
        frequent_dfs.append(level.rows)
        if level.measures["n"] < 2:
            return reduce(DataFrame.union, frequent_dfs)
        pruned_df = join_dimension(candidates_df, level.rows, "items", "left_semi")
        prefixes_df = pruned_df.selectExpr(
            "user_id",
            "slice(items, 1, size(items) - 1) AS stem",
            "array_max(items) AS last",
        )
        pairs_df = self_join_within_groups(
            scratch.materialize(prefixes_df), ["user_id", "stem"], "last"
        )
        candidates_df = pairs_df.selectExpr(
            "user_id", "stem || array(a.last, b.last) AS items"
        )
