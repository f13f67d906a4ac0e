"""Aggregations and profiling for a ratings table (``user_id, item_id, rating, rated_at``) that may have duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.calendar import to_utc_date
from tallygraph.functions.measures import (
    WIDE_INTEGER_TYPE,
    is_finite,
    has_same_last_digit,
    truncating_divide,
    normalize_negative_zero,
)
from tallygraph.operators.summaries import count_by_key

USER_ITEM_KEYS = ["user_id", "item_id"]


def is_valid_rating() -> Column:
    """Return whether a row has a non-null user, a non-null item and a finite rating."""
    return F.isnotnull("user_id") & F.isnotnull("item_id") & is_finite("rating")


def select_user_item_pairs(ratings: DataFrame) -> DataFrame:
    """Select ``user_id, item_id`` from the rows where both are non-null, regardless of the rating."""
    return ratings.filter(F.isnotnull("user_id") & F.isnotnull("item_id")).select(
        *USER_ITEM_KEYS
    )


def rating_sum_aggregates() -> list[Column]:
    """Return the sufficient statistics for cosine similarity as aggregates: ``n``, ``total`` and ``squares``."""
    rating = F.col("rating")
    return [
        F.count("*").alias("n"),
        F.sum(rating).alias("total"),
        F.sum(rating * rating).alias("squares"),
    ]


def aggregate_by_user_item(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate valid ratings to one row per user and item, with ``rating_sum_aggregates`` and any ``extra_aggs``.

    Each row is a *cell* of the rating matrix. Joins on cells cost the same however often a user has rated an item.
    """
    return (
        ratings.filter(is_valid_rating())
        .groupBy(*USER_ITEM_KEYS)
        .agg(*rating_sum_aggregates(), *extra_aggs)
    )


def split_train_test(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into training and test sets. All rows of a user-item pair go to the same set."""
    is_test = has_same_last_digit(*USER_ITEM_KEYS)
    return ratings.filter(~is_test), ratings.filter(is_test)


def actual_ratings(ratings: DataFrame) -> DataFrame:
    """Return the mean valid rating per user and item as ``actual``, the ground truth for evaluating predictions."""
    return (
        ratings.filter(is_valid_rating())
        .groupBy(*USER_ITEM_KEYS)
        .agg(F.avg("rating").alias("actual"))
    )


def ratings_per_item(ratings: DataFrame) -> DataFrame:
    """Count the rows per item, regardless of the values in other columns."""
    return count_by_key(ratings.filter(F.isnotnull("item_id")), "item_id")


def daily_histogram(ratings: DataFrame) -> DataFrame:
    """Count the rows per UTC day and finite rating value. Supports batch and streaming input."""
    valid_rows = ratings.filter(is_finite("rating") & F.isnotnull("rated_at"))
    values = valid_rows.select(
        to_utc_date(F.col("rated_at")).alias("rated_on"),
        normalize_negative_zero("rating").alias("rating"),
    )
    return count_by_key(values, "rated_on", "rating")


def mean_rating_per_item(ratings: DataFrame) -> DataFrame:
    """Return the count and mean of each item's finite ratings, including those with a null user."""
    valid_rows = ratings.filter(F.isnotnull("item_id") & is_finite("rating"))
    return valid_rows.groupBy("item_id").agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating")
    )


def summarize_user_activity(ratings: DataFrame) -> DataFrame:
    """Return each user's rating counts, mean rating, active period and co-ratings contributed to a similarity run."""
    cells = aggregate_by_user_item(
        ratings, F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at")
    )
    return cells.groupBy("user_id").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_items"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        _count_co_ratings(F.sum("n"), F.sum(_count_ordered_pairs(F.col("n")))).alias(
            "co_ratings"
        ),
    )


def summarize_ratings(ratings: DataFrame) -> DataFrame:
    """Compute one row of table statistics in a single scan. Invalid rows are counted under null ids."""
    cells = count_by_key(
        ratings.select(
            *(
                F.when(is_valid_rating(), F.col(key)).alias(key)
                for key in USER_ITEM_KEYS
            )
        ),
        *USER_ITEM_KEYS
    )
    is_user = F.isnotnull("user_id")
    is_item = F.isnotnull("item_id")
    subtotals = cells.groupingSets([["user_id"], ["item_id"]], *USER_ITEM_KEYS).agg(
        (F.grouping("user_id") == 0).alias("by_user"),
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_cells"),
        F.sum(_count_ordered_pairs(F.col("n"))).alias("within_cells"),
    )

    def sum_if(condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    n_cells = sum_if(is_user, F.col("n_cells"))
    n_users = F.count_if(is_user)
    n_items = F.count_if(is_item)
    return subtotals.agg(
        sum_if(F.col("by_user"), F.col("n_rows")).alias("n_rows"),
        sum_if(is_user, F.col("n_rows")).alias("n_usable"),
        n_users.alias("n_users"),
        n_items.alias("n_items"),
        n_cells.alias("n_cells"),
        F.try_divide(n_cells, n_users.cast("double") * n_items).alias("density"),
        sum_if(
            is_user, _count_co_ratings(F.col("n_rows"), F.col("within_cells"))
        ).alias("n_co_ratings"),
    )


def _count_ordered_pairs(n: Column) -> Column:
    """Return n(n - 1), widened as a hot key overflows 64 bits. A single row gives null, which skips most of the work."""
    return F.when(n > 1, n.cast(WIDE_INTEGER_TYPE) * (n - 1))


def _count_co_ratings(n_rows: Column, pairs_within_cells: Column) -> Column:
    """Count the unordered pairs of a user's ratings of different items, without generating the pairs."""
    return truncating_divide(
        F.zeroifnull(_count_ordered_pairs(n_rows)) - F.zeroifnull(pairs_within_cells),
        F.lit(2),
    )
