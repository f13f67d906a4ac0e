"""Jobs that profile the ratings table and the item catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.measures import is_finite
from tallygraph.operators import audiences, ratings
from tallygraph.operators.names import audit_item_names
from tallygraph.operators.summaries import count_by_key
from tallygraph.plans.common import TOP, item_names
from tallygraph.sources.inputs import Inputs, read_table


def rating_value_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the rows for each finite rating value, in ascending numeric order.

    Reads ``ratings``.
    """
    return count_by_key(
        read_table(spark, inputs, "ratings").filter(is_finite("rating")), "rating"
    ).orderBy("rating")


def ratings_per_item(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the rating rows per item, regardless of user, value or timestamp.

    Reads ``ratings``.
    """
    return ratings.ratings_per_item(read_table(spark, inputs, "ratings"))


def ratings_overview(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize the ratings table in one row, including the number of co-ratings a similarity job must process.

    Reads ``ratings``.
    """
    return ratings.summarize_ratings(read_table(spark, inputs, "ratings"))


def user_rating_activity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize each user's rating activity to identify the accounts that most affect similarity.

    Reads ``ratings``.
    """
    return ratings.summarize_user_activity(read_table(spark, inputs, "ratings"))


def latest_item_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deduplicate item names, keeping the latest name for each item.

    Reads ``item_names``.
    """
    return item_names(spark, inputs).latest()


def ratings_with_names(
    spark: SparkSession, inputs: Inputs, *, strict: bool = False
) -> DataFrame:
    """Join the latest item name to every rating row. With ``strict``, a missing name fails the job.

    Reads ``ratings`` and ``item_names``.
    """
    return item_names(spark, inputs).attach(
        read_table(spark, inputs, "ratings"), strict
    )


def top_rated_items(
    spark: SparkSession, inputs: Inputs, *, k: int = TOP, min_ratings: int = 50
) -> DataFrame:
    """Return the top ``k`` items by mean rating among those rated more than ``min_ratings`` times.

    Reads ``ratings`` and ``item_names``.
    """
    mean_ratings_df = ratings.mean_rating_per_item(
        read_table(spark, inputs, "ratings")
    ).filter(F.col("n") > min_ratings)
    top_items_df = item_names(spark, inputs).rank_then_name(
        mean_ratings_df, [F.desc("mean_rating"), F.desc("n"), "item_id"], k
    )
    return top_items_df.select("place", "item_id", "item_name", "n", "mean_rating")


def item_name_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find items with missing, duplicate or conflicting names, and named items with no ratings.

    Reads ``ratings`` and ``item_names``.
    """
    return audit_item_names(
        read_table(spark, inputs, "ratings"), read_table(spark, inputs, "item_names")
    )


def approx_raters_per_item(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the distinct users per item, a popularity metric unaffected by duplicate ratings.

    Reads ``ratings``.
    """
    return audiences.count_raters_per_item(read_table(spark, inputs, "ratings"))


def approx_frequent_items(
    spark: SparkSession, inputs: Inputs, *, share: float = 0.005
) -> DataFrame:
    """Find the items that account for more than a given share of all ratings.

    Reads ``ratings``.
    """
    return audiences.find_frequent_items(read_table(spark, inputs, "ratings"), share)


def approx_shared_audiences(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the item pairs that share at least half of their users, such as sequels or duplicate entries.

    Reads ``ratings``.
    """
    return audiences.find_audience_overlaps(read_table(spark, inputs, "ratings"))
