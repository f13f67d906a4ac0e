"""The latest rating for each user and item.

The latest ``rated_at`` takes precedence, with nulls ordered first. Ties prefer an incremental batch over the initial
load, then the higher rating. This is a total order, so duplicates and batch order do not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.operators.ratings import USER_ITEM_KEYS, is_valid_rating
from tallygraph.scratch import materialize
from tallygraph.sources.store import Store, Table

ORIGIN_STORED = "stored"
ORIGIN_DELIVERED = "delivered"

RATINGS_TABLE = Table(
    "ratings",
    "user_id long, item_id long, rating double, rated_at timestamp, origin string",
    keys=tuple(USER_ITEM_KEYS),
    order=tuple(USER_ITEM_KEYS),
)


def initialize(store: Store, ratings: DataFrame) -> None:
    """Store the latest valid rating for each user and item."""
    store.create({RATINGS_TABLE: _deduplicate_ratings(ratings, ORIGIN_STORED)})


def apply(store: Store, batch: DataFrame) -> None:
    """Upsert the incoming ratings that are new or take precedence over the stored rating."""
    incoming = materialize(_deduplicate_ratings(batch, ORIGIN_DELIVERED))
    existing = store.read_matching(RATINGS_TABLE, incoming).select(
        *USER_ITEM_KEYS, _precedence_key().alias("held")
    )
    joined = incoming.join(existing, USER_ITEM_KEYS, "left")
    store.commit(
        {
            RATINGS_TABLE: joined.filter(
                F.isnull("held") | (_precedence_key() > F.col("held"))
            )
        }
    )


def _precedence_key() -> Column:
    return F.struct(
        "rated_at", (F.col("origin") == ORIGIN_DELIVERED).alias("delivered"), "rating"
    )


def _deduplicate_ratings(ratings: DataFrame, origin: str) -> DataFrame:
    latest = (
        ratings.filter(is_valid_rating())
        .groupBy(*USER_ITEM_KEYS)
        .agg(F.max(F.struct("rated_at", "rating")).alias("latest"))
    )
    return latest.select(*USER_ITEM_KEYS, "latest.*", F.lit(origin).alias("origin"))
