"""Streaming item-item similarity for one target item. Ratings are paired no matter how far apart they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallygraph.incremental.cells import (
    CELLS,
    add_gains,
    gained_products,
    old_and_added,
)
from tallygraph.operators.ratings import is_valid_rating, aggregate_by_user_item
from tallygraph.operators.similarity import (
    MIN_SCORE,
    MIN_STRENGTH,
    cosine_by_key,
    is_similar,
)
from tallygraph.operators.skew import join_dimension
from tallygraph.scratch import materialize
from tallygraph.sources.store import DELETED, Store, Table
from tallygraph.streaming.runner import apply_batches_exactly_once

PARTNERS = Table("partners", "item_id long, score double, strength long", ("item_id",))

# Running sums for every item that shares a rater with the target item, since any of them may later pass the thresholds.
CANDIDATES = Table(
    "candidates",
    "item_id long, strength long, xy double, xx double, yy double",
    ("item_id",),
)
# Users who have rated the target item. Only their ratings can contribute rating pairs.
RATERS = Table("raters", "user_id long", order=("user_id",))


def maintain_partners(
    ratings: DataFrame,
    folder: str,
    every: str | None = None,
    *,
    item_id: int,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
) -> StreamingQuery:
    """Maintain in ``PARTNERS`` the items whose similarity to ``item_id`` exceeds both thresholds. Scores can decrease."""
    valid_ratings = ratings.filter(is_valid_rating()).select(
        "user_id", "item_id", "rating"
    )
    settings = {
        "item_id": item_id,
        "min_score": min_score,
        "min_strength": min_strength,
    }
    return apply_batches_exactly_once(
        valid_ratings, partial(_compute_changes, **settings), folder, every, **settings
    )


def _compute_changes(
    store: Store, batch: DataFrame, item_id: int, min_score: float, min_strength: int
) -> dict[Table, DataFrame]:
    """Return the table changes that add the micro-batch's new rating pairs to the stored sums.

    A stream-stream join would keep every rating in state and pair repeated ratings individually. Aggregating them
    into user-item cells pairs them all at once.
    """
    batch_cells = materialize(aggregate_by_user_item(batch))
    is_target = F.col("item_id") == item_id
    new_raters = store.absent(RATERS, batch_cells.filter(is_target).select("user_id"))
    rater_cells = materialize(
        join_dimension(
            batch_cells,
            store.read_near(RATERS, batch_cells).union(new_raters),
            "user_id",
            "left_semi",
        )
    )
    cells = old_and_added(store, rater_cells).withColumn(
        "cell", F.struct("old", "added", "changed")
    )
    target_cells = cells.filter(is_target).select(
        "user_id", F.col("cell").alias("anchor")
    )
    changed_pairs = join_dimension(
        cells.filter(~is_target), target_cells, "user_id"
    ).filter("anchor.changed OR cell.changed")
    deltas = cosine_by_key(
        changed_pairs, ["item_id"], gained_products(F.col("anchor"), F.col("cell"))
    )
    updated_candidates = materialize(add_gains(deltas, store, CANDIDATES))
    above_min_strength = updated_candidates.filter(F.col("strength") > min_strength)
    return {
        CELLS: batch_cells,
        RATERS: new_raters,
        CANDIDATES: updated_candidates,
        PARTNERS: above_min_strength.withColumn(
            DELETED, ~is_similar(min_score, min_strength)
        ),
    }
