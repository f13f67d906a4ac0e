"""The most rated items per sliding window of UTC days, with a slide interval of one day."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallygraph import scratch
from tallygraph.functions.calendar import to_utc_date
from tallygraph.operators.names import Names
from tallygraph.operators.ranking import top_k_per_group
from tallygraph.operators.skew import join_dimension
from tallygraph.operators.summaries import count_by_key
from tallygraph.sources.store import Store, Table
from tallygraph.streaming.runner import apply_batches_exactly_once

# Append-only, so a (day, item) pair can have several rows that must be summed.
DAILY_COUNTS = Table("daily_counts", "day date, item_id long, n long")
RANKINGS = Table(
    "rankings",
    "window_start date, place long, item_id long, item_name string, n long",
    ("window_start", "place"),
)


def maintain_rankings(
    ratings: DataFrame,
    folder: str,
    every: str | None = None,
    *,
    names: Names,
    days: int = 7,
    k: int = 10
) -> StreamingQuery:
    """Maintain the top ``k`` items of each window in ``RANKINGS``."""
    dated_ratings = ratings.filter(F.isnotnull("item_id") & F.isnotnull("rated_at"))
    dated_ratings = dated_ratings.select(
        to_utc_date(F.col("rated_at")).alias("day"), "item_id"
    )
    return apply_batches_exactly_once(
        dated_ratings,
        partial(_compute_changes, names=names, days=days, k=k),
        folder,
        every,
        days=days,
        k=k,
    )


def _compute_changes(
    store: Store, batch: DataFrame, names: Names, days: int, k: int
) -> dict[Table, DataFrame]:
    """Re-rank only the windows affected by the micro-batch. Counts only increase, so no rank ever needs deleting.

    Ratings are pre-aggregated by day, and only the daily counts are exploded into windows.
    """
    batch_counts = scratch.save(
        count_by_key(batch, "day", "item_id"),
        earliest=F.unix_date(F.min("day")) - days,
        latest=F.unix_date(F.max("day")) + days,
    )
    earliest, latest = (
        F.date_from_unix_date(F.lit(batch_counts.measures[bound]))
        for bound in ("earliest", "latest")
    )
    in_range = F.col("day").between(earliest, latest)
    window_start = F.explode(F.sequence(F.date_sub("day", days - 1), "day")).alias(
        "window_start"
    )
    affected_windows = (
        batch_counts.rows.select("day").distinct().select(window_start).distinct()
    )
    counts = (
        store.read(DAILY_COUNTS)
        .filter(in_range)
        .unionByName(batch_counts.rows)
        .select(window_start, "item_id", "n")
    )
    grouped = join_dimension(
        counts, affected_windows, "window_start", "left_semi"
    ).groupBy("window_start", "item_id")
    ranked = top_k_per_group(
        grouped.agg(F.sum("n").alias("n")), "window_start", [F.desc("n"), "item_id"], k
    )
    return {DAILY_COUNTS: batch_counts.rows, RANKINGS: names.attach(ranked)}
