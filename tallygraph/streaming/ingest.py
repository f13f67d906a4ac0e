"""Ingest a stream of rating lines into a deduplicated ratings table and quarantine invalid lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallygraph.functions.measures import normalize_negative_zero
from tallygraph.scratch import materialize
from tallygraph.sources.inputs import SCHEMAS
from tallygraph.sources.layouts import TIMED_RATINGS
from tallygraph.sources.store import Store, Table
from tallygraph.streaming.runner import apply_batches_exactly_once, start

RATINGS = Table("ratings", SCHEMAS["ratings"], order=("rated_at", "user_id", "item_id"))


def append_new_ratings(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct rating to ``RATINGS`` in the first micro-batch that contains it.

    Batches are deduplicated against the table itself, so the stream is stateless. Only the batch's time range is read.
    """

    def find_new_ratings(store: Store, batch_df: DataFrame) -> dict[Table, DataFrame]:
        return {RATINGS: store.absent(RATINGS, materialize(batch_df.distinct()))}

    ratings = TIMED_RATINGS.records(lines).withColumn(
        "rating", normalize_negative_zero("rating")
    )
    return apply_batches_exactly_once(
        ratings.select(*TIMED_RATINGS.columns), find_new_ratings, folder, every
    )


def quarantine_invalid_lines(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append invalid lines to the Parquet table ``folder/rejected`` with exactly-once semantics."""
    writer = (
        TIMED_RATINGS.rejects(lines)
        .writeStream.format("parquet")
        .option("path", f"{folder}/rejected")
    )
    return start(lines.sparkSession, writer, f"{folder}/rejected_progress", every)
