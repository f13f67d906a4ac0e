"""Sessionize each user's ratings using an inactivity gap.

Spark's session windows require a watermark, which would drop late ratings. Here a late rating can still extend a stored
session or merge two sessions.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallygraph import scratch
from tallygraph.functions.calendar import MICROS_PER_MINUTE, time_bucket
from tallygraph.operators.skew import join_dimension
from tallygraph.sources.store import DELETED, Store, Table
from tallygraph.streaming.runner import apply_batches_exactly_once

SESSIONS = Table(
    "sessions",
    "user_id long, first_at timestamp, last_at timestamp, n long",
    keys=("user_id", "first_at"),
    order=("last_at", "user_id"),
)


def maintain_sessions(
    ratings: DataFrame, folder: str, every: str | None = None, gap_minutes: int = 30
) -> StreamingQuery:
    """Incrementally maintain ``SESSIONS``, including sessions that are still open."""
    events = ratings.filter(F.isnotnull("user_id") & F.isnotnull("rated_at")).select(
        "user_id", "rated_at"
    )
    compute_changes = partial(_compute_changes, gap=gap_minutes * MICROS_PER_MINUTE)
    return apply_batches_exactly_once(
        events, compute_changes, folder, every, gap_minutes=gap_minutes
    )


def _compute_changes(
    store: Store, batch: DataFrame, gap: int
) -> dict[Table, DataFrame]:
    """Merge a micro-batch with the stored sessions it may affect, and return the upserts and deletes.

    A user's ratings in one time bucket of ``gap`` microseconds always share a session, so they are pre-aggregated
    into one span. The window functions then process a few rows per bucket, however many ratings a user has.
    """
    new_spans = batch.groupBy(
        "user_id", time_bucket(F.col("rated_at"), gap).alias("slot")
    ).agg(
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
        F.count("*").alias("n"),
        F.lit(False).alias("stored"),
    )
    stored_spans = _filter_sessions_within_gap(
        store.read(SESSIONS), batch, gap
    ).withColumn("stored", F.lit(True))
    spans = new_spans.drop("slot").unionByName(stored_spans)

    user_window = Window.partitionBy("user_id").orderBy("first_at", "stored")
    prev_max_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (
        F.unix_micros("first_at") - F.unix_micros(prev_max_end) > gap
    )
    opened_at = F.max("opens_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    spans = spans.withColumn(
        "opens_at", F.when(is_new_session, F.col("first_at"))
    ).withColumn("opened_at", opened_at)

    session_window = Window.partitionBy("user_id", "opened_at")
    merged = spans.withColumns(
        {
            "last_at": F.max("last_at").over(session_window),
            "n": F.sum("n").over(session_window),
            "touched": ~F.bool_and("stored").over(session_window),
            DELETED: F.col("stored") & (F.col("first_at") > F.col("opened_at")),
        }
    )
    return {
        SESSIONS: merged.filter(
            F.col("touched") & (F.isnotnull("opens_at") | F.col(DELETED))
        )
    }


def _filter_sessions_within_gap(
    sessions: DataFrame, batch: DataFrame, gap: int
) -> DataFrame:
    """Return the sessions within ``gap`` of the time range of their user's ratings in the batch.

    Sessions are stored sorted by end time, so the scan skips those that ended more than ``gap`` before the batch.
    """
    rated_at = F.unix_micros("rated_at")
    bounds = batch.groupBy("user_id").agg(
        F.min(rated_at - gap).alias("since"), F.max(rated_at + gap).alias("till")
    )
    bounds = scratch.save(bounds, since=F.zeroifnull(F.min("since")))
    recent = sessions.filter(
        F.col("last_at") >= F.timestamp_micros(F.lit(bounds.measures["since"]))
    )
    overlaps = (F.unix_micros("last_at") >= F.col("since")) & (
        F.unix_micros("first_at") <= F.col("till")
    )
    return (
        join_dimension(recent, bounds.rows, "user_id")
        .filter(overlaps)
        .select(*sessions.columns)
    )
