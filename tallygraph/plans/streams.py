"""Structured Streaming jobs that read a file source and incrementally maintain a table in ``output``.

Each job processes new files, at most ``files_per_batch`` per micro-batch, and returns the table. If ``every`` is set to
a trigger interval such as ``"1 minute"``, the job keeps running. Restarting it with the same ``output`` resumes from
its checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallygraph.operators.similarity import MIN_SCORE, MIN_STRENGTH
from tallygraph.plans.common import ITEM, TOP, Output, item_names, resolve_output_folder
from tallygraph.sources.inputs import Inputs, read_stream
from tallygraph.sources.store import Store, Table
from tallygraph.streaming import aggregates, ingest, sessions, similar_items, trending
from tallygraph.streaming.runner import await_all


def stream_ingest_ratings(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse incoming rating lines into a table, deduplicating ratings and quarantining invalid lines.

    Reads ``rating_lines``.
    """
    output_dir = resolve_output_folder(spark, output)
    lines = read_stream(spark, inputs, "rating_lines", files_per_batch)
    await_all(
        [
            ingest.append_new_ratings(lines, output_dir, every),
            ingest.quarantine_invalid_lines(lines, output_dir, every),
        ]
    )
    return Store(spark, output_dir).read(ingest.RATINGS)


def stream_rating_histogram(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain rating counts per UTC day and rating value.

    Reads ``ratings``.
    """
    ratings = read_stream(spark, inputs, "ratings", files_per_batch)
    return _run_aggregate(aggregates.DAILY_HISTOGRAM, ratings, output, every)


def stream_spend_per_customer(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each customer's total spend and purchase count.

    Reads ``purchases``.
    """
    purchases = read_stream(spark, inputs, "purchases", files_per_batch)
    return _run_aggregate(aggregates.CUSTOMER_TOTALS, purchases, output, every)


def stream_min_temperature(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each station's minimum temperature and the date it was first recorded.

    Reads ``weather``.
    """
    return _run_aggregate(
        aggregates.RECORD_LOWS,
        read_stream(spark, inputs, "weather", files_per_batch),
        output,
        every,
    )


def stream_daily_temperature_range(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each station's daily temperature range from its minimum and maximum, which arrive as separate readings.

    Reads ``weather``.
    """
    return _run_aggregate(
        aggregates.DAILY_RANGES,
        read_stream(spark, inputs, "weather", files_per_batch),
        output,
        every,
    )


def stream_node_degrees(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each node's out-degree and in-degree.

    Reads ``edges``.
    """
    return _run_aggregate(
        aggregates.NODE_DEGREES,
        read_stream(spark, inputs, "edges", files_per_batch),
        output,
        every,
    )


def stream_rating_sessions(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    gap_minutes: int = 30,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each user's incoming ratings. An inactivity gap of more than ``gap_minutes`` ends a session.

    Reads ``ratings``.
    """
    start_query = partial(sessions.maintain_sessions, gap_minutes=gap_minutes)
    return _run_stream(
        start_query,
        sessions.SESSIONS,
        read_stream(spark, inputs, "ratings", files_per_batch),
        output,
        every,
    )


def stream_trending_items(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    days: int = 7,
    k: int = TOP,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the top-k most rated items, with titles, for each sliding window of ``days`` days.

    Reads ``ratings`` and ``item_names``.
    """
    start_query = partial(
        trending.maintain_rankings, names=item_names(spark, inputs), days=days, k=k
    )
    return _run_stream(
        start_query,
        trending.RANKINGS,
        read_stream(spark, inputs, "ratings", files_per_batch),
        output,
        every,
    )


def stream_similar_items(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    item_id: int = ITEM,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the list of items similar to ``item_id``.

    Reads ``ratings``.
    """
    start_query = partial(
        similar_items.maintain_partners,
        item_id=item_id,
        min_score=min_score,
        min_strength=min_strength,
    )
    return _run_stream(
        start_query,
        similar_items.PARTNERS,
        read_stream(spark, inputs, "ratings", files_per_batch),
        output,
        every,
    )


def _run_aggregate(
    running: aggregates.RunningAggregate,
    rows: DataFrame,
    output: Output,
    every: str | None,
) -> DataFrame:
    return _run_stream(running.maintain, running.table, rows, output, every)


def _run_stream(
    start_query: Callable[[DataFrame, str, str | None], StreamingQuery],
    table: Table,
    rows: DataFrame,
    output: Output,
    every: str | None,
) -> DataFrame:
    output_dir = resolve_output_folder(rows.sparkSession, output)
    await_all([start_query(rows, output_dir, every)])
    return Store(rows.sparkSession, output_dir).read(table)
