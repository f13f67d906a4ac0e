"""Streaming aggregations that rely only on Spark's state store, and their target tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallygraph.functions.measures import MONEY_TOTAL_TYPE
from tallygraph.operators import ratings, spending, weather
from tallygraph.operators.graph import edges
from tallygraph.sources.store import Store, Table
from tallygraph.streaming.runner import start


@dataclass(frozen=True)
class RunningAggregate:
    """A streaming aggregation and its target table."""

    aggregate: Callable[[DataFrame], DataFrame]
    table: Table

    def maintain(
        self, stream_df: DataFrame, folder: str, every: str | None = None
    ) -> StreamingQuery:
        """Upsert the aggregates updated by each micro-batch. They are totals, not deltas, so replays are idempotent."""

        def upsert(batch_df: DataFrame, _: int) -> None:
            Store(batch_df.sparkSession, folder).commit({self.table: batch_df})

        writer = (
            self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(upsert)
        )
        return start(stream_df.sparkSession, writer, f"{folder}/progress", every)


DAILY_HISTOGRAM = RunningAggregate(
    ratings.daily_histogram,
    Table("histogram", "rated_on date, rating double, n long", ("rated_on", "rating")),
)
CUSTOMER_TOTALS = RunningAggregate(
    spending.customer_totals,
    Table(
        "totals",
        f"customer_id long, total {MONEY_TOTAL_TYPE}, n long",
        ("customer_id",),
    ),
)
RECORD_LOWS = RunningAggregate(
    weather.record_lows,
    Table(
        "records",
        "station_id string, min_temp_f double, record_date date",
        ("station_id",),
    ),
)
DAILY_RANGES = RunningAggregate(
    weather.daily_ranges,
    Table(
        "ranges",
        "station_id string, obs_date date, min_temp_f double, max_temp_f double, range_f double",
        ("station_id", "obs_date"),
    ),
)
NODE_DEGREES = RunningAggregate(
    edges.degrees,
    Table("degrees", "node_id long, out_degree long, in_degree long", ("node_id",)),
)
