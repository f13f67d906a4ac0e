"""Ranking operators that add a 1-based ``place`` column. Every ``order`` must break all ties between distinct rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygraph import scratch

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_NUMBER_BITS = 33


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps its local top ``k``, which avoids a full sort."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)).cast("long"))
    )


def top_k_per_group(df: DataFrame, group_key: str, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group.

    Spark also applies the limit before the shuffle (for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``),
    so even a heavily skewed group shuffles at most ``k`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(group_key).orderBy(*order))
    return (
        df.withColumn("place", row_number)
        .filter(F.col("place") <= k)
        .withColumn("place", F.col("place").cast("long"))
    )


def with_global_row_number(
    df: DataFrame, order: Order, running: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a global row number and optional running sums (``running`` maps each output column to its source column).

    An unpartitioned window would run in a single task. Instead, rows are range-partitioned, numbered within each
    partition and offset by the totals of the preceding partitions. The sorted rows are materialized first, because
    Spark resamples the range boundaries every time it sorts.
    """
    running = running or {}
    local_row_number = F.monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS) + 1
    saved = scratch.save(
        df.orderBy(*order).withColumns(
            {"_range": F.spark_partition_id(), "place": local_row_number}
        ),
        last_range=F.max("_range"),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = saved.rows.withColumns(
        {name: F.sum(source).over(running_window) for name, source in running.items()}
    )
    if saved.measures["last_range"]:
        totals = {
            "place": F.count("*"),
            **{name: F.sum(source) for name, source in running.items()},
        }
        ranked = ranked.join(
            F.broadcast(_compute_partition_offsets(saved.rows, totals)), "_range"
        ).withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in totals})
    return ranked.select(*df.columns, "place", *running)


def _compute_partition_offsets(
    df: DataFrame, totals: Mapping[str, Column]
) -> DataFrame:
    """Return the totals of the partitions preceding each range partition: at most one row per shuffle partition."""
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = df.groupBy("_range").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return partition_totals.select(
        "_range",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_before_{name}"
            )
            for name in totals
        ),
    )
