"""Writers for tables and text reports.

Writers never overwrite. They fail if the path exists, unless it is an empty folder, such as one left by a failed write.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from tallygraph.sources import files


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a scan of it, so downstream actions do not recompute the rows."""
    _create_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def range_partition_and_sort(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort by ``keys``, so each output file holds one key range and lookups can skip the others.

    Spark samples the rows to determine the range boundaries, so their last stage runs twice.
    """
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_table_with_metrics(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``write_table``, but also evaluate the aggregates in ``metrics`` during the write."""
    if not metrics:
        return write_table(rows, path), {}
    observation = Observation()
    table = write_table(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        path,
    )
    return table, observation.get


def write_report(rows: DataFrame, path: str, order: str = "place") -> None:
    """Write the non-null ``report_line`` values as text, globally sorted by ``order`` when read in file name order."""
    _create_writer(
        rows.filter(F.isnotnull("report_line")).orderBy(order).select("report_line"),
        path,
    ).text(path)


def _create_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    return rows.write.mode(
        "append" if files.is_empty_folder(rows.sparkSession, path) else "error"
    )
