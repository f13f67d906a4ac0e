"""Resolve and read a job's input tables.

A job's ``inputs`` is either a folder or a mapping from table name to path. In a folder, table ``t`` resolves to the
Parquet file or folder ``t.parquet``, falling back to ``t``. A ``*_lines`` table whose path does not end in
``.parquet`` is read as plain text.
"""

import re
from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.parsing import decode_text
from tallygraph.sources import files
from tallygraph.sources.layouts import Layout
from tallygraph.sources.text import read_text_lines, to_unnumbered_lines

Inputs = str | PathLike | Mapping[str, str | PathLike]

_TEXT_LINES_SCHEMA = "line_id long, file_name string, line string"

SCHEMAS = {
    "ratings": "user_id long, item_id long, rating double, rated_at timestamp",
    "item_names": "line_order long, item_id long, item_name string",
    "purchases": "customer_id long, product_id long, amount decimal(18,2)",
    "weather": "station_id string, obs_date date, entry_type string, tenths double",
    "edges": "src long, dst long",
    "rating_lines": _TEXT_LINES_SCHEMA,
    "item_name_lines": "line_id long, file_name string, line binary",
    "purchase_lines": _TEXT_LINES_SCHEMA,
    "people_lines": _TEXT_LINES_SCHEMA,
    "weather_lines": _TEXT_LINES_SCHEMA,
    "adjacency_lines": _TEXT_LINES_SCHEMA,
    "node_name_lines": _TEXT_LINES_SCHEMA,
}


def resolve_table_path(spark: SparkSession, inputs: Inputs, table: str) -> str:
    """Return the path of an input table."""
    if isinstance(inputs, Mapping):
        if table not in inputs:
            raise ValueError(f"This job reads {table}, but no path was given for it")
        return str(inputs[table]).rstrip("/")
    base_path = f"{str(inputs).rstrip('/')}/{table}"
    return (
        f"{base_path}.parquet"
        if files.exists(spark, f"{base_path}.parquet")
        else base_path
    )


def read_table(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    """Read a Parquet table with an explicit schema, which avoids schema inference from the file footers."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        resolve_table_path(spark, inputs, table)
    )


def read_lines(
    spark: SparkSession, inputs: Inputs, table: str, numbered: bool = False
) -> DataFrame:
    """Read raw lines as valid UTF-8. For plain text, ``line_id`` is populated only if ``numbered`` is set."""
    path = resolve_table_path(spark, inputs, table)
    if _is_text_input(table, path):
        return _decode_lines(read_text_lines(spark, path, numbered))
    return _decode_lines(spark.read.schema(SCHEMAS[table]).parquet(path))


def read_records(
    spark: SparkSession, inputs: Inputs, layout: Layout, strict: bool = False
) -> DataFrame:
    """Read a layout's files and parse the valid lines into typed columns."""
    return layout.records(read_lines(spark, inputs, layout.table), strict).drop(
        "line_id"
    )


def read_names(
    spark: SparkSession, inputs: Inputs, layout: Layout, strict: bool = False
) -> DataFrame:
    """Read name records with ``line_order``, the tiebreaker for ids that have multiple names."""
    lines = read_lines(spark, inputs, layout.table, numbered=True)
    return layout.records(lines, strict).withColumnRenamed("line_id", "line_order")


def read_stream(
    spark: SparkSession, inputs: Inputs, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    path = resolve_table_path(spark, inputs, table)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a folder or a glob, so convert a single file path to a glob matching only that file.
    pattern = re.sub(r"(\w)$", r"[\1]", path) if files.is_file(spark, path) else path
    if _is_text_input(table, path):
        return _decode_lines(to_unnumbered_lines(reader.text(pattern)))
    df = reader.schema(SCHEMAS[table]).parquet(pattern)
    return _decode_lines(df) if "line" in df.columns else df


def _is_text_input(table: str, path: str) -> bool:
    return table.endswith("_lines") and not path.endswith(".parquet")


def _decode_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", decode_text(F.col("line")))
