"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygraph.sources import files
from tallygraph.sources.inputs import SCHEMAS

# Disable auto-broadcast and partition coalescing, and trigger hot-key and large-group handling at just a few rows.
SHUFFLE_HEAVY_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.tallygraph.rowsPerShard": "4",
    "spark.tallygraph.membersPerBlock": "3",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stopping_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Raise ``Stopped`` just before, or just after, a store publishes its ``number``-th commit in the block."""
    original_publish = files.publish_text
    call_counter = count(1)

    def publish_with_failure(*args) -> None:
        should_stop = next(call_counter) == number
        if after or not should_stop:
            original_publish(*args)
        if should_stop:
            raise Stopped

    with patch.object(files, "publish_text", publish_with_failure):
        yield


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from ``rows``. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def number_lines(
    lines: Iterable[str | bytes], file_name: str = "delivery.txt", first: int = 1
) -> list[tuple]:
    return [(line_id, file_name, line) for line_id, line in enumerate(lines, first)]


def write_input_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each named input table in ``folder``.

    Files are renamed into place atomically, so a running stream never reads a partial file.
    """
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(create_arrow_table(rows, name), table_dir / ".arriving")
        (table_dir / ".arriving").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted by value for a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *(
            [_normalize_value(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(
        expected, key=lambda row: [_sort_key(value) for value in row]
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_is_close, got, want)
        ), f"{got} instead of {want}"


def run_sql(folder: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB statement with the Parquet tables in ``folder`` as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def query(folder: str | Path, statement: str) -> list[tuple]:
    return collect_sorted_rows(run_sql(folder, statement))


def assert_matches_sql(actual: DataFrame, folder: str | Path, statement: str) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    expected = run_sql(folder, statement)
    assert _get_field_types(to_arrow_schema(actual.schema)) == _get_field_types(
        expected.schema
    ), f"{actual.dtypes} != {expected.schema}"
    assert_same_rows(actual, collect_sorted_rows(expected))
    return expected.num_rows


def read_report_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part_file in sorted((output_dir / "report").glob("part-*"))
        for line in part_file.read_text().split("\n")[:-1]
    ]


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows its Parquet scans output after partition pruning and predicate pushdown."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    scans = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [scans.apply(index) for index in range(scans.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "Scan parquet" in scan.nodeName()
    )


def _get_field_types(schema: pa.Schema) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in schema]


def _normalize_value(value):
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, value)
    return (1, value)


def _is_close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, (int, float)):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
