"""Helpers for running vectorized Python functions over a DataFrame in Arrow batches of a few megabytes."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygraph.shipping import ship_package

# Maps each column name to an Arrow array, a NumPy array or a list.
Columns = Mapping[str, Any]

# Working memory scales with this limit, or with the largest single value, regardless of Spark's batch size.
SLICE_BYTES = 2 << 20


def sanitize_text(column: str = "text") -> Column:
    """Sanitize a text column for the operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def add_computed_columns(
    rows: DataFrame, source: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to the strings or lists in ``source``.

    Existing columns with the same names are replaced. Only ``source`` is sent to Python, and there is no shuffle.
    """
    spark_schema, arrow_schema = _prepare_schemas(rows, schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slices(batch):
                yield _to_record_batch(
                    func(batch[batch_slice]), arrow_schema
                ).to_struct_array()

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it more than once.
    udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    temp_col = temp_column_name()
    new_columns = {name: F.col(temp_col)[name] for name in spark_schema.names}
    return (
        rows.withColumn(temp_col, udf(source)).withColumns(new_columns).drop(temp_col)
    )


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each record batch, producing any number of rows with the given ``schema``."""
    spark_schema, arrow_schema = _prepare_schemas(rows, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for batch in batches
            for columns in func(batch)
        )

    return rows.mapInArrow(process_batches, spark_schema)


def map_groups(
    rows: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group, producing any number of ``schema`` rows. The caller must bound the group size."""
    spark_schema, arrow_schema = _prepare_schemas(rows, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return rows.groupBy(*keys).applyInArrow(process_group, spark_schema)


def slices(values: pa.Array) -> Iterator[slice]:
    """Split an array of strings, or of lists of 32-bit numbers, into slices of about ``SLICE_BYTES``."""
    if pa.types.is_list(values.type):
        byte_sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
            np.int64
        )
    else:
        byte_sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts = find_run_starts(lengths_to_offsets(byte_sizes)[:-1] // SLICE_BYTES)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys: index 0 and every index where any key changes."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` into segments of the given ``lengths`` and expose each as a byte string (zero-copy)."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _prepare_schemas(rows: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )
