"""Sort-based aggregation for high-cardinality keys that are mostly unique, such as pairs of co-rated items.

On such data, ``groupBy`` gains little from partial aggregation, spills its hash table, and needs a second shuffle to
sort the result. Here each task combines bounded runs of rows map-side, and the sorted, compressed runs are
range-partitioned in a single shuffle.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygraph.operators.blocks import repartition_round_robin, pack, unpack
from tallygraph.session import choose_shuffle_partitions
from tallygraph.shipping import ship_package

ROWS_PER_RUN_SETTING = "spark.tallygraph.rowsPerRun"

_DEFAULT_ROWS_PER_RUN = 2_000_000
_SAMPLES_PER_RUN = 50

Columns = dict[str, np.ndarray]
# Takes the value columns, sorted by key, and each key's start index. Returns the same columns with one row per key.
MergeFn = Callable[[Columns, np.ndarray], Columns]


def add_up(columns: Columns, starts: np.ndarray) -> Columns:
    """Sum every column by key. This is the default ``MergeFn``."""
    return {name: np.add.reduceat(values, starts) for name, values in columns.items()}


def get_rows_per_run(df: DataFrame) -> int:
    """Return the configured run size, the approximate maximum number of rows a task holds in memory."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_RUN_SETTING, str(_DEFAULT_ROWS_PER_RUN))
    )


def combine_by_key_range(
    df: DataFrame,
    keys: Sequence[str],
    sample_fn: Callable[[float], DataFrame],
    merge_fn: MergeFn = add_up,
) -> DataFrame:
    """Aggregate to one row per key, range-partitioned and sorted by key.

    Keys must be longs, other columns longs or doubles, and all must be non-null. ``merge_fn`` is also applied to its own
    partial results. ``sample_fn`` returns the keys of roughly a given fraction of the rows, and affects only the
    partition boundaries.
    """
    ship_package(df.sparkSession)
    df = df.select(*keys, *(name for name in df.columns if name not in keys))
    dtypes = {
        name: {"bigint": np.int64, "double": np.float64}[spark_type]
        for name, spark_type in df.dtypes
    }
    run_size = get_rows_per_run(df)
    bounds = _compute_range_bounds(sample_fn, keys, run_size)

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in _iter_runs(batches, run_size):
            run = _sort_and_merge(chunks, keys, merge_fn)
            run_keys = np.rec.fromarrays([run[key] for key in keys])
            offsets = np.r_[0, np.searchsorted(run_keys, bounds), len(run_keys)]
            block_ids = np.flatnonzero(np.diff(offsets)).astype(np.int32)
            payloads = [
                _encode(
                    [values[offsets[i] : offsets[i + 1]] for values in run.values()],
                    len(keys),
                )
                for i in block_ids
            ]
            yield pa.record_batch({"block": block_ids, "piece": payloads})

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = {name: [] for name in dtypes}
        for payload in (payload for batch in batches for payload in batch["piece"]):
            for (name, dtype), values in zip(dtypes.items(), _decode(payload.as_py())):
                chunks[name].append(values.view(dtype))
        if chunks[keys[0]]:
            yield from pa.table(_sort_and_merge(chunks, keys, merge_fn)).to_batches(
                1 << 16
            )

    return repartition_round_robin(
        df.mapInArrow(combine_partition, "block int, piece binary"), len(bounds) + 1
    ).mapInArrow(reduce_partition, df.schema)


def _compute_range_bounds(
    sample_fn: Callable[[float], DataFrame], keys: Sequence[str], run_size: int
) -> np.ndarray:
    """Return the lower bound of each key range after the first, so that ranges hold at most about ``run_size`` rows."""
    fraction = min(_SAMPLES_PER_RUN / run_size, 1.0)
    sample_df = sample_fn(fraction).select(*keys)
    sorted_table = sample_df.toArrow().sort_by([(key, "ascending") for key in keys])
    sample = np.rec.fromarrays([column.to_numpy() for column in sorted_table.columns])
    parallelism = min(
        choose_shuffle_partitions(sample_df),
        sample_df.sparkSession.sparkContext.defaultParallelism,
    )
    n_ranges = max(
        min(parallelism, len(sample)), int(len(sample) / fraction / run_size) + 1
    )
    return np.unique(sample[np.arange(1, n_ranges) * len(sample) // n_ranges])


def _iter_runs(
    batches: Iterator[pa.RecordBatch], run_size: int
) -> Iterator[dict[str, list[np.ndarray]]]:
    chunks, n_rows = {}, 0
    for batch in batches:
        for name in batch.column_names:
            chunks.setdefault(name, []).append(batch[name].to_numpy().copy())
        n_rows += len(batch)
        if n_rows >= run_size:
            yield chunks
            chunks, n_rows = {}, 0
    if n_rows:
        yield chunks


def _sort_and_merge(
    chunks: dict[str, list[np.ndarray]], keys: Sequence[str], merge_fn: MergeFn
) -> Columns:
    """Sort and merge rows by key. ``chunks`` is emptied column by column to avoid holding two copies in memory."""
    key_values = np.array([np.concatenate(chunks.pop(key)) for key in keys])
    min_keys = key_values.min(axis=1, keepdims=True)
    # Split keys into 16-bit digits, which NumPy radix-sorts in linear time. All-zero digits are skipped.
    digits = [
        (offsets >> shift).astype(np.uint16)
        for offsets in (key_values - min_keys)[::-1]
        for shift in range(0, 64, 16)
    ]
    order = np.lexsort([digit for digit in digits if digit.any()] or digits)
    key_values = key_values.take(order, axis=1)
    starts = np.flatnonzero(
        np.r_[True, (key_values[:, 1:] != key_values[:, :-1]).any(axis=0)]
    )
    with np.errstate(over="ignore", invalid="ignore"):
        merged = merge_fn(
            {name: np.concatenate(chunks.pop(name))[order] for name in list(chunks)},
            starts,
        )
    return {**dict(zip(keys, key_values.take(starts, axis=1))), **merged}


def _encode(columns: list[np.ndarray], n_keys: int) -> bytes:
    """Compress sorted keys as deltas split into byte planes, and values in row-major order since rows often repeat."""
    deltas = np.diff(columns[:n_keys], axis=1, prepend=0)
    values = np.stack([column.view(np.int64) for column in columns[n_keys:]], axis=1)
    return pack(deltas[:, :, None].view(np.uint8).transpose(0, 2, 1), values)


def _decode(payload: bytes) -> list[np.ndarray]:
    deltas, values = unpack(payload)
    keys = deltas.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0].cumsum(axis=1)
    return [*keys, *(column.copy() for column in values.T)]
