"""Helpers for DataFrames whose rows hold serialized NumPy arrays, keyed by an integer ``block`` ID.

When a job shuffles billions of small numbers, the per-row overhead costs far more time and disk than the values do.
"""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LENGTH_BYTES = 8


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize and compress arrays into a binary column value, to be read by another task of the same job."""
    serialized = pickle.dumps(
        [(array.dtype.str, array.shape, array.tobytes()) for array in arrays]
    )
    return len(serialized).to_bytes(_LENGTH_BYTES, "little") + pa.compress(
        serialized, "zstd", asbytes=True
    )


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``pack`` into read-only arrays."""
    serialized = pa.decompress(
        packed[_LENGTH_BYTES:], int.from_bytes(packed[:_LENGTH_BYTES], "little"), "zstd"
    )
    return [
        np.frombuffer(content, dtype).reshape(shape)
        for dtype, shape, content in pickle.loads(serialized)
    ]


def pack_bytewise(*arrays: np.ndarray) -> bytes:
    """Like ``pack``, but with byte stream split encoding, which better compresses values that are close but not equal."""
    byte_planes = (array[..., None].view(np.uint8).T for array in arrays)
    return pack(np.array([array.dtype.str for array in arrays]), *byte_planes)


def unpack_bytewise(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``pack_bytewise`` into arrays."""
    dtypes, *byte_planes = unpack(packed)
    return [
        plane.T.copy().view(dtype)[..., 0] for dtype, plane in zip(dtypes, byte_planes)
    ]


def repartition_round_robin(rows: DataFrame, width: int) -> DataFrame:
    """Assign blocks round-robin to ``width`` partitions. Hash partitioning on so few keys would cause skew."""
    return rows.repartitionById(width, F.col("block"))


@contextmanager
def resident(rows: DataFrame, width: int, *order: str) -> Iterator[DataFrame]:
    """Cache ``rows`` sorted and co-partitioned with other ``repartition_round_robin`` output, to avoid reshuffling."""
    cached_df = (
        repartition_round_robin(rows, width)
        .sortWithinPartitions("block", *order)
        .persist()
    )
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()
