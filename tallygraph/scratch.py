"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Writing a table truncates lineage and survives executor loss. It also gives the planner accurate size statistics,
so later joins broadcast the table only when it is actually small.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession

from tallygraph.session import estimate_input_bytes
from tallygraph.sources import files
from tallygraph.sources.sinks import write_table_with_metrics

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"tallygraph-{uuid.uuid4().hex}"
_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_block", default=None)


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    measures: dict[str, Any]
    _path: str

    def discard(self) -> None:
        """Delete the table's files. Call only when nothing will read them again."""
        files.remove(self.rows.sparkSession, self._path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    The setting is optional only in local mode, which falls back to the session's working folder under
    ``spark.local.dir``. Spark deletes that folder when the session stops.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = f"{SparkFiles.getRootDirectory()}/checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this run's subfolder of the shared folder."""
    path = f"{get_shared_folder(spark)}/{_RUN_FOLDER}/{uuid.uuid4().hex}"
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return path


def save(rows: DataFrame, **measures: Column) -> MaterializedTable:
    """Write ``rows`` to a new intermediate table, evaluating the aggregates in ``measures`` in the same pass."""
    path = new_scratch_path(rows.sparkSession)
    return MaterializedTable(*write_table_with_metrics(rows, path, **measures), path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return them as a scan of an intermediate table."""
    return save(rows).rows


def with_size_stats(rows: DataFrame) -> DataFrame:
    """Materialize a join input that is likely much smaller than its sources, so the planner has accurate size stats.

    Otherwise Spark would shuffle the other side before discovering that this one can be broadcast. ``rows`` is
    returned unchanged if its sources are already within the broadcast threshold.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows if estimate_input_bytes(rows) <= threshold else materialize(rows)


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit. They cannot be read afterwards."""
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            files.remove(spark, path)
