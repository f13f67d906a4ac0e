"""Distribute this package to the executors, so it only needs to be installed where the job is submitted."""

import io
import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallygraph import scratch
from tallygraph.sources import files

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. The archive stays in the shared folder for executors added later."""
    with _lock:
        if spark.sparkContext not in _shipped_contexts:
            path = (
                f"{scratch.get_shared_folder(spark)}/tallygraph-{uuid.uuid4().hex}.zip"
            )
            files.write_bytes(spark, path, _build_archive())
            spark.sparkContext.addPyFile(files.qualify_path(spark, path))
            _shipped_contexts.add(spark.sparkContext)


def _build_archive() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
