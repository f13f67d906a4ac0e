"""Build a SparkSession tuned for these jobs. Every job also runs on a caller-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Each iteration of a job generates the same code, but it only hits the codegen cache if the class names also match.
CODEGEN_CACHE_SETTINGS = {"spark.sql.codegen.useIdInClassName": "false"}

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **CODEGEN_CACHE_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Adaptive query execution (AQE) regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_INPUT_BYTES_PER_PARTITION = 4 << 20


def build_session(
    app_name: str = "tallygraph", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def choose_shuffle_partitions(df: DataFrame) -> int:
    """Return a partition count for shuffles of ``df`` that AQE must not coalesce.

    Uses ``spark.sql.shuffle.partitions``, scaled down to as few as one task per core when the source tables are small.
    """
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    if configured <= cores:
        return configured
    return min(
        configured, max(cores, estimate_input_bytes(df) // _INPUT_BYTES_PER_PARTITION)
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df`` from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
