"""Collect shuffle and broadcast metrics from the Spark event log."""

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Measure the shuffle writes and broadcasts of jobs run inside the ``with`` block.

    The yielded counter is populated only after the block exits. It holds the shuffled
    ``rows`` and ``bytes`` and the number of ``broadcasts``.
    """
    sc = spark._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty(120_000)
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(
            json.loads, (Path(log_dir) / "events").read_text().splitlines()
        ):
            shuffle_write = event.get("Task Metrics", {}).get(
                "Shuffle Write Metrics", {}
            )
            metrics.update(
                rows=shuffle_write.get("Shuffle Records Written", 0),
                bytes=shuffle_write.get("Shuffle Bytes Written", 0),
            )
            if event["Event"] == "SparkListenerJobStart":
                metrics["broadcasts"] += "broadcast exchange" in event[
                    "Properties"
                ].get("spark.job.tags", "")
