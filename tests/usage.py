"""Collect shuffle and output metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from reelmart.session import overridden


@dataclass
class ResourceUsage:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0
    largest_task_rows: int = 0


@contextmanager
def measured(
    spark: SparkSession, tmp_path: Path, broadcast_threshold: str = "-1"
) -> Iterator[ResourceUsage]:
    """Yield a `ResourceUsage` that is populated with the block's task metrics on exit.

    Tables larger than `broadcast_threshold` are not auto-broadcast.
    """
    log_dir = tmp_path / "events"
    jvm = spark._jvm
    sc = spark._jsc.sc()
    usage = ResourceUsage()
    log_dir.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "usage",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty(60_000)
    sc.addSparkListener(listener)
    try:
        with overridden(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            yield usage
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "usage").read_text().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            usage.shuffled_rows += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            usage.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            usage.written_rows += metrics["Output Metrics"]["Records Written"]
            usage.largest_task_rows = max(
                usage.largest_task_rows,
                metrics["Shuffle Read Metrics"]["Total Records Read"],
            )
