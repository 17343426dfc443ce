"""SparkSession helpers for the CLI and scripts.

Jobs can run in any session. Their results do not depend on the session time zone or ANSI mode.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load runs hundreds of small queries; these three settings reduce the per-query overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    *,
    metastore: bool = False,
) -> SparkSession:
    """Create a SparkSession, or return the active one.

    Args:
        master: Spark master URL. Determined by `spark-submit` if omitted.
        settings: Spark settings that extend or override `DEFAULT_SETTINGS`.
        metastore: Store the catalog in the Hive metastore, so that a warehouse persists across sessions.
    """
    builder = SparkSession.builder.appName("reelmart")
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    if metastore:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def object_store_settings(
    endpoint: str | None = None,
    access_key: str | None = None,
    secret_key: str | None = None,
    *,
    path_style: bool = False,
) -> dict[str, str]:
    """Build the Spark settings for `s3a://` paths.

    If no keys are given, Hadoop uses its default credential provider chain, which includes instance roles.
    Self-hosted object stores usually require `path_style`.
    """
    settings = {
        "endpoint": endpoint,
        "access.key": access_key,
        "secret.key": secret_key,
        "path.style.access": "true" if path_style else None,
    }
    return {
        f"spark.hadoop.fs.s3a.{key}": value for key, value in settings.items() if value
    }


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def task_count(spark: SparkSession, total_size: float, least: int, most: int) -> int:
    """Return a task count of one per core, adjusted to target a per-task size between `least` and `most`."""
    parallelism = spark.sparkContext.defaultParallelism
    return max(
        1, min(parallelism, math.ceil(total_size / least)), math.ceil(total_size / most)
    )
