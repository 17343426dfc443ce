"""Working storage in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. That cuts lineage, survives the loss of any
executor, and gives the planner a true size from which to decide whether a side may be broadcast.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelmart.session import is_local
from reelmart.sources.filesystem import OwnFolder

_materialized_folders: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()

# DataFrames materialized within the innermost `frees_scratch` scope.
_scoped_frames: ContextVar[list[DataFrame]] = ContextVar("in_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = OwnFolder(spark, f"file:{tempfile.gettempdir()}", "reelmart")
        sc.setCheckpointDir(temp_dir.location)
        temp_dir.remove_at_exit()
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def output_folder(spark: SparkSession, prefix: str, path: str | None = None) -> str:
    """Where a job keeps what it writes: `chosen`, or else a new path in the shared folder."""
    if path:
        return path.rstrip("/")
    return f"{shared_folder(spark)}/reelmart/{prefix}-{uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, empty folder in the shared folder, which lasts until the application ends."""
    scratch_dir = OwnFolder(spark, f"{shared_folder(spark)}/reelmart", prefix)
    scratch_dir.make_folder()
    scratch_dir.remove_at_exit()
    return scratch_dir.location


def materialize(
    rows: DataFrame, replacing: DataFrame | None = None, folders: str | None = None
) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame backed by the written files.

    The files are deleted by `release_materialized` or `frees_scratch`, or on application exit.

    Args:
        replacing: An earlier result, such as the previous iteration's, to release after the write.
        folders: Optional column to partition by, enabling partition pruning. Must be the last column.
    """
    spark = rows.sparkSession
    scratch_dir = OwnFolder(spark, f"{shared_folder(spark)}/reelmart", "scratch")
    materialized_df = write_and_read(rows, scratch_dir.location, folders)
    scratch_dir.remove_at_exit()
    _materialized_folders[materialized_df] = scratch_dir
    _scoped_frames.get([]).append(materialized_df)
    if replacing is not None:
        release_materialized(replacing)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        scratch_dir = _materialized_folders.pop(df, None)
        if scratch_dir:
            scratch_dir.remove()


def frees_scratch(func: Callable) -> Callable:
    """Decorate a function to release the DataFrames it materialized on exit, except those its result reads.

    Dependencies are detected only if the result is a DataFrame, or a tuple or list containing DataFrames.
    """

    @wraps(func)
    def wrapper(*args, **kwargs):
        materialized_dfs, result = [], None
        token = _scoped_frames.set(materialized_dfs)
        try:
            result = func(*args, **kwargs)
            return result
        finally:
            _scoped_frames.reset(token)
            referenced_dirs = (
                set(_scanned_folders(result)) if materialized_dfs else set()
            )
            for df in filter(_materialized_folders.__contains__, materialized_dfs):
                if (
                    _materialized_folders[df].location.rpartition("/")[2]
                    in referenced_dirs
                ):
                    _scoped_frames.get([]).append(df)
                else:
                    release_materialized(df)

    return wrapper


def _scanned_folders(result: object) -> Iterator[str]:
    """Yield the names of the Parquet directories `result` scans. `inputFiles` would miss subquery scans."""
    if isinstance(result, tuple | list):
        for item in result:
            yield from _scanned_folders(item)
    elif isinstance(result, DataFrame):
        as_java = result.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
        plan = result._jdf.queryExecution().analyzed()
        for query in [plan, *as_java(plan.subqueriesAll()).toArray()]:
            for leaf in as_java(query.collectLeaves()).toArray():
                if (
                    leaf.nodeName() == "LogicalRelation"
                    and leaf.relation().toString() == "parquet"
                ):
                    yield leaf.relation().location().rootPaths().head().getName()


@contextmanager
def cached(*dfs: DataFrame) -> Iterator[None]:
    """Persist DataFrames for the duration of a `with` block. Lost partitions are recomputed."""
    for df in dfs:
        df.persist()
    try:
        yield
    finally:
        for df in dfs:
            df.unpersist()


def write_and_read(rows: DataFrame, path: str, folders: str | None = None) -> DataFrame:
    """Write `rows` as Parquet and read them back. Fails if `path` already exists."""
    rows.write.parquet(path, partitionBy=folders)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
