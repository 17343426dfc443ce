"""Getting code to the executors, and intermediate results into the shared folder."""

import io
import zipfile
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelmart.scratch import materialize, scratch_folder
from reelmart.session import overridden
from reelmart.sources.filesystem import SharedPath

# Shuffle files are not needed once the result is written, so clean them up to free executor disk space.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def materialize_compressed(
    rows: DataFrame, replacing: DataFrame | None = None
) -> DataFrame:
    """Run `materialize` with zstd compression and shuffle file cleanup to minimise disk usage."""
    with overridden(rows.sparkSession, WRITE_SETTINGS):
        return materialize(rows, replacing)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it."""
    if spark.sparkContext in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files("reelmart"), "reelmart")
    path = SharedPath(spark, f"{scratch_folder(spark, 'code')}/reelmart-sources.zip")
    path.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path.absolute())
    _contexts_with_package.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def apply_text_udf(
    func: Callable[[str], object], return_type: str, column: str = "text"
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, reading null as "" and invalid UTF-8 as U+FFFD.

    Values are transferred in Arrow batches and decoded to Python strings one at a time.
    """
    ship_package(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        decoded = ((value.as_py() or b"").decode(errors="replace") for value in texts)
        return pa.array(map(func, decoded), arrow_type, size=len(texts))

    return F.arrow_udf(process_batch, spark_type)(F.col(column).cast("binary"))
