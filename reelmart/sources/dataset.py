"""Readers for the twelve input tables used by the jobs.

A dataset is a directory with one Parquet file or directory per table, named `<table>.parquet`:

- `raw_ratings`, `raw_movies`, `raw_cpi`: past deliveries, typed and numbered by `batch_no`.
- `ratings_csv`, `movies_csv`, `cpi_csv`: one archived delivery, with one row per CSV record.
- `stored_ratings`, `stored_movies` and so on: a snapshot of the six warehouse tables.

Pass `catalog:<namespace>` instead of a directory to read the `stored_*` tables from a live warehouse.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.model import FILES, RAW_TABLES, TABLES
from reelmart.sources.filesystem import SharedPath

CATALOG_PREFIX = "catalog:"

_LEAST_TASK_BYTES = 100_000
_AMPLE_TASK_BYTES = 32_000_000

SCHEMAS = {
    **{f"raw_{table.name}": table.schema for table in RAW_TABLES},
    **{f"{layout.name}_csv": "line_no bigint, line_text string" for layout in FILES},
    **{f"stored_{table.name}": table.schema for table in TABLES},
}


def table_path(data_dir: str, name: str) -> str:
    if str(data_dir).startswith(CATALOG_PREFIX):
        raise ValueError(
            f"this job needs the files of {name}: give it a folder, not {data_dir}"
        )
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    if str(data_dir).startswith(CATALOG_PREFIX):
        namespace = data_dir.removeprefix(CATALOG_PREFIX)
        return spark.table(f"{namespace}.{name.removeprefix('stored_')}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table that is expensive to parse, repartitioning small inputs for parallelism.

    Large tables already have enough partitions to use every core, so they are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = SharedPath(spark, table_path(data_dir, name)).total_bytes()
    num_partitions = min(num_cores, size_bytes // _LEAST_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _AMPLE_TASK_BYTES
        else df
    )


def batch_numbers(*raw_dfs: DataFrame) -> list[int]:
    """Return the distinct batch numbers across the raw tables, oldest first."""
    batches_df = reduce(DataFrame.union, (df.select("batch_no") for df in raw_dfs))
    return sorted(row.batch_no for row in batches_df.distinct().collect())


def batch(raw_df: DataFrame, batch_no: int) -> DataFrame:
    """Filter a raw table to a single batch."""
    return raw_df.filter(F.col("batch_no") == batch_no)
