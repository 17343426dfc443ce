"""Text corpus tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.sources.dataset import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table. It must have the columns in `SCHEMAS`; wider types and extra columns are allowed."""
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold` out of `of` folds, using CRC32 so any tool can reproduce the split."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(False)
    )
