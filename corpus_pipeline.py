"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the full output of the previous stage and
`sf_dir` is the dataset directory with the `labels` and `benchmark` tables. Every stage except the
last preserves its input columns, including any extra ones. All stages accept empty input, null ids
and text of any length, and treat null text as an empty string.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import bpe
from reelmart.llm.corpus import read_corpus_table
from reelmart.llm.decontamination import drop_contaminated
from reelmart.llm.line_dedup import dedup_lines
from reelmart.llm.quality import drop_low_quality
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.llm.support.runtime import materialize_compressed
from reelmart.scratch import frees_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents dissimilar to those labelled high quality. Keeps all rows if none has that label."""
    return drop_low_quality(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(F.col("quality") == 1)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicated line only in its first document and recompute `n_chars`. No rows are dropped."""
    return (
        dedup_lines(docs)
        .select("row.*")
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping one lowest-id row per group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item or a passage from one. Keeps all rows if the benchmark is empty."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return `doc_id`, `token_ids`, `n_tokens` and the decoded `text`."""
    # Materialize between encoding and decoding so each task needs one Python worker instead of two.
    tokens = materialize_compressed(bpe.encode(docs))
    return bpe.decode(
        tokens.withColumns(
            {"token_ids": F.col("ids"), "n_tokens": F.size("ids").cast("long")}
        )
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


@frees_scratch
def _written(
    stage: Callable, spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return materialize_compressed(stage(spark, docs, sf_dir), replacing=docs)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and tokenize the dataset's `documents`. Each stage's output is written to Parquet and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _written(stage, spark, docs, sf_dir)
    return docs
