"""Bounded sampling for fitting small models and planning how to partition work."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.support.runtime import materialize_compressed
from reelmart.scratch import release_materialized, frees_scratch

_MAX_FREQUENT_WORD_LENGTH = 64


@frees_scratch
def distinct_sample(rows: DataFrame, size: int, per: Sequence[str] = ()) -> DataFrame:
    """Sample up to `size` distinct rows, overall or from each stratum defined by the `per` columns.

    Rows with the lowest hashes are selected, so the sample is independent of partitioning and duplicates.
    Only about twice the sample size is shuffled, and no task receives more than that.
    """
    uniform_hash = (F.xxhash64(*rows.columns) / 2.0**64 + 0.5).alias("draw")
    hashed = rows.select(
        F.struct(F.lit(0), *per).alias("stratum"),
        uniform_hash,
        F.struct(*rows.columns).alias("row"),
    )
    rate = (
        (1.5 * size + 50) / F.greatest(F.approx_count_distinct("draw"), F.lit(1))
    ).alias("share")
    if per:
        with_rate = hashed.join(
            materialize_compressed(hashed.groupBy("stratum").agg(rate).repartition(1)),
            "stratum",
        )
    else:
        with_rate = hashed.withColumn("share", hashed.agg(rate).scalar())
    candidates = materialize_compressed(
        with_rate.filter(F.col("draw") <= F.col("share"))
    )

    rank = F.row_number().over(Window.partitionBy("stratum").orderBy("draw"))
    selected = (
        candidates.select("stratum", "draw")
        .distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= size)
    )
    return materialize_compressed(
        candidates.dropDuplicates(["draw"])
        .join(selected, "draw", "left_semi")
        .select("row.*")
    )


class WordEstimate(NamedTuple):
    """Estimated word counts. `frequent` has `word` and `count` columns, sorted by descending count."""

    frequent: pa.Table
    total_words: float


def estimate_words(
    docs: DataFrame, words: Column, most: int, sample_docs: int
) -> WordEstimate:
    """Estimate the most frequent words and the total word count from about `sample_docs` documents.

    The result is limited to `most` words of up to 64 bytes, so it is safe to broadcast. Use the
    estimates only for execution planning, never to compute results.
    """
    rate = min(1.0, sample_docs / max(1, docs.count()))
    sampled_words = docs.sample(rate, seed=0).select(F.explode(words).alias("word"))
    counts = materialize_compressed(
        sampled_words.groupBy("word").agg((F.count("*") / rate).alias("count"))
    )
    is_candidate = (F.col("count") * rate > 1.5) & (
        F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH
    )
    frequent = (
        counts.filter(is_candidate)
        .orderBy(F.desc("count"), "word")
        .limit(most)
        .toArrow()
    )
    estimate = WordEstimate(frequent, counts.agg(F.sum("count")).first()[0] or 0.0)
    release_materialized(counts)
    return estimate
