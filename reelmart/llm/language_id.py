"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character 1- to 3-grams. The
training examples are clustered per language, so a language with two scripts or registers gets a
centroid for each. A text is assigned the language of the centroid with the highest cosine
similarity, and is rejected if that similarity is far below that of the language's training examples.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.support.arrays import to_list_array
from reelmart.llm.support.learning import SPARSE_VECTOR, SparseRows
from reelmart.llm.support.runtime import apply_text_udf, ship_package
from reelmart.llm.support.sampling import distinct_sample
from reelmart.scratch import release_materialized

UNDETERMINED = "und"

_NGRAM_HASH_BITS = 16
_N_FEATURES = 1 << _NGRAM_HASH_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CLUSTERING_STEPS = 8
_MAX_MODEL_BYTES = 512_000_000

_PREDICTION_SCHEMA = "struct<language: string, nearest: string, cosine: double>"


@cache
def _word_character_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, of Unicode letters and combining marks."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    all_chars = (
        np.arange(len(mask), dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    for match in regex.finditer(r"[\p{L}\p{M}]+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct n-gram hashes and their counts. Consecutive non-word characters act as one separator."""
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.int32), np.empty(0, np.int64)
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_word_char = _word_character_mask().take(code_points)
    code_points = (code_points * is_word_char)[
        is_word_char | np.append(True, is_word_char[:-1])
    ] + 1
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for prefix_length in range(1, _MAX_NGRAM_LENGTH):
        prefix_hashes = ngram_hashes[-1][:-1]
        ngram_hashes.append(
            (prefix_hashes ^ prefix_hashes >> 15 ^ code_points[prefix_length:])
            * _HASH_MULTIPLIER
        )
    return np.unique(
        (np.concatenate(ngram_hashes) >> 32 - _NGRAM_HASH_BITS).view(np.int32),
        return_counts=True,
    )


def unit_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ngram_ids, counts = count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[ngram_ids]
    return ngram_ids, weights / np.linalg.norm(weights)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier.

    `centroids` has one column per centroid. `languages` and `least_cosines` hold each centroid's
    label and minimum accepted cosine similarity.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosines: list[float]

    def classify(self, text: str) -> tuple[str, str, float]:
        ngram_ids, weights = unit_vector(text, self.idf)
        if not len(ngram_ids) or not self.languages:
            return UNDETERMINED, UNDETERMINED, 0.0
        similarities = weights @ self.centroids.take(ngram_ids, axis=0)
        best_idx = int(similarities.argmax())
        nearest_lang = self.languages[best_idx]
        similarity = min(1.0, float(similarities[best_idx]))
        return (
            (
                nearest_lang
                if similarity >= self.least_cosines[best_idx]
                else UNDETERMINED
            ),
            nearest_lang,
            similarity,
        )

    def identify(self, column: str = "text") -> Column:
        """Return a struct of `language` (`und` if rejected), the `nearest` language and its `cosine` similarity.

        If the text is null or has no letters, or the model had no training examples, both language
        fields are `und` and `cosine` is 0. Ties are broken alphabetically.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return apply_text_udf(
            lambda text: broadcast_model.value.classify(text),
            _PREDICTION_SCHEMA,
            column,
        )


def fit_language_model(
    examples_df: DataFrame,
    clusters: int = 4,
    sample_docs: int = 2_000,
    tolerance: float = 0.5,
) -> LanguageModel:
    """Fit centroids on the `text` and `lang` columns, ignoring rows with no language or no letters.

    Args:
        clusters: Maximum number of centroids per language.
        sample_docs: Maximum number of distinct texts sampled per language for clustering.
            Document frequencies are computed over all examples.
        tolerance: Rejection threshold, as a fraction of the 1st-percentile cosine similarity of
            the language's sampled texts.
    """
    ship_package(examples_df.sparkSession)
    labelled_df = examples_df.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = _inverse_document_frequencies(labelled_df)
    sample_df = distinct_sample(labelled_df, sample_docs, per=["lang"])
    if (
        sample_df.select("lang").distinct().count() * clusters * _N_FEATURES * 4
        > _MAX_MODEL_BYTES
    ):
        raise ValueError(
            "too many languages and clusters for a model that is broadcast"
        )

    def fit_centroids(samples: pa.Table) -> pa.Table:
        return _cluster(samples, clusters, tolerance)

    vector_col = apply_text_udf(partial(unit_vector, idf=idf), SPARSE_VECTOR).alias(
        "vector"
    )
    vectors_df = sample_df.select("lang", F.xxhash64("text").alias("draw"), vector_col)
    schema = "lang string, centroid array<float>, least_cosine double"
    fitted = (
        vectors_df.groupBy("lang")
        .applyInArrow(fit_centroids, schema)
        .toArrow()
        .sort_by("lang")
    )
    release_materialized(sample_df)
    centroids = (
        fitted["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    return LanguageModel(
        idf,
        centroids.T.copy(),
        fitted["lang"].to_pylist(),
        fitted["least_cosine"].to_pylist(),
    )


def _inverse_document_frequencies(docs_df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights. Each task aggregates into one array, with the document count last."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_FEATURES + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for text in batch[0]:
                counts[count_ngrams(text.as_py().decode(errors="replace"))[0]] += 1
        yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = docs_df.select(F.col("text").cast("binary")).mapInArrow(
        count_doc_frequencies, "gram long, n long"
    )
    totals = partial_counts_df.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_N_FEATURES + 1)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _cluster(samples: pa.Table, clusters: int, tolerance: float) -> pa.Table:
    """Run spherical k-means on the sampled vectors of one language."""
    vectors = SparseRows.of(samples.sort_by("draw")["vector"], _N_FEATURES)
    assignments = np.arange(len(samples)) % clusters
    for _ in range(_CLUSTERING_STEPS):
        # Drop tiny clusters: they are likely mislabelled outliers and would match another language's texts.
        cluster_sizes = np.bincount(assignments)
        valid_clusters = np.flatnonzero(
            cluster_sizes >= max(1, cluster_sizes.max() / 20)
        )
        sums = np.array(
            [vectors.weighted_sum(assignments == cluster) for cluster in valid_clusters]
        )
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-12
        )
        similarities = np.array([vectors.times(centroid) for centroid in centroids])
        assignments = similarities.argmax(axis=0)
    return pa.table(
        {
            "lang": pa.repeat(samples["lang"][0], len(valid_clusters)),
            "centroid": to_list_array(
                centroids.astype(np.float32).ravel(),
                np.arange(len(valid_clusters) + 1) * _N_FEATURES,
            ),
            "least_cosine": np.full(
                len(valid_clusters),
                tolerance * np.quantile(similarities.max(axis=0), 0.01),
            ),
        }
    )
