"""Text quality classification using positive-unlabelled (PU) learning, with trusted documents as positives.

The corpus is modelled as a mixture of positives, which resemble the trusted documents, and negatives.
The positive class prior is estimated first (best-bin estimation; Garg et al., 2021). Given that prior,
the risk on negatives is derived from the risks on the corpus and on the trusted documents. Training
minimises the non-negative PU risk, which clamps that derived term at zero (Kiryo et al., 2017).

The features are document-level statistics that apply to any language with whitespace-delimited words.
"""

import math
import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.support.learning import sigmoid
from reelmart.llm.support.newton import (
    Loss,
    decay_expansions,
    loss_expansions,
    minimise,
)
from reelmart.llm.support.runtime import (
    apply_text_udf,
    ship_package,
    materialize_compressed,
)
from reelmart.llm.support.sampling import distinct_sample
from reelmart.llm.support.text import text_or_empty
from reelmart.operators.joins import lookup
from reelmart.scratch import release_materialized

# The fraction of a text's characters in each class is used as a feature.
_CHARACTER_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    ".,;:'\"-",
    "!?",
    "|\t",
    "#$%&*+=@^_`~\\/",
    "()[]{}<>",
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in _CHARACTER_CLASSES
    ],
    float,
)
_SENTENCE_ENDS = tuple(".!?\"'。！？")
_LEXICAL_DIVERSITY_WORDS = 100
_N_FEATURES = len(_CHARACTER_CLASSES) + 8

_SCORE_BINS = 1_000
# Convergence tolerance: the minimum improvement per step, as a fraction of a single text's loss.
_TOLERANCE = 0.01


def text_statistics(text: str) -> list[float]:
    """Compute a text's feature vector. Ratios are smoothed because short texts give noisy estimates."""
    text_bytes = np.frombuffer(text.encode(), np.uint8)
    words = text.split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    n_words, n_lines = len(words) + 10, len(lines) + 3
    word_chunks = (
        words[start : start + _LEXICAL_DIVERSITY_WORDS]
        for start in range(0, len(words), _LEXICAL_DIVERSITY_WORDS)
    )
    return [
        *(
            _BYTE_CLASS_MATRIX
            @ np.bincount(text_bytes, minlength=256)
            / (len(text) + 20)
        ),
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(words) - sum(map(len, map(set, word_chunks)))) / n_words,
        (max(Counter(words).values(), default=1) - 1) / n_words,
        (len(words) - sum(map(str.isalpha, words))) / n_words,
        math.log((sum(map(len, words)) + 50) / n_words),
        (len(lines) - len(set(lines))) / n_lines,
        sum(not line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
        float(not words),
    ]


def features() -> Column:
    """Apply `text_statistics` to the `text` column."""
    return apply_text_udf(text_statistics, "array<float>")


@dataclass(frozen=True)
class QualityModel:
    """A logistic model on `features`. `prior` is the estimated fraction of high-quality texts in the corpus."""

    weights: tuple[float, ...] = (0.0,) * _N_FEATURES
    bias: float = 0.0
    prior: float = math.nan

    def score(self, features_col: Column) -> Column:
        """Return a score from 0 to 1, where higher means more similar to the trusted documents."""
        terms = F.zip_with(
            features_col,
            F.lit(list(self.weights)),
            lambda value, weight: value * weight,
        )
        logit = F.aggregate(terms, F.lit(self.bias), lambda acc, term: acc + term)
        return 0.5 + 0.5 * F.tanh(logit / 2)


def fit_quality_model(
    features_df: DataFrame,
    trusted_ids_df: DataFrame,
    sample_rows: int = 20_000,
    decay: float = 0.3,
) -> QualityModel:
    """Fit a PU classifier with trusted documents as positives. Duplicate texts are counted once.

    If there are no trusted documents, training is skipped and every score is 0.5.

    Args:
        features_df: The full corpus, with `doc_id`, `features` and an optional `text_hash` that
            distinguishes duplicates from different texts with identical features. Without that
            column, each id is treated as a distinct text.
        trusted_ids_df: The `doc_id` of known high-quality documents. Nulls and duplicates are allowed.
        sample_rows: Maximum number of trusted texts used to fit the weights. The unlabelled set
            and the prior estimate always use the full corpus.
        decay: L2 regularisation strength, relative to the loss of a single text.
    """
    labels_df = trusted_ids_df.select("doc_id", F.lit(True).alias("trusted")).distinct()
    dedup_key = F.col(
        "text_hash" if "text_hash" in features_df.columns else "doc_id"
    ).alias("identity")
    joined_df = lookup(
        features_df.select("doc_id", "features", dedup_key),
        labels_df,
        ["doc_id"],
        "left",
    )
    deduped_df = joined_df.groupBy("identity", "features").agg(
        (F.count("trusted") > 0).alias("trusted")
    )
    train_df = materialize_compressed(deduped_df.drop("identity"))
    trusted_features = _sample_matrix(train_df.filter("trusted"), sample_rows)
    model = QualityModel()
    if len(trusted_features):
        training_data = _TrainingData(
            trusted_features, train_df.select("features"), decay
        )
        initial_params = training_data.probe()
        prior = estimate_prior(
            train_df, training_data.model(initial_params).score(F.col("features"))
        )
        model = replace(
            training_data.model(
                training_data.minimise_risk(prior, start=initial_params)
            ),
            prior=prior,
        )
    release_materialized(train_df)
    return model


def _to_feature_matrix(feature_vectors: pa.Array) -> np.ndarray:
    return feature_vectors.flatten().to_numpy().reshape(-1, _N_FEATURES)


def _sample_matrix(features_df: DataFrame, sample_rows: int) -> np.ndarray:
    sample_df = distinct_sample(features_df.select("features"), sample_rows)
    matrix = _to_feature_matrix(sample_df.toArrow()["features"].combine_chunks())
    release_materialized(sample_df)
    return matrix[np.lexsort(matrix.T)].astype(float)


def estimate_prior(df: DataFrame, score: Column) -> float:
    """Estimate the positive class prior from a score that tends to be high for `trusted` rows.

    Nearly all rows above a high threshold are positive, so the prior is the fraction of all rows above
    it divided by the fraction of trusted rows above it. The threshold with the lowest upper confidence
    bound is used.
    """
    histogram_df = df.groupBy(F.floor(score * _SCORE_BINS).alias("bin")).agg(
        F.count_if("trusted"), F.count("*")
    )
    cum_trusted, cum_total = np.cumsum(
        [row[1:] for row in sorted(histogram_df.collect(), reverse=True)], axis=0
    ).T
    confidence_margin = sum(
        math.sqrt(math.log(40) / (2 * n_rows))
        for n_rows in (cum_trusted[-1], cum_total[-1])
    )
    trusted_fraction, total_fraction = (
        counts[cum_trusted > 0] / counts[-1] for counts in (cum_trusted, cum_total)
    )
    best_idx = np.argmin((total_fraction + confidence_margin) / trusted_fraction)
    return min(1.0, float(total_fraction[best_idx] / trusted_fraction[best_idx]))


def _standardise(matrix: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standardise the features and append a bias column of ones."""
    return np.column_stack([(matrix - mean) / scale, np.ones(len(matrix))])


def _log_loss(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic `Loss` for negative examples, with its first and second derivatives."""
    prob = sigmoid(logits)
    return np.logaddexp(0, logits), prob, prob * (1 - prob)


def _sigmoid_loss(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positive class probability as a `Loss`, with its first and second derivatives."""
    prob = sigmoid(logits)
    gradient = prob * (1 - prob)
    return prob, gradient, gradient * (1 - 2 * prob)


class _TrainingData:
    """PU training set: a trusted sample on the driver, and all unlabelled texts, aggregated on the executors."""

    def __init__(
        self, trusted_features: np.ndarray, unlabelled_df: DataFrame, decay: float
    ) -> None:
        ship_package(unlabelled_df.sparkSession)
        stddev_exprs = (F.stddev_pop(F.col("features")[i]) for i in range(_N_FEATURES))
        self._count, *stddevs = unlabelled_df.agg(F.count("*"), *stddev_exprs).first()
        self._centre = trusted_features.mean(axis=0)
        self._spread = np.array(stddevs) + 0.02
        self._trusted = _standardise(trusted_features, self._centre, self._spread)
        self._unlabelled = unlabelled_df
        self._decay = np.append(np.full(_N_FEATURES, decay / self._count), 0)

    def probe(self) -> np.ndarray:
        """Fit a baseline logistic regression of trusted versus unlabelled texts."""

        def expand_objective(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            trusted_loss = loss_expansions(_log_loss, -self._trusted, points) / len(
                self._trusted
            )
            loss = (
                trusted_loss
                + self._unlabelled_mean(_log_loss, points)
                + decay_expansions(self._decay, points)
            )
            return loss, np.zeros_like(loss)

        return minimise(
            expand_objective, np.zeros(_N_FEATURES + 1), _TOLERANCE / self._count
        )

    def minimise_risk(self, prior: float, start: np.ndarray) -> np.ndarray:
        """Minimise the non-negative PU risk: prior * FNR + max(0, unlabelled acceptance rate - prior * TPR)."""

        def expand_objective(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            weighted_tpr = (
                prior
                * loss_expansions(_sigmoid_loss, self._trusted, points)
                / len(self._trusted)
            )
            return (
                decay_expansions(self._decay, points) - weighted_tpr,
                self._unlabelled_mean(_sigmoid_loss, points) - weighted_tpr,
            )

        return minimise(expand_objective, start, _TOLERANCE / self._count)

    def model(self, params: np.ndarray) -> QualityModel:
        weights = params[:-1] / self._spread
        return QualityModel(
            tuple(weights.tolist()), float(params[-1] - weights @ self._centre)
        )

    def _unlabelled_mean(self, loss: Loss, points: np.ndarray) -> np.ndarray:
        """Compute the mean loss expansions over all texts in one pass, collecting one row per partition."""
        mean, scale = self._centre, self._spread

        def sum_partition_loss(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = loss_expansions(loss, np.empty((0, _N_FEATURES + 1)), points)
            for batch in batches:
                total += loss_expansions(
                    loss,
                    _standardise(_to_feature_matrix(batch["features"]), mean, scale),
                    points,
                )
            yield pa.record_batch({"sums": [total.tobytes()]})

        partial_sums = self._unlabelled.mapInArrow(
            sum_partition_loss, "sums binary"
        ).collect()
        return (
            sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
                len(points), -1
            )
            / self._count
        )


def _extract_features(docs_df: DataFrame) -> DataFrame:
    return materialize_compressed(
        docs_df.select(
            "doc_id",
            features().alias("features"),
            F.xxhash64(text_or_empty()).alias("text_hash"),
        )
    )


def score_quality(
    docs_df: DataFrame, trusted_ids_df: DataFrame, **options
) -> DataFrame:
    """Fit a quality model and return `doc_id` and `score` for every row.

    `options` are passed to `fit_quality_model`. A row's score depends only on its text. A null text
    is scored as empty, and duplicate rows are preserved.
    """
    features_df = _extract_features(docs_df)
    model = fit_quality_model(features_df, trusted_ids_df, **options)
    return features_df.select("doc_id", model.score(F.col("features")).alias("score"))


def drop_low_quality(
    docs_df: DataFrame, trusted_ids_df: DataFrame, threshold: float = 0.3, **options
) -> DataFrame:
    """Filter to rows whose `score_quality` score is at least `threshold`, keeping all columns.

    Features are recomputed for the filter, which is cheaper than shuffling the texts to join their scores.
    """
    features_df = _extract_features(docs_df)
    model = fit_quality_model(features_df, trusted_ids_df, **options)
    release_materialized(features_df)
    return docs_df.filter(model.score(features()) >= threshold)
