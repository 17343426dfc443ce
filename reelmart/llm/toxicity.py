"""A toxicity classifier with identity-term bias mitigation.

In labelled data, words such as "gay" or "muslim" appear mostly in abusive text, so a naive classifier
flags neutral sentences that contain them. To counter this, each labelled sentence with an identity
term is paired with copies that substitute another, and training penalises the difference between
their scores (counterfactual logit pairing; Garg et al., 2019).

The model is a logistic regression on the length-normalised word and stem frequencies of the whole text.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelmart.llm.support.learning import (
    SPARSE_VECTOR,
    SparseRows,
    minimise_adam,
    sigmoid,
)
from reelmart.llm.support.runtime import apply_text_udf, materialize_compressed
from reelmart.llm.support.sampling import distinct_sample
from reelmart.operators.joins import lookup
from reelmart.scratch import frees_scratch

# Neutral identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
    ),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
)

_WORD_PATTERN = re.compile(r"\w+")
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_STEM_LENGTHS = (4, 5, 6, 7)
# Smoothing added to each text's word count so that a single word cannot dominate a short text.
_PADDING_WORDS = 100
# Feature selection thresholds: a term's minimum toxic-to-clean frequency ratio and minimum z-score.
_LEAST_RATIO, _LEAST_DEVIATIONS = 2, 2.5
_SWAPS_PER_SENTENCE = 2
_TRAINING_STEPS = 300


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.casefold())


def _extract_terms(word: str) -> list[str]:
    """Return the word with an end-of-word marker, followed by its prefix stems."""
    return [
        word + ".",
        *(word[:length] for length in _STEM_LENGTHS if length <= len(word)),
    ]


class Vocabulary:
    """The terms used as model features."""

    def __init__(self, terms: Sequence[str]) -> None:
        self._numbers = {term: index for index, term in enumerate(terms)}
        self._beginnings = {term.rstrip(".")[: _STEM_LENGTHS[0]] for term in terms}

    def densities(self, words: Sequence[str]) -> Counter:
        """Return smoothed term frequencies per 100 words, keyed by term index."""
        frequencies = Counter()
        scale = 100 / (len(words) + _PADDING_WORDS)
        for word, count in Counter(words).items():
            if word[: _STEM_LENGTHS[0]] in self._beginnings:
                for term in self._numbers.keys() & _extract_terms(word):
                    frequencies[self._numbers[term]] += count * scale
        return frequencies


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: list[float]
    bias: float

    def probability(self, text: str) -> float:
        features = sorted(self.vocabulary.densities(_tokenize(text)).items())
        return float(
            sigmoid(
                self.bias
                + sum(self.weights[index] * value for index, value in features)
            )
        )

    def score(self, column: str = "text") -> Column:
        """Score text from 0 (clean) to 1 (toxic). Null or empty text scores like text with no known terms."""
        return apply_text_udf(self.probability, "double", column)


@frees_scratch
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    sample_size: int = 30_000,
    l1_penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a classifier on `docs` joined to the binary `toxic` column of `labels` by `doc_id`.

    Null IDs and labels are ignored, and examples are deduplicated. If either class has no examples,
    all texts get the same score.

    Args:
        fairness: Weight of the mean squared logit difference between counterfactual pairs.
        identity_terms: Groups of interchangeable lowercase identity terms.
        sample_size: Maximum number of labels to train on, sampled by hash. The labels are
            broadcast to avoid shuffling the documents.
        l1_penalty: L1 regularisation strength, relative to the loss of one example.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sampled_labels = distinct_sample(
        lookup(valid_labels, docs.select("doc_id").distinct(), ["doc_id"], "left_semi"),
        sample_size,
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
    sample = distinct_sample(examples, sample_size)
    terms, log_ratios = _select_toxic_terms(sample)
    vocabulary = Vocabulary(terms)
    vector = apply_text_udf(
        lambda text: _to_sparse_vector(vocabulary.densities(_tokenize(text))),
        SPARSE_VECTOR,
    )
    train = sample.select(vector.alias("vector"), "toxic").toArrow()
    peers = {
        word: [other for other in group if other != word]
        for group in identity_terms
        for word in group
    }
    deltas = apply_text_udf(
        partial(_changes, vocabulary=vocabulary, peers=peers), f"array<{SPARSE_VECTOR}>"
    )
    swaps = (
        sample.select(F.explode_outer(deltas).alias("vector"))
        .dropna()
        .groupBy("vector")
        .count()
        .toArrow()
    )

    features, feature_deltas = (
        SparseRows.of(table["vector"], len(terms)) for table in (train, swaps)
    )
    labels, n_examples = train["toxic"].to_numpy(), max(1, len(train))
    swap_weights = swaps["count"].to_numpy() / swaps["count"].to_numpy().sum()

    # Parameterise each weight as log_ratio * root**2 so that no word can lower the toxicity score. An L2
    # penalty on the roots then acts as an L1 penalty on the weights, weaker for terms with a high log ratio.
    def compute_gradient(params: np.ndarray) -> np.ndarray:
        roots, bias = params[:-1], params[-1]
        weights = log_ratios * roots**2
        errors = sigmoid(features.times(weights) + bias) - labels
        weight_grad = features.weighted_sum(errors) / n_examples
        weight_grad += (
            2
            * fairness
            * feature_deltas.weighted_sum(swap_weights * feature_deltas.times(weights))
        )
        return np.append(
            2 * roots * (log_ratios * weight_grad + l1_penalty / n_examples),
            errors.sum() / n_examples,
        )

    odds = (labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)
    fitted = minimise_adam(
        compute_gradient,
        np.append(np.full(len(terms), 0.1), np.log(odds)),
        _TRAINING_STEPS,
        rate=0.05,
    )
    return ToxicityModel(
        vocabulary, (log_ratios * fitted[:-1] ** 2).tolist(), float(fitted[-1])
    )


def _select_toxic_terms(sample: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the terms significantly over-represented in toxic texts, and their log frequency ratios."""
    distinct_words = apply_text_udf(
        lambda text: " ".join(set(_tokenize(text))), "string"
    )
    doc_words = sample.select(
        "toxic", F.explode_outer(F.split(distinct_words, " ")).alias("word")
    )
    class_counts = [
        F.count_if("toxic").alias("toxic"),
        F.count_if(~F.col("toxic")).alias("clean"),
    ]
    word_counts = materialize_compressed(
        doc_words.filter(F.col("word") != "").groupBy("word").agg(*class_counts)
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    total_toxic, total_clean = (
        (total or 0) + 1 for total in word_counts.agg(*sums).first()
    )
    base_rate = total_toxic / (total_toxic + total_clean)

    terms = word_counts.withColumn(
        "term", F.explode_outer(apply_text_udf(_extract_terms, "array<string>", "word"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    z_score = (toxic - base_rate * (toxic + clean)) / F.sqrt(
        base_rate * (1 - base_rate) * (toxic + clean + 4)
    )
    log_ratio = F.log((toxic / base_rate + 4) / (clean / (1 - base_rate) + 4))
    scored = (
        terms.groupBy("term")
        .agg(*sums)
        .withColumns({"surprise": z_score, "evidence": log_ratio})
    )
    significant = scored.filter(
        (F.col("surprise") > _LEAST_DEVIATIONS)
        & (F.col("evidence") > math.log(_LEAST_RATIO))
    )
    selected = significant.select("term", "evidence").toArrow().sort_by("term")
    return selected["term"].to_pylist(), selected["evidence"].to_numpy()


def generate_counterfactuals(
    text: str, peers: Mapping[str, Sequence[str]]
) -> Iterator[tuple[list[str], list[str]]]:
    """Yield (original, identity-swapped) token lists for each sentence that contains an identity term."""
    for sentence in _SENTENCE_PATTERN.findall(text):
        words = _tokenize(sentence)
        if not peers.keys().isdisjoint(words):
            seed = xxh64_intdigest(sentence.encode())
            replacements = [peers.get(word) or [word] for word in words]
            for index in range(seed, seed + _SWAPS_PER_SENTENCE):
                yield words, [options[index % len(options)] for options in replacements]


def _changes(
    text: str, vocabulary: Vocabulary, peers: Mapping[str, Sequence[str]]
) -> list[tuple]:
    """Return a sparse vector of feature differences for each counterfactual pair in `text`."""
    deltas = []
    for words, swapped in generate_counterfactuals(text, peers):
        delta = vocabulary.densities(words)
        delta.subtract(vocabulary.densities(swapped))
        deltas.append(_to_sparse_vector(delta))
    return deltas


def _to_sparse_vector(values: Mapping[int, float]) -> tuple[list[int], list[float]]:
    indices = sorted(index for index, value in values.items() if value)
    return indices, [values[index] for index in indices]
