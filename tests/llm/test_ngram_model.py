import math
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm.ngram_model import NgramModel, train_ngram_model
from reelmart.llm.support.ngram_trie import PROBABILITIES, NgramTrie, quantise
from reelmart.llm.support.sampling import estimate_words
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

END_TOKEN = b""
TRAINING_ROWS = [(n, generate_text(n, 80, "a b c d")) for n in range(100, 130)] + [
    (130, "hot pair " * 3_000),
    *edge_case_rows(),
]
SCORING_ROWS = [
    (n, generate_text(n, 40, "a b c e")) for n in range(200, 210)
] + TRAINING_ROWS[25:]


def events(text, order):
    """Yield each token with its n-gram contexts, ordered from shortest to longest."""
    tokens = [END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
    for i in range(1, len(tokens)):
        yield tokens[i], [tuple(tokens[i - n : i]) for n in range(min(order, i + 1))]


def reference_scores(
    training_rows, scoring_rows, order, discount=0.9, quantise_fn=float
):
    ngram_counts = defaultdict(Counter)
    for _, text in training_rows:
        for token, contexts in events(text, order):
            for context in contexts:
                ngram_counts[context][token] += 1
    totals = {context: counts.total() for context, counts in ngram_counts.items()}
    unigram_counts = ngram_counts[()]
    for doc_id, text in scoring_rows:
        n_tokens = 0
        n_known = 0
        base_score = 0.0
        score = 0.0
        for token, contexts in events(text, order):
            prob = (unigram_counts[token] + 0.5) / (
                totals.get((), 0) + 0.5 * (len(unigram_counts) + 1)
            )
            n_tokens = n_tokens + 1
            n_known = n_known + (token in unigram_counts)
            base_score = base_score + math.log10(prob)
            for context in filter(totals.get, contexts[1:]):
                discounted_prob = (
                    max(0, ngram_counts[context][token] - discount) / totals[context]
                )
                backoff_weight = discount * len(ngram_counts[context]) / totals[context]
                prob = quantise_fn(discounted_prob) + quantise_fn(backoff_weight) * prob
            score += math.log10(prob)
        yield doc_id, n_tokens, n_known, base_score, score


def test_scores_match_reference_within_quantisation_error(spark):
    model = train_ngram_model(
        with_clashing_columns(documents(spark, TRAINING_ROWS)), shard_tokens=5_000
    )
    assert model.settings.n_shards > 10 and max(model.frequent["parts"].to_pylist()) > 1
    actual = sorted(
        map(
            tuple,
            model.score(
                with_clashing_columns(documents(spark, SCORING_ROWS))
            ).collect(),
        ),
        key=repr,
    )
    expected = sorted(reference_scores(TRAINING_ROWS, SCORING_ROWS, order=3), key=repr)
    assert_rows_equal([row[:4] for row in actual], [row[:4] for row in expected])
    for row, expected_row in zip(actual, expected):
        assert row[4] == pytest.approx(expected_row[4], abs=0.03 + 0.01 * row[1])


@pytest.mark.parametrize("order", [2, 4])
def test_reloaded_model_matches_reference_for_any_order(
    spark, tmp_path, monkeypatch, order
):
    """With no frequent words detected, no word is split across shards, so each probability is quantised only once."""
    estimate = partial(estimate_words, most=0, sample_docs=10)
    monkeypatch.setattr(
        "reelmart.llm.ngram_model.estimate_words",
        lambda docs, words, *_: estimate(docs, words),
    )
    training_rows = TRAINING_ROWS[:30]
    scoring_rows = SCORING_ROWS[:15]
    model_dir = str(tmp_path / "my model")
    train_ngram_model(
        documents(spark, training_rows), model_dir, order=order, discount=0.5
    )
    actual = sorted(
        NgramModel.load(spark, model_dir)
        .score(documents(spark, scoring_rows), passes=1)
        .collect()
    )
    expected = sorted(
        reference_scores(
            training_rows,
            scoring_rows,
            order,
            0.5,
            lambda prob: PROBABILITIES[quantise(prob)],
        )
    )
    assert [row.score for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-9
    )
    with pytest.raises(FileExistsError):
        train_ngram_model(documents(spark, training_rows), model_dir)


def test_training_and_scoring_handle_empty_input(spark):
    model = train_ngram_model(documents(spark, []))
    assert (model.settings.n_tokens, model.settings.n_distinct) == (0, 0)
    assert_rows_equal(
        model.score(documents(spark, ["two words"])), [(0, 3, 0, 0.0, 0.0)]
    )
    assert model.score(documents(spark, []), passes=1).count() == 0


def test_trie_is_compact_memory_mapped_and_has_exact_lookups(tmp_path):
    windows = np.random.default_rng(0).zipf(1.3, (3, 60_000)) % 5_000
    indexed_ngrams = windows[:, :50_000]
    query_ngrams = windows[:, 40_000:]
    NgramTrie.build(
        indexed_ngrams, np.ones(indexed_ngrams.shape[1], np.int64), 0.5
    ).save(f"file:{tmp_path}/shard")
    allocated_before = pa.total_allocated_bytes()
    trie = NgramTrie.open(f"file:{tmp_path}/shard")
    assert pa.total_allocated_bytes() - allocated_before < 1_000

    ngram_count = 0
    for length, nodes in enumerate(trie.walk(query_ngrams), 1):
        prefixes = set(zip(*indexed_ngrams[:length]))
        assert (nodes >= 0).tolist() == [
            ngram in prefixes for ngram in zip(*query_ngrams[:length])
        ]
        ngram_count += len(prefixes)
    assert Path(tmp_path, "shard").stat().st_size < 4 * ngram_count


def test_quantisation_error_is_within_ten_percent_down_to_one_in_a_million():
    probs = np.append(np.logspace(-6, 0, 500), 0)
    assert PROBABILITIES[quantise(probs)] == pytest.approx(probs, rel=0.1)
