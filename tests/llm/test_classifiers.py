"""Tests for the quality, language and toxicity classifiers. All text, including the insults, is synthetic."""

import pytest
from pyspark.sql import functions as F

from reelmart.llm.language_id import fit_language_model
from reelmart.llm.quality import (
    drop_low_quality,
    features,
    fit_quality_model,
    score_quality,
)
from reelmart.llm.toxicity import generate_counterfactuals, fit_toxicity_model
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

NOISE_TRANSFORMS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:6] for _ in range(15)),
]


def generate_web_text(n_good, n_noisy):
    noisy_texts = [
        NOISE_TRANSFORMS[seed % len(NOISE_TRANSFORMS)](generate_text(-seed, 90))
        for seed in range(n_noisy)
    ]
    return list(
        enumerate(
            [generate_text(seed, 90) for seed in range(n_good)] + noisy_texts, 1_000
        )
    )


@pytest.mark.parametrize("n_good", [450, 850])
def test_quality_model_estimates_prior_and_detects_noise_without_negative_labels(
    spark, n_good
):
    features_df = documents(spark, generate_web_text(n_good, 1_000 - n_good)).select(
        "doc_id", features().alias("features")
    )
    model = fit_quality_model(
        features_df, spark.range(1_000, 1_200).toDF("doc_id"), sample_rows=600
    )
    assert model.prior == pytest.approx(n_good / 1_000, abs=0.05)
    is_misclassified = (model.score(F.col("features")) >= 0.3) != (
        F.col("doc_id") < 1_000 + n_good
    )
    assert features_df.filter(is_misclassified).count() <= 10


def test_quality_model_rejects_noise_too_rare_to_be_sampled(spark):
    # Synthetic features: the first varies across all rows, the second flags common noise and the third rare noise.
    is_common_noise = F.col("id").between(3_000, 3_996)
    is_rare_noise = F.col("id") > 3_996
    values = F.array(
        F.hash("id") / 2.0**31,
        is_common_noise.cast("int"),
        is_rare_noise.cast("int"),
        *[F.lit(0)] * 13,
    )
    features_df = spark.range(4_000).select(
        F.col("id").alias("doc_id"), values.cast("array<float>").alias("features")
    )
    model = fit_quality_model(
        features_df, spark.range(3_000).toDF("doc_id"), sample_rows=100
    )
    rejected_df = features_df.filter(model.score(F.col("features")) < 0.3)
    assert_rows_equal(
        rejected_df.select("doc_id"), [(doc_id,) for doc_id in range(3_000, 4_000)]
    )


def test_quality_model_deduplicates_by_text_not_by_features(spark):
    rows = generate_web_text(200, 60)
    trusted_df = spark.range(1_000, 1_100).toDF("doc_id")

    def score_spam(prices):
        # Synthetic spam with identical features regardless of price.
        spam_rows = [
            (doc_id, f"Only $$$ {price} $$$") for doc_id, price in enumerate(prices)
        ]
        return (
            score_quality(documents(spark, rows + spam_rows), trusted_df)
            .filter("doc_id = 0")
            .first()
            .score
        )

    baseline_score = score_spam([100])
    assert score_spam([100] * 100) == pytest.approx(baseline_score, rel=1e-3)
    assert score_spam(range(100, 200)) < baseline_score / 2


def test_quality_scoring_and_filtering_handle_edge_cases(spark):
    rows = generate_web_text(200, 60) + edge_case_rows()
    docs_df = with_clashing_columns(documents(spark, rows))
    trusted_df = spark.createDataFrame(
        [(None,), (1_000,), *((n,) for n in range(1_000, 1_100))], "doc_id long"
    )
    scores = score_quality(docs_df, with_clashing_columns(trusted_df)).collect()
    assert_rows_equal([row[:1] for row in scores], [row[:1] for row in rows])
    assert (
        all(0 <= row.score <= 1 for row in scores)
        and dict(scores)[0] == dict(scores)[1]
    )
    filtered_df = drop_low_quality(docs_df, trusted_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id"), [row[:1] for row in scores if row.score >= 0.3]
    )


@pytest.mark.parametrize("texts", [[], ["some text"]])
def test_quality_score_is_neutral_without_trusted_documents(spark, texts):
    assert_rows_equal(
        score_quality(documents(spark, texts), documents(spark, [])),
        [(0, 0.5)] * len(texts),
    )


SYLLABLES = {
    "aa": ["ka lo mi ne su ta", "ка ло ми не су та"],
    "bb": ["sch ung ei ver keit ach"],
    "cc": ["eau ou é ment"],
}


def language_examples(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


def test_language_model_identifies_multi_script_languages_and_rejects_unknown_ones(
    spark,
):
    variants = [
        (lang, syllables)
        for lang, scripts in SYLLABLES.items()
        for syllables in scripts
    ]
    rows = [
        (lang, generate_text(seed, 60, syllables))
        for lang, syllables in variants
        for seed in range(60)
    ]
    rows += [(None, "abc"), ("dd", None), ("dd", "12")]
    model = fit_language_model(language_examples(spark, rows), sample_docs=50)
    assert set(model.languages) == set(SYLLABLES) and model.languages.count("aa") > 1
    for lang, syllables in variants:
        language, nearest, cosine = model.classify(
            generate_text(999, 60, syllables).upper()
        )
        assert language == nearest == lang and cosine > 0.9
    language, nearest, _ = model.classify(generate_text(0, 60, "αβ γδ εζ ηθ"))
    assert language == "und" != nearest

    docs_df = with_clashing_columns(documents(spark, edge_case_rows()))
    predictions = docs_df.select("text", model.identify().alias("guess")).collect()
    assert len(predictions) == len(edge_case_rows())
    for text, prediction in predictions:
        assert 0 <= prediction.cosine <= 1 and (prediction.nearest == "und") == (
            not any(map(str.isalpha, text or ""))
        )


def test_language_model_handles_empty_training_data_and_ties(spark):
    assert fit_language_model(language_examples(spark, [])).classify("text") == (
        "und",
        "und",
        0.0,
    )
    model = fit_language_model(
        language_examples(spark, [("zz", "same text"), ("yy", "same text")] * 2)
    )
    assert model.classify("same text") == ("yy", "yy", pytest.approx(1))
    assert documents(spark, []).select(model.identify()).count() == 0


def toxicity_examples(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return with_clashing_columns(
        spark.createDataFrame(rows_with_ids, "doc_id long, text string, toxic int")
    )


def test_counterfactual_training_reduces_identity_bias_and_still_flags_abuse(spark):
    insults = ["idiots", "morons", "losers", "clowns", "fools", "creeps"]
    toxic = [
        (f"{generate_text(n, 5)} Those gay people are {insults[n % 6]}.", 1)
        for n in range(120)
    ]
    neutral = [
        (f"{generate_text(n, 5)} Those people are {generate_text(-n, 2)}", 0)
        for n in range(200, 600)
    ]
    examples_df = toxicity_examples(
        spark,
        toxic + neutral + [(None, 0), ("unlabelled", None), (EDGE_CASE_TEXTS[-1], 0)],
    )
    baseline, debiased = (
        fit_toxicity_model(examples_df, examples_df, fairness=weight)
        for weight in (0.0, 1.0)
    )
    assert (
        baseline.probability("My neighbours are gay.")
        > 0.3
        > debiased.probability("My neighbours are gay.")
    )
    assert all(
        debiased.probability(f"Those people are {insult}.") > 0.5 for insult in insults
    )

    docs_df = with_clashing_columns(documents(spark, edge_case_rows()))
    scores = docs_df.select("doc_id", debiased.score()).collect()
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score < 0.3 for _, score in scores
    )


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    pairs = list(
        generate_counterfactuals("Nice day. Women drive! So", {"women": ["men"]})
    )
    assert pairs == [(["women", "drive"], ["men", "drive"])] * 2


@pytest.mark.parametrize("rows", [[], [("all is well", 0)]])
def test_toxicity_score_is_low_without_toxic_examples(spark, rows):
    examples_df = toxicity_examples(spark, rows)
    model = fit_toxicity_model(examples_df, examples_df)
    assert model.probability("anything") == model.probability("") < 0.3
    assert documents(spark, []).select(model.score()).count() == 0
