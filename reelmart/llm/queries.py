"""Queries that run each operator on a full dataset with production settings.

Trained models exclude one fold of the documents from training and flag it as `held_out`, so the
results can be used for evaluation. Long outputs are reported as SHA-256 digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import bpe
from reelmart.llm.corpus import in_fold, read_corpus_table
from reelmart.llm.decontamination import contamination_report
from reelmart.llm.embedding_dedup import embedding_groups
from reelmart.llm.language_id import fit_language_model
from reelmart.llm.line_dedup import dedup_lines
from reelmart.llm.ngram_model import train_ngram_model
from reelmart.llm.quality import score_quality
from reelmart.llm.simhash import simhash_groups
from reelmart.llm.toxicity import fit_toxicity_model

DECISION_THRESHOLD = 0.3


def _with_decision(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model of the corpus, to detect outliers."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, of=5)
    model = train_ngram_model(docs.filter(~held_out))
    train_tokens = F.lit(model.settings.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained only on positive and unlabelled examples."""
    held_out = in_fold(0, of=5)
    positives = read_corpus_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~held_out
    )
    return _with_decision(
        score_quality(read_corpus_table(spark, data_dir, "documents"), positives),
        held_out,
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component of near-duplicates."""
    groups = simhash_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors linked by cosine similarity >= 0.98, and flag one per cluster as `kept`."""
    groups = embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the ids and decoded text."""
    tokens = bpe.encode(read_corpus_table(spark, data_dir, "documents"), tokenizer_file)
    ids_csv = F.array_join(F.col("ids").cast("array<string>"), ",")
    with_stats = tokens.withColumns(
        {"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2(ids_csv, 256)}
    )
    decoded = bpe.decode(with_stats, tokenizer_file)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item (up to 20% edited) or a passage from one."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, and flag low-confidence predictions as `rejected`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, of=3)
    model = fit_language_model(docs.filter(~held_out))
    return docs.select("doc_id", model.identify().alias("guess")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("guess.nearest").alias("lang_pred"),
        F.col("guess.cosine").alias("score"),
        (F.col("guess.language") != F.col("guess.nearest")).alias("rejected"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document, returning line counts and a digest of each remaining text."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("row.text", F.lit("")), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained to be insensitive to identity terms."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _with_decision(docs.select("doc_id", model.score().alias("score")), held_out)
