"""End-to-end tests for the corpus queries and pipeline."""

import zlib
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelmart.llm import bpe, queries, sql
from reelmart.llm.corpus import SCHEMAS, read_corpus_table
from reelmart.llm.simhash import fingerprint
from reelmart.llm.support.runtime import materialize_compressed
from reelmart.sources.dataset import table_path
from tests.llm.samples import documents, edge_case_rows, with_clashing_columns
from tests.support import assert_rows_equal


def table(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pandas()


def in_fold(pdf, fold, of):
    return pdf.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % of == fold)


def test_language_model_beats_unigram_baseline_on_held_out_text(spark, sample_dir):
    pdf = (
        queries.language_model_scores(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "documents"))
    )
    assert pdf.held_out.equals(in_fold(pdf, 1, of=5))
    assert pdf.n_tokens.tolist() == [
        len(text.encode().split()) + 1 for text in pdf.text
    ]
    assert set(pdf.train_tokens) == {pdf.n_tokens[~pdf.held_out].sum()}
    assert pdf.base_score[pdf.held_out].sum() < pdf.score[pdf.held_out].sum() < 0


@pytest.mark.parametrize(
    "query, label, fold, of",
    [
        (queries.quality_scores, "quality", 0, 5),
        (queries.toxicity_scores, "toxic", 2, 4),
    ],
)
def test_classifiers_meet_per_class_recall_on_held_out_documents(
    spark, sample_dir, query, label, fold, of
):
    scores = query(spark, sample_dir).toPandas()
    assert sorted(scores.doc_id) == sorted(table(sample_dir, "documents").doc_id)
    assert scores.held_out.equals(in_fold(scores, fold, of))
    held_out = scores[scores.held_out].merge(table(sample_dir, "labels"))
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= 0.85


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    pdf = (
        queries.document_languages(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "documents"))
    )
    assert pdf.held_out.equals(in_fold(pdf, 1, of=3))
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() >= 0.99


def test_fingerprints_are_reported_in_hexadecimal(spark, sample_dir):
    pdf = (
        queries.near_duplicate_documents(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "documents"))
    )
    assert pdf.fingerprint.tolist() == [
        f"{fingerprint(text, 4) % 2**64:016x}" for text in pdf.text
    ]
    assert pdf.groupby("text").component_id.nunique().max() == 1


def test_keeps_one_embedding_per_component(spark, sample_dir):
    pdf = queries.near_duplicate_embeddings(spark, sample_dir).toPandas()
    assert (
        len(pdf) == len(table(sample_dir, "embeddings"))
        and pdf.kept.sum() == pdf.component_id.nunique()
    )


def test_token_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_str(bpe.read_tokenizer())
    expected = []
    for doc in table(sample_dir, "documents").itertuples():
        token_ids = tokenizer.encode(doc.text, add_special_tokens=False).ids
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc.text)
        )
        expected.append((doc.doc_id, len(token_ids), *digests))
    assert_rows_equal(queries.token_round_trip(spark, sample_dir), expected)


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    pdf = (
        queries.benchmark_contamination(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "documents"))
    )
    items = table(sample_dir, "benchmark").text.str.casefold()
    assert pdf.contaminated.tolist() == [
        any(item in text for item in items) for text in pdf.text.str.casefold()
    ]


def test_deduplicated_lines_match_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{table_path(sample_dir, 'documents')}'"
        )
        expected = connection.execute(sql.DEDUPLICATED_LINES).fetchall()
    assert_rows_equal(queries.deduplicated_lines(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "query", [queries.language_model_scores, queries.token_round_trip]
)
def test_block_reassembly_is_deterministic_after_executor_data_loss(
    spark, sample_dir, request, query
):
    expected = query(spark, sample_dir).collect()
    request.getfixturevalue("losing_data")
    assert_rows_equal(query(spark, sample_dir), expected)


def test_each_pipeline_stage_transforms_previous_stage_output(spark, sample_dir):
    edge_cases_df = documents(spark, edge_case_rows()).selectExpr(
        "doc_id + 1000000 AS doc_id", "text"
    )
    docs_df = read_corpus_table(spark, sample_dir, "documents").unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    results = [with_clashing_columns(docs_df)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_compressed(stage(spark, results[-1], sample_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, filtered, line_deduped, doc_deduped, decontaminated, tokenized = (
        result.toArrow().to_pandas() for result in results
    )

    labels = table(sample_dir, "labels")
    assert (labels.doc_id.isin(filtered.doc_id) == labels.quality).mean() >= 0.98
    lines = line_deduped.assign(line=line_deduped.text.str.split("\n")).explode("line")
    assert len(line_deduped) == len(filtered) and line_deduped.n_chars.equals(
        line_deduped.text.str.len()
    )
    assert (
        lines[lines.line.str.strip().str.len() >= 10]
        .groupby("line")
        .doc_id.nunique()
        .max()
        == 1
    )
    assert (
        doc_deduped.text.is_unique
        and len(doc_deduped) >= 0.98 * line_deduped.text.nunique()
    )
    items = table(sample_dir, "benchmark").text
    is_contaminated = doc_deduped.text.map(
        lambda text: any(item in (text or "") for item in items)
    )
    assert (
        is_contaminated.any()
        and not decontaminated.doc_id.isin(doc_deduped.doc_id[is_contaminated]).any()
    )
    assert len(decontaminated) >= (~is_contaminated).sum() - 5
    assert sorted(tokenized.text) == sorted(
        decontaminated.text.fillna("")
    ) and tokenized.n_tokens.equals(tokenized.token_ids.map(len))


def test_pipeline_runs_on_empty_dataset(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(str(tmp_path), name))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens", "text"]
        and result_df.count() == 0
    )
