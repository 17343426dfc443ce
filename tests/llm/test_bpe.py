import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from reelmart.llm import bpe
from tests.llm.samples import (
    CLASHING_COLUMNS,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, final_plan

FRAGMENTS = [
    *" \n\t\r 　᠎\x85\x1f.,!?;:'()1é日́",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "It",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(bpe.read_tokenizer())


@pytest.mark.parametrize("frequent_words", [0, 40, 100_000])
def test_encode_matches_reference_tokenizer_for_any_broadcast_size(
    spark, tokenizer, frequent_words
):
    rng = random.Random(frequent_words)
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(FRAGMENTS, k=40))) for n in range(100, 400)
    ]
    encoded = bpe.encode(
        with_clashing_columns(documents(spark, rows)), frequent_words=frequent_words
    )
    assert_rows_equal(
        encoded,
        [
            (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
            for n, text in rows
        ],
    )


def test_encode_decode_round_trips_across_arrow_batches(spark, settings):
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}):
        decoded = bpe.decode(bpe.encode(documents(spark, edge_case_rows())))
        assert_rows_equal(
            decoded, [(doc_id, text or "") for doc_id, text in edge_case_rows()]
        )


def test_decode_matches_reference_tokenizer_without_shuffle(spark, tokenizer):
    rng = random.Random(1)
    sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(20)]
        for _ in range(200)
    ]
    sequences += [[], None, [None, 50_256, 99_999]]
    decoded = bpe.decode(
        spark.createDataFrame(list(enumerate(sequences)), "n long, ids array<int>")
    )
    non_null_ids = (
        [token for token in ids or [] if token is not None] for ids in sequences
    )
    assert_rows_equal(
        decoded,
        list(
            enumerate(
                tokenizer.decode(ids, skip_special_tokens=False) for ids in non_null_ids
            )
        ),
    )
    assert "BroadcastHashJoin" in final_plan(
        decoded
    ) and "hashpartitioning" not in final_plan(decoded)


def test_decode_preserves_columns_with_clashing_names(spark):
    df = (
        with_clashing_columns(spark.range(1))
        .drop("ids")
        .selectExpr("*", "array(31373) AS ids", "1 AS text")
    )
    preserved_columns = {name: name for name in CLASHING_COLUMNS if name != "ids"}
    assert bpe.decode(df).first().asDict() == {
        "id": 0,
        **preserved_columns,
        "text": "hello",
    }


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(bpe.encode(documents(spark, []))).count() == 0


def test_rejects_tokenizer_that_crosses_word_boundaries():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
