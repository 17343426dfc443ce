"""Corpus-wide byte-level BPE tokenization that encodes each distinct word only once.

Spark splits the texts into words, encodes the distinct words into a lookup table, and joins their
token ids back by position. Word frequencies are heavily skewed, so the join is split in two. A
bounded number of frequent words are broadcast and replaced in the text by compact indices. All other
occurrences go through a shuffle join. Decoding joins token ids to their vocabulary pieces.

Results match the `tokenizers` library without added special tokens, truncation or padding. Special
tokens already present in a text are encoded as special tokens and decoded back to their text.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmart.llm.support.arrays import (
    to_list_array,
    sizes_to_offsets,
    batch_slices,
    row_sizes,
)
from reelmart.llm.support.packing import pack_varints, unpack_varints
from reelmart.llm.support.runtime import ship_package, materialize_compressed
from reelmart.llm.support.sampling import estimate_words
from reelmart.llm.support.text import text_or_empty
from reelmart.operators.joins import lookup
from reelmart.scratch import release_materialized

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A word ends before whitespace, or between its letters and common punctuation. The tokenizer also
# splits at these boundaries regardless of its Unicode version, so any further splits fall within a word.
_WORD_PATTERN = r"(?U)\s*+(?:\p{L}++(?![^\s.,!?;:])|\S++)|\s++"

_RARE_WORD_ID = 0
_BLOCK_WORDS = 800_000
_BATCH_BYTES = 100_000
_MAX_PIECES = 2_000_000
# Per-row overhead far exceeds the cost of a lookup, so each row of the decoding join looks up several ids.
_IDS_PER_ROW = 8
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a byte-level BPE tokenizer's JSON, by default from the `TOKENIZER_DIR` directory."""
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    spans_words = any(
        token["lstrip"] or token["rstrip"] or re.search(r"[\s.,!?;:]", token["content"])
        for token in config["added_tokens"]
    )
    if (
        not is_plain_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or spans_words
    ):
        raise ValueError(
            "only a plain byte-level tokenizer encodes each word independently of the others"
        )
    return tokenizer_json


@lru_cache(maxsize=1)
def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(text: Column) -> Column:
    """Split text losslessly into words, each including its leading whitespace."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def tokenize_distinct_words(words_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return each distinct `word` with its token `ids`."""

    def tokenize_batch(batch: pa.Array) -> pa.Array:
        tokenizer = _load_tokenizer(tokenizer_json)
        id_arrays = []
        for batch_slice in batch_slices(
            pc.binary_length(batch).to_numpy(), _BATCH_BYTES
        ):
            words = batch[batch_slice].to_numpy(zero_copy_only=False).tolist()
            encoded = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            sizes = np.bincount(encoded.word_ids, minlength=len(words))
            id_arrays.append(
                to_list_array(np.array(encoded.ids, np.int32), sizes_to_offsets(sizes))
            )
        return pa.concat_arrays(id_arrays)

    return (
        words_df.select("word")
        .distinct()
        .withColumn("ids", F.arrow_udf(tokenize_batch, "array<int>")("word"))
    )


def encode(
    docs_df: DataFrame,
    tokenizer_file: str | None = None,
    frequent_words: int = 1 << 19,
    sample_docs: int = 40_000,
) -> DataFrame:
    """Tokenize documents, returning `doc_id` and the token `ids` of the full text for every row.

    Null or empty text yields no tokens. Document ids may be null or non-unique, and duplicate rows are kept.

    Args:
        frequent_words: Maximum number of words to broadcast, selected from a sample of about
            `sample_docs` documents. Neither setting affects the result.
    """
    spark = docs_df.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_file)
    ship_package(spark)
    words = split_words(text_or_empty())
    frequent_table = estimate_words(
        docs_df, words, frequent_words, sample_docs
    ).frequent.select(["word"])
    index_words = partial(
        _index_words, frequent=spark.sparkContext.broadcast(frequent_table["word"])
    )
    words_df = docs_df.select(F.col("doc_id").cast("long"), words.alias("words"))
    indexed_df = words_df.mapInArrow(
        index_words,
        "doc_ids array<long>, lengths array<long>, rows binary, rare array<string>",
    )
    blocks_df = materialize_compressed(
        indexed_df.withColumn("block", F.monotonically_increasing_id())
    )

    token_table = tokenize_distinct_words(
        spark.createDataFrame(frequent_table), tokenizer_json
    ).toArrow()
    frequent_ids = (
        token_table["ids"]
        .take(pc.index_in(frequent_table["word"], token_table["word"]))
        .combine_chunks()
    )
    assemble_ids = partial(
        _assemble_token_ids, frequent_ids=spark.sparkContext.broadcast(frequent_ids)
    )
    joined_df = blocks_df.drop("rare").join(
        _tokenize_rare_words(blocks_df, tokenizer_json), "block", "left"
    )
    return joined_df.mapInArrow(assemble_ids, "doc_id long, ids array<int>")


def _index_words(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document block, with each word's 1-based index in `frequent` and the rare words."""
    for batch in batches:
        for batch_slice in batch_slices(row_sizes(batch["words"]), _BLOCK_WORDS):
            doc_ids, word_lists = batch[batch_slice].columns
            indices = pc.index_in(word_lists.flatten(), frequent.value)
            rare_words = word_lists.flatten().filter(indices.is_null())
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(doc_ids, [0, len(doc_ids)]),
                    "lengths": to_list_array(row_sizes(word_lists), [0, len(doc_ids)]),
                    "rows": pack_varints(
                        indices.fill_null(_RARE_WORD_ID - 1).to_numpy() + 1,
                        [0, len(indices)],
                    ),
                    "rare": to_list_array(rare_words, [0, len(rare_words)]),
                }
            )


def _tokenize_rare_words(blocks_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return the token `ids` of each block's rare words, ordered by position, and the token count per word."""
    occurrences_df = blocks_df.select(
        "block", F.posexplode("rare").alias("position", "word")
    )
    lookup_df = materialize_compressed(
        tokenize_distinct_words(occurrences_df, tokenizer_json)
    )
    tokens_df = materialize_compressed(
        lookup(occurrences_df, lookup_df, ["word"]).drop("word"), replacing=lookup_df
    )

    def sort_and_pack(block: pa.Table) -> pa.Table:
        id_lists = block.sort_by("position")["ids"].combine_chunks()
        ids = id_lists.flatten().to_numpy()
        sizes = row_sizes(id_lists)
        packed = {
            "ids": pack_varints(ids, [0, len(ids)]),
            "sizes": pack_varints(sizes, [0, len(sizes)]),
        }
        return pa.table({"block": block["block"][:1], **packed})

    packed_df = materialize_compressed(
        tokens_df.groupBy("block").applyInArrow(
            sort_and_pack, "block long, ids binary, sizes binary"
        )
    )
    release_materialized(tokens_df)
    return packed_df


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch], frequent_ids: Broadcast
) -> Iterator[pa.RecordBatch]:
    common_ids = frequent_ids.value.flatten().to_numpy()
    common_sizes = row_sizes(frequent_ids.value)
    for batch in batches:
        for block in (batch.slice(row, 1) for row in range(len(batch))):
            rare_ids, rare_sizes = (
                unpack_varints(block[name].drop_null()) for name in ("ids", "sizes")
            )
            all_ids = np.append(common_ids, rare_ids.astype(np.int32))
            lookup_table = to_list_array(
                all_ids, sizes_to_offsets(np.append(common_sizes, rare_sizes))
            )
            indices = unpack_varints(block["rows"])
            indices[indices == _RARE_WORD_ID] = (
                np.arange(len(common_sizes), len(lookup_table)) + 1
            )
            ids_by_word = lookup_table.take(indices - 1)
            offsets = ids_by_word.offsets.to_numpy()[
                sizes_to_offsets(block["lengths"].flatten().to_numpy())
            ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].flatten(),
                    "ids": to_list_array(ids_by_word.values, offsets),
                }
            )


def build_vocab_table(tokenizer_json: str) -> pa.Table:
    """Build a table mapping each token `id` to the bytes of its `piece`.

    The vocabulary maps printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
    """
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    unprintable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }
    vocabulary = _load_tokenizer(tokenizer_json).get_vocab()
    if len(vocabulary) > _MAX_PIECES:
        raise ValueError("the vocabulary is too large to broadcast")
    pieces = [
        bytes(map(char_to_byte.get, t)) if char_to_byte.keys() >= set(t) else t.encode()
        for t in vocabulary
    ]
    return pa.table({"id": pa.array(vocabulary.values(), pa.int32()), "piece": pieces})


def decode(tokens_df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Replace the `ids` column with decoded `text`, overwriting any existing `text` column, without a shuffle.

    Null or empty arrays decode to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 bytes become U+FFFD.
    """
    spark = tokens_df.sparkSession
    ship_package(spark)
    vocab_df = F.broadcast(
        materialize_compressed(
            spark.createDataFrame(build_vocab_table(read_tokenizer(tokenizer_file)))
        )
    )
    passthrough_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in tokens_df.drop("ids", "text").columns
    ]
    nested_df = tokens_df.select(
        F.struct(*passthrough_cols, F.lit(True).alias("text")).alias("row"), "ids"
    )
    # Keep passthrough columns on each text's first row only. As JSON they add almost no overhead to its other rows.
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("ids"), F.lit(1)), F.lit(_IDS_PER_ROW)
    )
    id_chunks = F.transform(starts, lambda start: F.slice("ids", start, _IDS_PER_ROW))
    chunked_df = nested_df.select(
        F.to_json("row", _TIMESTAMP_FORMAT_OPTIONS).alias("row"),
        id_chunks.alias("runs"),
    )
    joined_df = chunked_df.select(
        "row", F.posexplode_outer("runs").alias("position", "run")
    )
    # A broadcast join streams its left side, so each text's rows stay together and in order.
    for i in range(_IDS_PER_ROW):
        joined_df = joined_df.withColumn("id", F.get("run", i)).join(
            vocab_df.toDF("id", f"piece{i}"), "id", "left"
        )
    piece = F.concat(
        *(F.coalesce(f"piece{i}", F.lit(b"")) for i in range(_IDS_PER_ROW))
    )
    first_row_json = F.when(F.col("position") == 0, F.col("row"))
    decoded_df = joined_df.select(
        first_row_json.alias("opening"), piece.alias("piece")
    ).mapInArrow(_concat_pieces, "row string, text string")
    output_row = F.from_json(
        "row", nested_df.schema["row"].dataType, _TIMESTAMP_FORMAT_OPTIONS
    ).withField("text", F.col("text"))
    return decoded_df.select(F.inline(F.array(output_row)))


def _concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate pieces into texts, starting a new text at each non-null `opening`. Texts may span batches."""
    rows, texts = [], []
    for batch in batches:
        text_starts = np.flatnonzero(
            batch["opening"].is_valid().to_numpy(zero_copy_only=False)
        )
        pieces_by_text = to_list_array(
            batch["piece"], np.concatenate(([0], text_starts, [len(batch)]))
        )
        continuation, *new_texts = pc.binary_join(pieces_by_text, b"").to_pylist()
        if texts:
            texts[-1] += continuation
        rows += batch["opening"].drop_null().to_pylist()
        texts += map(bytearray, new_texts)
        if len(rows) > 1:
            yield _decode_batch(rows[:-1], texts[:-1])
            rows, texts = rows[-1:], texts[-1:]
    if rows:
        yield _decode_batch(rows, texts)


def _decode_batch(rows: list[str], texts: list[bytearray]) -> pa.RecordBatch:
    return pa.record_batch(
        {"row": rows, "text": [text.decode(errors="replace") for text in texts]}
    )
