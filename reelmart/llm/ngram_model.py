"""Document scoring with an unpruned n-gram language model trained on the full corpus.

The model grows with the corpus, so it is never broadcast. It is sharded into Elias-Fano tries of
bounded size, and n-grams are shuffled to the shards. N-grams are partitioned by their first word, so
a shard holds every continuation of that word and can apply smoothing locally. A hot word, one too
frequent for a single shard, is salted with the following word to split it across several shards.

N-grams are extracted from blocks of documents and packed into one payload per block and shard.
During scoring, each shard looks up an n-gram in a single trie traversal. A second shuffle groups the
responses by block, where the n-gram orders are interpolated.

Text is tokenised on ASCII whitespace with A-Z lowercased, plus one end-of-document token.
A null text is treated as empty, so it has only the end-of-document token.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelmart.llm.support.arrays import (
    to_list_array,
    sizes_to_offsets,
    positions_in_rows,
    batch_slices,
    row_sizes,
    splitmix64_hash,
)
from reelmart.llm.support.ngram_trie import (
    CERTAIN,
    IMPOSSIBLE,
    PROBABILITIES,
    NgramTrie,
    quantise,
)
from reelmart.llm.support.packing import (
    pack_bytes,
    pack_varints,
    unpack_bytes,
    unpack_varints,
)
from reelmart.llm.support.runtime import ship_package, materialize_compressed
from reelmart.llm.support.sampling import estimate_words
from reelmart.llm.support.text import ASCII_SPACE, lower_ascii, text_or_empty
from reelmart.scratch import release_materialized, scratch_folder
from reelmart.sources.filesystem import SharedPath

# Word id 0 marks a document boundary: it is both the first word's context and the end-of-document token.
_BOUNDARY_ID = 0
_FREQUENT_WORDS = 1 << 18
_LAYOUT_SAMPLE_DOCS = 20_000
_BLOCK_BYTES = 6_000_000
_BATCH_WINDOWS = 800_000

_ADDRESS_SCHEMA = (
    "block long, doc_ids array<long>, lengths array<long>, positions binary, size long"
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Settings:
    order: int
    discount: float
    n_shards: int
    n_tokens: int = 0
    n_distinct: int = 0


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model stored in `folder`.

    `frequent` is a bounded vocabulary that assigns compact ids to frequent words and records how
    many `parts` each is split into. For salted words, it also holds the global `count` and `successors`.
    """

    folder: str
    settings: Settings
    frequent: pa.Table

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        metadata = json.loads(SharedPath(spark, f"{folder}/model.json").read_text())
        return cls(
            SharedPath(spark, folder).absolute(),
            Settings(**metadata["settings"]),
            pa.table(metadata["words"]),
        )

    def score(self, docs_df: DataFrame, passes: int = 2) -> DataFrame:
        """Score every row regardless of its id. Duplicate rows are preserved.

        Args:
            passes: Number of sequential passes to split the rows across, so executor disks hold
                shuffle data for only one pass at a time. Does not affect the result.

        Returns:
            `doc_id`, `n_tokens`, `n_known` (tokens seen in training), and two log10 probabilities of
            the text: `base_score` (unigram model with add-0.5 smoothing) and `score` (full model).
        """
        spark = docs_df.sparkSession
        ship_package(spark)
        shared = spark.sparkContext.broadcast(self)
        texts_df = docs_df.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        pass_dfs = (
            texts_df.filter(F.pmod(F.xxhash64("doc_id"), passes) == pass_idx)
            for pass_idx in range(passes)
        )
        return reduce(
            DataFrame.union,
            [materialize_compressed(self._score_lot(df, shared)) for df in pass_dfs],
        )

    def _score_lot(self, texts_df: DataFrame, shared: Broadcast) -> DataFrame:
        # Sort so that a retried task produces the same blocks.
        sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
        requests_df = sorted_df.mapInArrow(
            partial(_build_lookup_requests, shared=shared),
            f"{_ADDRESS_SCHEMA}, {self.parcel_schema()}",
        )
        # Salt oversized requests (e.g. for a very common bigram) with the block id to avoid skew.
        is_oversized = F.col("size") > max(1_000, _BLOCK_BYTES / self.settings.n_shards)
        partition_id = F.when(is_oversized, F.hash("shard", "block")).otherwise(
            F.col("shard")
        )
        partitioned_df = requests_df.repartitionById(
            self.settings.n_shards, partition_id
        ).sortWithinPartitions("shard")
        responses_df = partitioned_df.mapInArrow(
            partial(_process_lookup_requests, shared=shared),
            f"{_ADDRESS_SCHEMA}, counts binary, codes binary",
        )

        def interpolate(block: pa.Table) -> pa.Table:
            return _interpolate(block, shared.value.settings)

        return responses_df.groupBy("block").applyInArrow(interpolate, _SCORES_SCHEMA)

    def parcel_schema(self) -> str:
        return "shard int, " + ", ".join(
            f"word{i} binary" for i in range(self.settings.order)
        )

    def shard_file(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard}.arrow"

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a word id matrix with one n-gram column per token position, and each text's token count.

        Words outside the frequent vocabulary get an id derived from a 62-bit hash.
        """
        # The leading space produces an empty first token, which serves as the document boundary.
        padded = pc.ascii_rtrim_whitespace(
            pc.binary_join_element_wise("", pc.ascii_lower(texts), " ")
        )
        tokens = pc.ascii_split_whitespace(padded)
        words = tokens.flatten().dictionary_encode()
        word_ids = (
            pc.index_in(words.dictionary, self.frequent["word"])
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        rare_words = (
            words.dictionary.filter(word_ids < 0)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        word_ids[word_ids < 0] = (
            np.fromiter(map(xxh64_intdigest, rare_words), np.uint64) >> 2
        ) + len(self.frequent)

        ngrams = np.empty((self.settings.order, len(words)), np.int64)
        ngrams[0] = word_ids[words.indices.to_numpy()]
        for i in range(1, len(ngrams)):
            ngrams[i] = np.roll(ngrams[0], -i)
            if i > 1:
                ngrams[i][ngrams[i - 1] == _BOUNDARY_ID] = _BOUNDARY_ID
        return ngrams, row_sizes(tokens)

    def parcels(
        self, ngrams: np.ndarray
    ) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
        """Pack n-grams into one payload per `shard`. Return the payloads, sort indices and payload offsets."""
        n_salts = (
            np.append(self.frequent["parts"], 1)
            .astype(np.uint64)
            .take(ngrams[0], mode="clip")
        )
        shard_ids = (
            splitmix64_hash(ngrams[0]) + splitmix64_hash(ngrams[1]) % n_salts
        ) % self.settings.n_shards
        sort_indices = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.settings.n_shards)), kind="stable"
        )
        shard_ids = shard_ids[sort_indices].astype(np.int32)
        offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
        packed = {
            f"word{i}": pack_varints(word_ids[sort_indices], offsets)
            for i, word_ids in enumerate(ngrams)
        }
        return (
            {"shard": pa.array(shard_ids[offsets[:-1]]), **packed},
            sort_indices,
            offsets,
        )

    def unpack_windows(self, payloads: pa.RecordBatch) -> np.ndarray:
        return np.array(
            [unpack_varints(payloads[f"word{i}"]) for i in range(self.settings.order)]
        )


def train_ngram_model(
    docs_df: DataFrame,
    folder: str | None = None,
    order: int = 3,
    discount: float = 0.9,
    shard_tokens: int = 800_000,
) -> NgramModel:
    """Count every n-gram in `text` and write a model with interpolated absolute discounting.

    Duplicate rows are counted each time. With empty input, every token maps to the unknown word,
    which has probability 1.

    Args:
        folder: A new directory accessible to executors: a mounted path or an `hdfs`, `s3a` or `gs` URI.
            If omitted, the model is kept in scratch storage until the application ends.
        shard_tokens: Training tokens per shard. Affects scores only through quantisation error.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError("order must be 2 or more, and discount between 0 and 1")
    spark = docs_df.sparkSession
    ship_package(spark)
    model_dir = SharedPath(spark, folder or f"{scratch_folder(spark, 'ngrams')}/model")
    if model_dir.exists():
        raise FileExistsError(model_dir.absolute())
    model_dir.make_folder()

    texts_df = docs_df.select(text_or_empty().alias("text"))
    model = _plan_shards(texts_df, model_dir.absolute(), order, discount, shard_tokens)
    shared = spark.sparkContext.broadcast(model)
    n_shards = model.settings.n_shards
    payloads_df = texts_df.mapInArrow(
        partial(_count, shared=shared), f"{model.parcel_schema()}, counts binary"
    )
    all_shards_df = spark.range(n_shards).select(F.col("id").cast("int").alias("shard"))
    partitioned_df = payloads_df.unionByName(
        all_shards_df, allowMissingColumns=True
    ).repartitionById(n_shards, "shard")

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _build_shard(key[0].as_py(), batches, shared.value)

    schema = "word long, count long, successors long, distinct long"
    shard_stats_df = materialize_compressed(
        partitioned_df.groupBy("shard").applyInArrow(build_shard, schema)
    )
    model = _with_totals(model, shard_stats_df)
    release_materialized(shard_stats_df)
    metadata = {"settings": asdict(model.settings), "words": model.frequent.to_pydict()}
    SharedPath(spark, f"{model.folder}/model.json").create_text(json.dumps(metadata))
    return model


def _plan_shards(
    texts_df: DataFrame, folder: str, order: int, discount: float, shard_tokens: int
) -> NgramModel:
    """Choose the shard count and salt hot words so that no part exceeds a quarter of a shard."""
    words = F.regexp_extract_all(
        lower_ascii(F.col("text")), F.lit(f"[^{ASCII_SPACE}]+"), 0
    )
    frequent_words, n_tokens = estimate_words(
        texts_df, F.array_prepend(words, ""), _FREQUENT_WORDS, _LAYOUT_SAMPLE_DOCS
    )
    n_shards = max(
        texts_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_tokens / shard_tokens),
    )
    counts = {
        "": 0.0,
        **dict(
            zip(frequent_words["word"].to_pylist(), frequent_words["count"].to_numpy())
        ),
    }
    n_salts = np.clip(
        np.ceil(4 * n_shards * np.array(list(counts.values())) / max(1, n_tokens)),
        1,
        n_shards,
    )
    vocab = pa.table({"word": list(counts), "parts": n_salts.astype(np.int64)})
    return NgramModel(folder, Settings(order, discount, n_shards), vocab)


def _with_totals(model: NgramModel, shard_stats_df: DataFrame) -> NgramModel:
    """Aggregate shard statistics into the model. Shards emit one row per salted word, and id -1 for all others."""
    sum_exprs = (
        F.sum(name).alias(name) for name in ("count", "successors", "distinct")
    )
    totals = shard_stats_df.groupBy("word").agg(*sum_exprs).toArrow().sort_by("word")
    vocab, salted_totals = model.frequent, totals[1:]
    for name in ("count", "successors"):
        values = np.zeros(len(vocab), np.int64)
        values[salted_totals["word"].to_numpy()] = salted_totals[name].to_numpy()
        vocab = vocab.append_column(name, [values])
    n_distinct = totals["distinct"][0].as_py() + int(
        np.count_nonzero(salted_totals["count"])
    )
    settings = replace(
        model.settings, n_tokens=pc.sum(totals["count"]).as_py(), n_distinct=n_distinct
    )
    return NgramModel(model.folder, settings, vocab)


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), _BLOCK_BYTES
            )
        )


def _merge_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    hashes = reduce(
        lambda acc, word_ids: splitmix64_hash(acc) ^ word_ids.view(np.uint64), ngrams
    )
    encoded = pa.array(hashes).dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[group_ids] = np.arange(len(group_ids))
    return ngrams.take(unique_indices, axis=1), np.bincount(group_ids, counts).astype(
        np.int64
    )


def _count(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts so that a hot n-gram is shuffled only once per block."""
    model: NgramModel = shared.value
    for block in _split_into_blocks(batches):
        ngrams, counts = _merge_ngram_counts(model.windows(block["text"])[0], None)
        payloads, sort_indices, offsets = model.parcels(ngrams)
        yield pa.record_batch(
            {**payloads, "counts": pack_varints(counts[sort_indices], offsets)}
        )


def _build_shard(
    shard: int, batches: Iterator[pa.RecordBatch], model: NgramModel
) -> pa.RecordBatch:
    ngrams = np.empty((model.settings.order, 0), np.int64)
    counts = np.empty(0, np.int64)
    n_merged = _BATCH_WINDOWS
    for batch in map(pa.RecordBatch.drop_null, batches):
        if len(counts) > 2 * n_merged:
            ngrams, counts = _merge_ngram_counts(ngrams, counts)
            n_merged = max(n_merged, len(counts))
        ngrams = np.hstack([ngrams, model.unpack_windows(batch)])
        counts = np.append(counts, unpack_varints(batch["counts"]))
    trie = NgramTrie.build(ngrams, counts, model.settings.discount)
    trie.save(model.shard_file(shard))

    first_words = pc.unique(ngrams[0]).to_numpy()
    salted_words = np.intersect1d(
        np.flatnonzero(model.frequent["parts"].to_numpy() > 1), first_words, True
    )
    nodes = next(trie.walk(salted_words[None]))
    salted_counts = trie.word_counts(nodes)
    return pa.record_batch(
        {
            "word": np.append(-1, salted_words),
            "count": np.append(counts.sum() - salted_counts.sum(), salted_counts),
            "successors": np.append(0, trie.n_successors(nodes)),
            "distinct": np.append(
                len(first_words) - len(salted_words), np.zeros_like(salted_words)
            ),
        }
    )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield requests of n-grams and their block positions. A block's first request also lists its documents."""
    model: NgramModel = shared.value
    for block_id, block in zip(
        count(TaskContext.get().partitionId() << 32), _split_into_blocks(batches)
    ):
        ngrams, lengths = model.windows(block["text"])
        payloads, positions, offsets = model.parcels(ngrams)
        deltas = np.diff(positions, prepend=0)
        deltas[offsets[:-1]] = positions[offsets[:-1]]
        doc_offsets = np.append(0, np.full(len(offsets) - 1, len(block)))
        yield pa.record_batch(
            {
                "block": np.full(len(offsets) - 1, block_id),
                "doc_ids": to_list_array(block["doc_id"], doc_offsets),
                "lengths": to_list_array(lengths, doc_offsets),
                "positions": pack_varints(deltas, offsets),
                "size": np.diff(offsets),
                **payloads,
            }
        )


def _process_lookup_requests(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    model: NgramModel = shared.value
    for batch in batches:
        shards, starts, sizes = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        for shard, start, size in zip(shards, starts, sizes):
            trie = NgramTrie.open(model.shard_file(shard))
            requests = batch.slice(start, size)
            for row_slice in batch_slices(requests["size"].to_numpy(), _BATCH_WINDOWS):
                yield _look_up_ngrams(requests[row_slice], trie, model)


def _look_up_ngrams(
    requests: pa.RecordBatch, trie: NgramTrie, model: NgramModel
) -> pa.RecordBatch:
    """Look up each n-gram's first-word count, plus a discounted probability and backoff weight per longer prefix."""
    ngrams = model.unpack_windows(requests)
    nodes = list(trie.walk(ngrams))
    counts = trie.word_counts(nodes[0])
    codes = np.empty((len(counts), len(nodes) - 1, 2), np.uint8)
    for level in range(2, len(nodes) + 1):
        codes[:, level - 2, 0] = trie.codes(
            f"shares{level}", nodes[level - 1], IMPOSSIBLE
        )
        codes[:, level - 2, 1] = trie.codes(
            f"weights{level}", nodes[level - 2], CERTAIN
        )

    # A shard holds only partial counts for a salted word, so renormalise using the global totals.
    global_counts = np.append(model.frequent["count"], 0).take(ngrams[0], mode="clip")
    salted_idx = np.flatnonzero(global_counts)
    n_successors = model.frequent["successors"].to_numpy()[ngrams[0, salted_idx]]
    codes[salted_idx, 0, 0] = quantise(
        PROBABILITIES[codes[salted_idx, 0, 0]]
        * counts[salted_idx]
        / global_counts[salted_idx]
    )
    codes[salted_idx, 0, 1] = quantise(
        model.settings.discount * n_successors / global_counts[salted_idx]
    )
    counts[salted_idx] = global_counts[salted_idx]

    offsets = sizes_to_offsets(requests["size"].to_numpy())
    responses = requests.select(["block", "doc_ids", "lengths", "positions", "size"])
    responses = responses.append_column("counts", pack_varints(counts, offsets))
    return responses.append_column(
        "codes", pack_bytes(codes.ravel(), offsets * codes[0].size)
    )


def _interpolate(responses: pa.Table, settings: Settings) -> pa.Table:
    """Restore a block's responses to token order and interpolate from the lowest n-gram order to the highest."""
    sizes = responses["size"].to_numpy()
    cumulative_deltas = sizes_to_offsets(unpack_varints(responses["positions"]))
    response_idx = np.empty(sizes.sum(), np.int64)
    response_idx[
        cumulative_deltas[1:]
        - np.repeat(cumulative_deltas[sizes_to_offsets(sizes)[:-1]], sizes)
    ] = np.arange(len(response_idx))
    codes = (
        unpack_bytes(responses["codes"])
        .reshape(len(response_idx), -1, 2)
        .take(response_idx, axis=0)
    )
    lengths = responses["lengths"].combine_chunks().flatten().to_numpy()

    # The target token at each position is the first word of the next n-gram.
    counts = np.roll(unpack_varints(responses["counts"])[response_idx], -1)
    prob = unigram_prob = (counts + 0.5) / (
        settings.n_tokens + 0.5 * (settings.n_distinct + 1)
    )
    positions = positions_in_rows(lengths)
    for lag in range(settings.order - 1):
        discounted_prob, backoff_weight = (
            PROBABILITIES.take(np.roll(codes[:, lag, i], lag)) for i in (0, 1)
        )
        prob = np.where(positions >= lag, discounted_prob + backoff_weight * prob, prob)

    sum_by_document = partial(np.add.reduceat, indices=sizes_to_offsets(lengths)[:-1])
    return pa.table(
        {
            "doc_id": responses["doc_ids"].combine_chunks().flatten(),
            "n_tokens": lengths,
            "n_known": sum_by_document(counts > 0, dtype=np.int64),
            "base_score": sum_by_document(np.log10(unigram_prob)),
            # Quantisation error can push a probability slightly above 1.
            "score": sum_by_document(np.log10(np.minimum(prob, 1))),
        }
    )
