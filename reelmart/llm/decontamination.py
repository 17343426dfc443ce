"""Detection of benchmark contamination in a corpus, including reformatted or lightly edited items.

Texts are compared as word sequences, ignoring case, whitespace and punctuation. An item that allows
k edits is split into k + 1 segments. Each edit affects at most one segment, so every passage within
k edits contains an exact segment match. A single scan finds all segments, and only the text around
each hit is verified. There are no false negatives, and the corpus is not shuffled.

Partial matches also count as contamination, so every sliding window of an item is matched with its
own small edit budget. Overlapping windows share segments, which keeps the automaton small.
"""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.support.runtime import apply_text_udf, materialize_compressed
from reelmart.llm.support.text import row_key
from reelmart.operators.joins import lookup
from reelmart.scratch import frees_scratch

# Thai, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = "฀-๿぀-ヿ㐀-鿿"
_WORD_PATTERN = re.compile(
    rf"[^\W_{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
)

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, item_words: int, distance: int, end_word: long>>"
)


def normalize_words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


def find_closest_passage(
    pattern: Sequence[str], text: Sequence[str]
) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any passage of `text`, and the first such passage's end.

    Uses the bit-parallel algorithm of Myers (1999). Each column of the edit distance matrix is stored
    as two bit vectors that mark its positive and negative vertical deltas.
    """
    match_masks: dict[str, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    column_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) - 1
    vertical_pos = column_mask
    vertical_neg = 0
    distance = len(pattern)
    best_match = (distance, 0)
    for end, word in enumerate(text, 1):
        match_or_neg = match_masks.get(word, 0) | vertical_neg
        diagonal_zero = (
            (match_or_neg & vertical_pos) + vertical_pos ^ vertical_pos
        ) | match_or_neg
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_bit) - bool(
            horizontal_neg & last_row_bit
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & column_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & column_mask
        if distance < best_match[0]:
            best_match = (distance, end)
    return best_match


class ItemMatcher:
    """Fuzzy matcher for benchmark items, backed by an Aho-Corasick automaton of their segments."""

    def __init__(
        self,
        items: Iterable[tuple[int, str]],
        error_rate: float,
        min_words: int,
        window_words: int = 13,
        window_edits: int = 1,
    ) -> None:
        self._window_words = window_words
        self._window_edits = window_edits
        # With this segment length, a window at any offset covers more complete segments than it allows edits.
        self._piece_words = step = (window_words + 1) // (window_edits + 2)
        self._items = []
        postings_by_segment = defaultdict(list)
        for item_id, text in items:
            words = normalize_words(text)
            if len(words) < max(1, min_words):
                continue
            max_edits = math.floor(error_rate * len(words) + 1e-9)
            segment_spans = set(
                pairwise(
                    len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
                )
            )
            if len(words) > window_words:
                segment_spans.update(pairwise(range(0, len(words) + 1, step)))
            for start, stop in segment_spans:
                postings_by_segment[_join_and_pad(words[start:stop])].append(
                    (len(self._items), stop)
                )
            self._items.append((item_id, words, max_edits))
        self._pieces = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            self._pieces.add_word(segment, postings)
        self._pieces.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int, int, int]]:
        """Return the id, word count, edit distance and match end of each item fully or partially in the text."""
        if not self._items:
            return []
        words = normalize_words(text)
        matches = []
        for item_index, hits in self._hits(words).items():
            item_id, item, max_edits = self._items[item_index]
            candidates = []
            for span_start, span_end in _merge_windows(
                {start for start, _ in hits}, max_edits, len(item) + max_edits
            ):
                distance, end = find_closest_passage(item, words[span_start:span_end])
                candidates.append((distance, span_start + end))
            if min(candidates)[0] <= max_edits or any(
                self._has_window(item, words, *hit) for hit in hits
            ):
                matches.append((item_id, len(item), *min(candidates)))
        return matches

    def _has_window(
        self, item: list[str], words: list[str], start: int, segment_end: int
    ) -> bool:
        """Check whether any of the item's sliding windows matches the text around a segment hit."""
        if len(item) <= self._window_words:
            return False
        size = self._window_words
        max_edits = self._window_edits
        for offset in range(
            max(0, segment_end - size),
            min(segment_end - self._piece_words, len(item) - size) + 1,
        ):
            window = item[offset : offset + size]
            context = words[
                max(0, start + offset - max_edits) : start + offset + size + max_edits
            ]
            # Each missing word costs an edit, so a cheap set difference filters out most false positives.
            if (
                len(set(window).difference(context)) <= max_edits
                and find_closest_passage(window, context)[0] <= max_edits
            ):
                return True
        return False

    def _hits(self, words: list[str]) -> dict[int, set[tuple[int, int]]]:
        """Map item indices to segment hits: (item start in the text assuming no edits, segment end in the item)."""
        padded_text = _join_and_pad(words)
        hits = defaultdict(set)
        char_offset, word_offset = 0, -1
        for end_index, postings in self._pieces.iter(padded_text):
            word_offset += padded_text.count(" ", char_offset, end_index + 1)
            char_offset = end_index + 1
            for item_index, segment_end in postings:
                hits[item_index].add((word_offset - segment_end, segment_end))
        return hits


def _join_and_pad(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _merge_windows(
    starts: set[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Yield the ranges around `starts`, merging overlaps so that no word is verified twice."""
    first = last = min(starts)
    for start in sorted(starts):
        if start - before > last + after:
            yield max(0, first - before), last + after
            first = start
        last = start
    yield max(0, first - before), last + after


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_bytes: int = 4_000_000,
    window_words: int = 13,
    window_edits: int = 1,
) -> DataFrame:
    """Find all (document, benchmark item) pairs with a full or partial match within the edit budgets.

    Null and empty texts on either side never match. Duplicate rows count once, and ids may be null.

    Args:
        benchmark: DataFrame with `item_id` and `text` columns.
        error_rate: Fraction of an item's words that may be inserted, deleted or replaced.
        min_words: Minimum item length. Shorter items, such as "yes", do not indicate contamination and are skipped.
        block_bytes: Approximate size of each broadcast benchmark block. The corpus is scanned once per block.
        window_words: Number of consecutive words from a longer item that count as a partial match.
        window_edits: Number of words that may be inserted, deleted or replaced in such a window.

    Returns:
        `key` (the document's `doc_id` and `text_hash`), `item_id`, `item_words`, the minimum edit
        `distance`, and `end_word`, the number of words up to the end of the first closest passage.
        For partial matches, `distance` still compares the full item with the text around its matched
        segments. It includes the missing words, so it exceeds the item's edit budget.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    if not 0 <= window_edits < window_words:
        raise ValueError("window_edits must be at least 0 and below window_words")
    items_df = benchmark.select(F.col("item_id").cast("long"), "text").filter(
        F.col("text").isNotNull()
    )
    n_blocks = max(
        1,
        math.ceil(
            (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
        ),
    )
    match_dfs = []
    for block in range(n_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
        ).distinct()
        match_dfs.append(
            _scan_documents(
                docs_df,
                ItemMatcher(
                    block_df.collect(),
                    error_rate,
                    min_words,
                    window_words,
                    window_edits,
                ),
            )
        )
    return reduce(DataFrame.union, match_dfs).distinct()


def _scan_documents(docs_df: DataFrame, matcher: ItemMatcher) -> DataFrame:
    broadcast_matcher = docs_df.sparkSession.sparkContext.broadcast(matcher)
    matches = apply_text_udf(
        lambda text: broadcast_matcher.value.matches(text), _MATCHES_SCHEMA
    )
    # Use inline_outer so that Spark does not evaluate the UDF a second time to check for an empty array.
    pairs_df = docs_df.select(row_key().alias("key"), F.inline_outer(matches))
    matches_df = materialize_compressed(pairs_df.filter(F.col("distance").isNotNull()))
    broadcast_matcher.destroy()
    return matches_df


def contamination_report(
    docs_df: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Summarize contamination for each row of `docs_df`, passing `options` to `find_contamination`.

    Returns:
        `doc_id`, `contaminated`, `n_items`, and the closest item's `distance` and `item_id`, which
        are null for a clean document. Ties are broken by the smallest item id.
    """
    closest_match = F.min(F.struct("distance", "item_id")).alias("closest")
    matches_df = find_contamination(docs_df, benchmark, **options)
    summary_df = matches_df.groupBy("key").agg(
        F.count("*").alias("n_items"), closest_match
    )
    return lookup(
        docs_df.select(row_key().alias("key")), summary_df, ["key"], "left"
    ).select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "closest.*",
    )


@frees_scratch
def drop_contaminated(docs_df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    contaminated_keys_df = materialize_compressed(
        find_contamination(docs_df, benchmark, **options).select("key").distinct()
    )
    keyed_df = docs_df.select(row_key().alias("key"), F.struct("*").alias("row"))
    return lookup(keyed_df, contaminated_keys_df, ["key"], "left_anti").select("row.*")
