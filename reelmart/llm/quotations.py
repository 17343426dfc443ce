"""Reconstruct chat conversations from email or forum messages by matching quoted text.

Archives often lack reply headers, but a reply quotes its parent with `>` and earlier messages
with `>>`. Quoted passages and their sentences are normalised and hashed, so that rewrapped and
trimmed quotes still match, and each hash is joined to the latest earlier message that contains it
unquoted. The quotes are then stripped and the replies are ordered into threads.

This module uses only Spark's built-in functions.

Input columns: `message_id`, `sent` (any sortable type), `author` and `text`.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.support.runtime import materialize_compressed
from reelmart.llm.support.text import ASCII_SPACE, text_or_empty
from reelmart.operators.joins import lookup
from reelmart.operators.ranking import number_rows_by_position, with_sort_position
from reelmart.scratch import frees_scratch

_QUOTE_MARKER_PATTERN = r"(?md)(?:^|\G)[ \t]*+>"
# Matches an attribution line that introduces a deeper quote ("On Monday, Ann wrote:"), in four languages.
_ATTRIBUTION_PATTERN = r"(?md)^(>*+)(?!>)(?=.*+(?<=:)\n(?:\1[ \t]*\n)?\1>).*(?:wrote|writes|schrieb|écrit|escribió).*\n"
_SAME_DEPTH_LINES_PATTERN = r"(?md)^(>*+).*+(?:\n\1(?!>).*+)*+"
_SENTENCE_BREAK_PATTERN = r"[.!?]\s|[。！？]|\n[> \t]*+\n"


def _quote_depth(passage: Column) -> Column:
    return F.length(F.regexp_extract(passage, "^>*", 0))


def passages(text: Column) -> Column:
    """Split text into runs of lines with equal quote depth, prefixed by one `>` per level without spaces."""
    normalised = F.regexp_replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), _QUOTE_MARKER_PATTERN, ">"
    )
    return F.regexp_extract_all(
        F.regexp_replace(normalised, _ATTRIBUTION_PATTERN, ""),
        F.lit(_SAME_DEPTH_LINES_PATTERN),
        0,
    )


def _fingerprints(level_passages: Column, min_chars: int) -> Column:
    """Return the `hash` and length of each passage, each long enough sentence and the `whole` quote level."""

    def normalise(texts: Column, min_length: int) -> Column:
        alphanumeric = F.transform(
            texts, lambda text: F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]++", ""))
        )
        return F.filter(alphanumeric, lambda text: F.length(text) >= min_length)

    def hash_texts(texts: Column, is_whole: bool) -> Column:
        flag = F.lit(is_whole).alias("whole")
        return F.transform(
            texts,
            lambda text: F.struct(
                F.xxhash64(text).alias("hash"), F.length(text).alias("chars"), flag
            ),
        )

    def build_fingerprints(normalised: Column) -> Column:
        full_text = F.array_join(normalised["passages"], "")
        parts = F.concat(
            normalised["sentences"],
            F.array_except(normalised["passages"], normalised["sentences"]),
        )
        return F.concat(
            hash_texts(F.array_remove(parts, full_text), False),
            hash_texts(F.array_remove(F.array(full_text), ""), True),
        )

    sentences = F.flatten(
        F.transform(
            level_passages, lambda passage: F.split(passage, _SENTENCE_BREAK_PATTERN)
        )
    )
    texts = F.struct(
        normalise(level_passages, 1).alias("passages"),
        normalise(sentences, min_chars).alias("sentences"),
    )
    return F.transform(F.array(texts), build_fingerprints)[0]


def _hash_quote_levels(runs: Column, min_chars: int) -> Column:
    """Group a message's passages by quote `depth` and compute each group's fingerprints (`prints`)."""

    def hash_levels(runs_with_depth: Column) -> Column:
        def hash_level(depth: Column) -> Column:
            texts = F.filter(runs_with_depth, lambda run: run["depth"] == depth)["text"]
            return F.struct(
                depth.alias("depth"), _fingerprints(texts, min_chars).alias("prints")
            )

        return F.transform(F.array_distinct(runs_with_depth["depth"]), hash_level)

    with_depths = F.transform(
        runs, lambda run: F.struct(_quote_depth(run).alias("depth"), run.alias("text"))
    )
    return F.transform(F.array(with_depths), hash_levels)[0]


def parse_messages(messages: DataFrame, min_chars: int = 20) -> DataFrame:
    """Assign each message a `node` id in send order, and extract its unquoted `text` and hashed `passages`.

    A null `sent` sorts first, and ties are broken by id, author and text. Null text is treated as empty.
    Duplicate rows are treated as separate messages.

    Args:
        min_chars: Minimum alphanumeric length of a sentence. Shorter ones are too common to identify a source.
    """
    rows = messages.select(
        "message_id", "sent", "author", text_or_empty().alias("text")
    )
    ordered = with_sort_position(
        rows, ["sent", "message_id", "author", F.xxhash64("text")], "node"
    )
    segmented = ordered.select(
        "node", "message_id", "author", passages(F.col("text")).alias("runs")
    )
    unquoted = F.transform(
        F.filter("runs", lambda run: ~run.startswith(">")),
        lambda run: F.btrim(run, F.lit(ASCII_SPACE)),
    )
    hashed = _hash_quote_levels(F.col("runs"), min_chars)
    text = F.array_join(F.array_remove(unquoted, ""), "\n")
    return materialize_compressed(
        segmented.select(
            "node", "message_id", "author", text.alias("text"), hashed.alias("passages")
        )
    )


def find_quotation_links(parsed: DataFrame) -> DataFrame:
    """Link each `node` to the earlier `source` messages it quotes at each `depth`, with match statistics.

    `whole` is true if a single fingerprint of the source matches all the text quoted at that depth.
    `chars` is the total length of the sentences and passages matched to the source.

    Hashes are globally sorted by value and time, with a running count of originals (unquoted text).
    A quote shares its count with the latest preceding original. With that count in the join key, each
    quote matches at most one row, even for a sentence that appears in millions of messages.
    """
    fingerprints = parsed.select("node", F.inline("passages")).select(
        "node", "depth", F.inline("prints")
    )
    flagged = fingerprints.withColumn("is_original", (F.col("depth") == 0).cast("int"))
    ordered = materialize_compressed(
        with_sort_position(flagged, ["hash", "node", "is_original"], "position")
    )
    numbered = number_rows_by_position(ordered, "position", weight="is_original")
    originals = numbered.filter("depth = 0").selectExpr(
        "hash", "running_weight", "node AS source"
    )
    matches = lookup(
        numbered.filter("depth > 0"), originals, ["hash", "running_weight"]
    )
    links = matches.groupBy("node", "source", "depth").agg(
        F.sum("chars").alias("chars"), F.max("whole").alias("whole")
    )
    return materialize_compressed(links, replacing=ordered)


def build_reply_turns(messages: DataFrame, min_chars: int = 20) -> DataFrame:
    """Convert each message to a conversation turn with its quotes stripped.

    A message's parent is the source it quotes at the lowest depth, so deeper quotes act as a fallback
    when a message is missing. Ties are broken by full-quote match, then matched length, then recency.
    This prevents a shared footer from outranking the source of a full quote.
    The earliest reply to a message continues its conversation, and each later one starts a branch.

    Returns:
        `node`, `message_id`, `author`, `text`, `reply_to` (the parent's id, if any), `head` (the node
        that starts the conversation or branch) and `turn` (the zero-based offset from `head`).
    """
    parsed = parse_messages(messages, min_chars)
    return parsed.select("node", "author", "text").join(
        _assign_turn_positions(parsed), "node"
    )


@frees_scratch
def _assign_turn_positions(parsed: DataFrame) -> DataFrame:
    """Compute the output of `build_reply_turns` without the `author` and `text` columns."""
    best_source = F.max(F.struct(-F.col("depth"), "whole", "chars", "source"))["source"]
    parents = materialize_compressed(
        find_quotation_links(parsed).groupBy("node").agg(best_source.alias("parent"))
    )
    positions = _rank_chain_nodes(
        parents.groupBy("parent").agg(F.min("node").alias("node"))
    )
    ids = parsed.select("node", "message_id")
    reply_targets = lookup(parents, ids.toDF("parent", "reply_to"), ["parent"]).drop(
        "parent"
    )
    turns = ids.join(reply_targets, "node", "left").join(positions, "node", "left")
    return materialize_compressed(
        turns.withColumns(
            {"head": F.coalesce("head", "node"), "turn": F.zeroifnull("turn")}
        )
    )


def _rank_chain_nodes(edges: DataFrame) -> DataFrame:
    """For each `node` in a set of disjoint chains, return the chain's `head` and the distance from it.

    Uses pointer jumping, which doubles the jump length on each iteration. A pointer shorter than the
    current jump length has reached its head and is not looked up again.
    """
    pointers = materialize_compressed(
        edges.selectExpr("node", "parent AS head", "1L AS turn")
    )
    resolved, jump_length = [], 1
    while not (active := pointers.filter(F.col("turn") == jump_length)).isEmpty():
        targets = reduce(DataFrame.union, resolved, pointers).toDF(
            "head", "next_head", "more"
        )
        resolved.append(pointers.filter(F.col("turn") < jump_length))
        joined = active.join(targets, "head", "left")
        pointers = materialize_compressed(
            joined.selectExpr(
                "node", "nvl(next_head, head) AS head", "turn + nvl(more, 0) AS turn"
            )
        )
        jump_length *= 2
    return reduce(DataFrame.union, resolved, pointers)


def build_conversations(
    messages: DataFrame, part_turns: int = 64, min_chars: int = 20
) -> DataFrame:
    """Group the turns from `build_reply_turns` into chats, with each message in exactly one.

    Long conversations are split into parts of `part_turns` turns to bound row size. Empty input yields no rows.

    Returns:
        `conversation_id` (the first message's id), `reply_to` (the message it branches from,
        if any), zero-based `part_no`, `turns` (each with `message_id`, `author` and `text`) and `chat`,
        the turns in ChatML. In `chat`, a null author becomes `unknown`, and `<|` is escaped as `< |` so
        that it cannot be mistaken for a special token.
    """
    parsed = parse_messages(messages, min_chars)
    turns = _assign_turn_positions(parsed).withColumn(
        "part_no", F.floor(F.col("turn") / part_turns)
    )
    first_turns = turns.filter("turn = 0").selectExpr(
        "head", "message_id AS conversation_id", "reply_to"
    )
    enriched = lookup(turns.drop("reply_to"), first_turns, ["head"]).join(
        parsed.select("node", "author", "text"), "node"
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "message_id", "author", "text"))
    )
    parts = enriched.groupBy("head", "conversation_id", "reply_to", "part_no").agg(
        sorted_turns.alias("turns")
    )
    chat = F.array_join(F.transform("turns", _format_chatml), "")
    return parts.select(
        "conversation_id", "reply_to", "part_no", "turns", chat.alias("chat")
    )


def _format_chatml(turn: Column) -> Column:
    content = F.concat_ws(
        "\n", F.coalesce(turn["author"].cast("string"), F.lit("unknown")), turn["text"]
    )
    return F.concat(
        F.lit("<|im_start|>"),
        F.replace(content, F.lit("<|"), F.lit("< |")),
        F.lit("<|im_end|>\n"),
    )
