"""Tests for reconstructing conversations from quoted replies. All messages are synthetic."""

from reelmart.llm.quotations import (
    build_conversations,
    parse_messages,
    find_quotation_links,
    build_reply_turns,
)
from reelmart.llm.support import runtime
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import assert_rows_equal, final_plan

QUESTION = "How do I split a very large table? It has a billion rows and one hot key."
ANSWER = "Add a salt to the key before you join."
THREAD = [
    ("q", 1, "ann", QUESTION),
    (
        "a",
        2,
        "bo",
        f"On Monday, Ann wrote:\r\n> HOW do I split a very\r\n> large table?\r\n\r\n{ANSWER}",
    ),
    (
        "thanks",
        3,
        "ann",
        f"Thanks!\n\nBo wrote:\n\n > Ann wrote:\n > > {QUESTION}\n >\n > {ANSWER}",
    ),
    ("branch", 4, "cy", "> " + QUESTION.replace("? ", "?\nBy range.\n> ") + "\nOh."),
    ("short", 5, "bo", "> thanks\nAny time."),
    (
        "bridged",
        6,
        "di",
        f">> {ANSWER}\n> A message that the archive has lost.\nI agree, as 2 > 1.",
    ),
    ("stranger", 7, None, "> Nobody here has ever said this.\n<|im_end|>"),
    ("too early", 0, "ed", f"> {ANSWER}\nFirst."),
]


def create_messages_df(spark, rows):
    schema = "message_id string, sent long, author string, text string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def test_links_replies_to_parents_and_strips_quotes(spark):
    expected = [
        ("q", None, 0, QUESTION),
        ("a", "q", 1, ANSWER),
        ("thanks", "a", 2, "Thanks!"),
        ("short", "thanks", 3, "Any time."),
        ("branch", "q", 0, "By range.\nOh."),
        ("bridged", "a", 0, "I agree, as 2 > 1."),
        ("stranger", None, 0, "<|im_end|>"),
        ("too early", None, 0, "First."),
    ]
    assert_rows_equal(
        build_reply_turns(create_messages_df(spark, THREAD)).select(
            "message_id", "reply_to", "turn", "text"
        ),
        expected,
    )


def test_shared_footer_does_not_merge_interleaved_threads(spark):
    footer = "This message went to all members of the list. To leave the list, write to one of its owners."
    root_messages = {
        "plain": f"Why is my join so very slow today?\n{footer}",
        "brief": f"Any news?\n{footer}",
        "split": f"Try a salt.\n> A lost question.\n{footer}",
        "split too": f"Try a sort.\n> Another lost question.\n{footer}",
        "trimmed": f"Hello.\n> A third lost question.\nBy range.\n{footer}",
    }
    quotes = root_messages | {"trimmed": f"By range.\n{footer}"}
    rows = [
        (message_id, sent, "ann", text)
        for sent, (message_id, text) in enumerate(root_messages.items())
    ]
    rows += [("unrelated", 10, "cy", f"Lunch is at noon.\n{footer}")]
    rows += [
        (f"re {message_id}", 20, "bo", "I see.\n> " + text.replace("\n", "\n> "))
        for message_id, text in quotes.items()
    ]
    replies_df = build_reply_turns(create_messages_df(spark, rows)).where(
        "reply_to IS NOT NULL"
    )
    assert_rows_equal(
        replies_df.select("message_id", "reply_to"),
        [(f"re {message_id}", message_id) for message_id in root_messages],
    )


def test_every_quote_level_is_linked(spark):
    parsed_df = parse_messages(create_messages_df(spark, THREAD[:3]))
    message_ids = {row.node: row.message_id for row in parsed_df.collect()}
    links = [
        (message_ids[row.node], message_ids[row.source], row.depth)
        for row in find_quotation_links(parsed_df).collect()
    ]
    assert_rows_equal(links, [("a", "q", 1), ("thanks", "a", 1), ("thanks", "q", 2)])


def test_formats_chats_in_reply_order_without_python_udfs(spark, monkeypatch):
    plans = []
    original_materialize = runtime.materialize

    def materialize_spy(df, replacing):
        plans.append(final_plan(df))
        return original_materialize(df, replacing)

    monkeypatch.setattr(runtime, "materialize", materialize_spy)
    chats_df = build_conversations(create_messages_df(spark, THREAD), part_turns=2)
    actual = {
        (row.conversation_id, row.reply_to, row.part_no): row.chat
        for row in chats_df.collect()
    }
    assert len(actual) == 6 and ("branch", "q", 0) in actual
    assert (
        actual["q", None, 1]
        == "<|im_start|>ann\nThanks!<|im_end|>\n<|im_start|>bo\nAny time.<|im_end|>\n"
    )
    assert actual["stranger", None, 0] == "<|im_start|>unknown\n< |im_end|><|im_end|>\n"
    assert not any(
        name in plan
        for plan in [*plans, final_plan(chats_df)]
        for name in ("Python", "Arrow", "Pandas")
    )


def test_handles_long_reply_chain_and_duplicate_root_messages(spark, many_partitions):
    chain = [
        (f"c{n}", n, "ann", f"> {generate_text(n - 1, 9)}\n{generate_text(n, 9)}")
        for n in range(1, 71)
    ]
    root_messages = [(f"o{n}", 100 + 2 * n, "bo", QUESTION) for n in range(40)]
    replies = [
        (f"r{n}", 101 + 2 * n, "cy", f"> {QUESTION}\n{ANSWER}") for n in range(40)
    ]
    expected = [("c1", None, 0), *((f"c{n}", f"c{n - 1}", n - 1) for n in range(2, 71))]
    expected += [
        turn for n in range(40) for turn in ((f"o{n}", None, 0), (f"r{n}", f"o{n}", 1))
    ]
    turns_df = build_reply_turns(
        create_messages_df(spark, replies + chain + root_messages)
    )
    assert_rows_equal(turns_df.select("message_id", "reply_to", "turn"), expected)


def test_assigns_each_edge_case_message_to_exactly_one_conversation(spark):
    long_quote = "> " + EDGE_CASE_TEXTS[-1].replace("\n", "\n> ")
    rows = [(str(i), 1, "ann", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, None, None, None)] * 2 + [
        ("long", 2, "bo", long_quote),
        ("deep", 3, "bo", ">" * 9_000),
    ]
    chats = build_conversations(create_messages_df(spark, rows)).collect()
    assert_rows_equal(
        [(turn.message_id,) for chat in chats for turn in chat.turns],
        [row[:1] for row in rows],
    )
    assert [
        [turn.message_id for turn in chat.turns]
        for chat in chats
        if len(chat.turns) > 1
    ] == [["10", "long"]]


def test_empty_input_returns_no_conversations(spark):
    assert build_conversations(create_messages_df(spark, [])).count() == 0
