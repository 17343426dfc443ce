import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from reelmart.llm.corpus import SCHEMAS
from reelmart.llm.decontamination import (
    ItemMatcher,
    find_closest_passage,
    contamination_report,
    drop_contaminated,
)
from reelmart.sources.dataset import table_path
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

WORDS = st.sampled_from("abc")
ITEM = generate_text(901, 20)
LONG_ITEM = generate_text(902, 150)
BENCHMARK = [
    (1, ITEM),
    (1, ITEM),
    (2, LONG_ITEM),
    (3, None),
    (4, ""),
    (5, "One"),
    (None, "这是一道没有空格的考试题目"),
]


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_word != item_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def edited(text, n_edits):
    words = text.split()
    for i in range(n_edits):
        words[1 + 4 * i] = "edited"
    return " ".join(words)


@given(st.lists(WORDS, min_size=1, max_size=80), st.lists(WORDS, max_size=80))
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert find_closest_passage(item, text) == reference_edit_distance(item, text)


@settings(max_examples=500)
@given(
    st.lists(WORDS, min_size=1, max_size=12),
    st.lists(WORDS, max_size=60),
    st.sampled_from([0, 0.2, 0.5]),
)
def test_matcher_finds_all_matches_within_error_rate(item, text, error_rate):
    distance, end = reference_edit_distance(item, text)
    expected = (
        [(7, len(item), distance, end)] if distance <= error_rate * len(item) else []
    )
    assert (
        ItemMatcher([(7, " ".join(item))], error_rate, min_words=1).matches(
            " ".join(text)
        )
        == expected
    )


@pytest.mark.parametrize("block_bytes", [500, 4_000_000])
def test_flags_and_drops_only_contaminated_documents(spark, block_bytes):
    contaminated = [
        (100, f"{generate_text(1, 30_000)} {ITEM}", 1, 0, 1),
        (101, ITEM.upper().replace(" ", "!!\n"), 1, 0, 1),
        (
            102,
            f"{generate_text(2, 9)} {edited(ITEM, 4)} {generate_text(3, 9)}",
            1,
            4,
            1,
        ),
        (103, f"{edited(ITEM, 2)} {LONG_ITEM.replace(' ', ' extra ', 1)}", 2, 1, 2),
        (None, "前言这是一道没有空格的测试题目后记", 1, 1, None),
    ]
    clean = [*edge_case_rows(), (104, edited(ITEM, 5)), (100, "the same id, but clean")]
    docs_df = with_clashing_columns(
        documents(spark, [row[:2] for row in contaminated] + clean)
    )
    benchmark_df = with_clashing_columns(
        spark.createDataFrame(BENCHMARK, "item_id long, text string")
    )
    expected = [(row[0], True, *row[2:]) for row in contaminated] + [
        (row[0], False, 0, None, None) for row in clean
    ]
    assert_rows_equal(
        contamination_report(docs_df, benchmark_df, block_bytes=block_bytes), expected
    )

    decontaminated_df = drop_contaminated(
        docs_df, benchmark_df, block_bytes=block_bytes
    )
    assert decontaminated_df.columns == docs_df.columns
    assert_rows_equal(decontaminated_df.select("doc_id", "text"), clean)


def test_matches_passage_at_any_offset_in_item():
    matcher = ItemMatcher([(2, LONG_ITEM)], 0.2, min_words=5)
    words = LONG_ITEM.split()
    for start in range(len(words) - 12):
        passage = words[start : start + 13]
        assert matcher.matches(" ".join(["before", *passage, "after"])) == [
            (2, 150, 137, 14)
        ]
        assert not matcher.matches(" ".join(passage[:11]))
        for i in range(13):
            for replacement in ([], ["edited"], ["extra", passage[i]]):
                assert matcher.matches(
                    " ".join(passage[:i] + replacement + passage[i + 1 :])
                )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(WORDS, min_size=14, max_size=30),
    st.lists(WORDS, max_size=40),
    st.integers(3, 13),
    st.integers(0, 2),
)
def test_window_matching_agrees_with_reference_edit_distance(
    item, text, window_size, max_edits
):
    windows = (
        item[start : start + window_size]
        for start in range(len(item) - window_size + 1)
    )
    matcher = ItemMatcher(
        [(7, " ".join(item))],
        0,
        min_words=1,
        window_words=window_size,
        window_edits=max_edits,
    )
    assert bool(matcher.matches(" ".join(text))) == any(
        reference_edit_distance(window, text)[0] <= max_edits for window in windows
    )


def test_pipeline_drops_documents_with_partial_items_after_line_dedup(spark, tmp_path):
    item = "\n".join(
        generate_text(seed, n_words).replace("\n", " ")
        for seed, n_words in enumerate([10, 4, 21, 24], 910)
    )
    contaminated_texts = [
        f"{generate_text(seed, 60)} {item} {generate_text(seed + 10, 60)}"
        for seed in range(3)
    ]
    tables = {
        "documents": documents(
            spark, [*contaminated_texts, generate_text(20, 60)]
        ).selectExpr(
            "*", "'xx' AS lang", "'web' AS source", "bigint(length(text)) AS n_chars"
        ),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
        "labels": spark.createDataFrame([], SCHEMAS["labels"]),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(tmp_path), name))
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id"), [(3,)]
    )


def test_handles_empty_inputs(spark):
    benchmark_df = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    assert contamination_report(documents(spark, []), benchmark_df).count() == 0
    assert (
        drop_contaminated(documents(spark, [ITEM]), benchmark_df.limit(0)).count() == 1
    )
