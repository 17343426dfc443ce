import random
from string import whitespace

import pytest

from reelmart.llm.line_dedup import LineHashIndex, dedup_lines
from tests.llm.samples import documents, edge_case_rows, with_clashing_columns
from tests.support import assert_rows_equal, final_plan

LINES = [
    "short",
    "nine char",
    "ten chars!",
    " TEN Chars!\t\r",
    "",
    "ÉÉÉÉÉ ÉÉÉÉ",
    "ééééé éééé",
    "😀" * 9,
]


def reference_dedup(rows):
    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        lines = (text or "").split("\n")
        keys = [line.strip(whitespace).encode().lower().decode() for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def generate_rows(doc_ids):
    choices = LINES + [f"shared line {number}" for number in range(60)]
    return [
        (doc_id, "\n".join(random.Random(doc_id).choices(choices, k=5)))
        for doc_id in doc_ids
    ]


def flat(result_df):
    return result_df.select("row.doc_id", "row.text", "n_lines", "n_dropped")


@pytest.mark.parametrize("batches", [1, 4])
def test_dedup_matches_reference_regardless_of_batch_count(spark, batches):
    rows = (
        edge_case_rows()
        + generate_rows(range(-20, 90))
        + [(None, "ten chars!\nonly without an id")]
    )
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = dedup_lines(docs_df, batches=batches, fanout=2)
    assert result_df.select("row.*").columns == docs_df.columns
    assert_rows_equal(flat(result_df), list(reference_dedup(rows)))


def test_index_compacts_runs_and_supports_replay_after_reopening(spark, tmp_path):
    batches = [generate_rows(range(start, start + 5)) for start in range(0, 20, 5)]
    expected = list(reference_dedup(sum(batches, [])))
    index_dir = str(tmp_path / "the team's lines")
    index = LineHashIndex(spark, index_dir, fanout=2)
    actual = [
        row
        for batch in batches[:3]
        for row in flat(index.deduplicate(documents(spark, batch))).collect()
    ]
    assert_rows_equal(actual, expected[:15])
    assert [run.level for run in index.runs] == [1, 0]
    assert len(list(tmp_path.glob("*/level*"))) == 2

    for expected_levels in ([2], [2, 0]):
        reopened_index = LineHashIndex(spark, index_dir, fanout=2)
        assert_rows_equal(
            flat(reopened_index.deduplicate(documents(spark, batches[3]))),
            expected[15:],
        )
        assert [run.level for run in reopened_index.runs] == expected_levels


def test_anti_join_does_not_shuffle_or_sort_stored_hashes(spark, tmp_path, monkeypatch):
    index = LineHashIndex(spark, str(tmp_path))
    plans = []
    original_write = LineHashIndex._write

    def write_spy(self, hashes, *args, **kwargs):
        plans.append(final_plan(hashes))
        return original_write(self, hashes, *args, **kwargs)

    index.deduplicate(documents(spark, generate_rows(range(9))))
    monkeypatch.setattr(LineHashIndex, "_write", write_spy)
    index.deduplicate(documents(spark, generate_rows(range(9, 18))))
    assert (
        "SortMergeJoin" in plans[0]
        and "LeftAnti" in plans[0]
        and "Bucketed: true" in plans[0]
    )
    assert (
        "hashpartitioning(seen_hash" not in plans[0]
        and "Sort [seen_hash" not in plans[0]
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
