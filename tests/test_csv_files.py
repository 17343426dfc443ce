"""Tests for reading and writing CSV files. All malformed records are synthetic."""

import random

import pytest
from reelmart.session import object_store_settings
from reelmart.sources.csv_records import read_lines, split_records
from reelmart.tables import CsvLayout
from tests.support import assert_rows_equal

NOTES_LAYOUT = CsvLayout(
    "notes", "notes.csv", {"a": "string", "b": "string", "c": "string"}
)


def write_csv_file(directory, text: str, name: str = "notes.csv") -> str:
    (directory / name).write_bytes(text.encode())
    return str(directory / name)


def random_rows(n: int) -> list[tuple]:
    rng = random.Random(3)

    def random_field() -> str | None:
        return "".join(rng.choices('",\n\\ #aé🎬', k=rng.randrange(7))) or None

    return [(random_field(), random_field(), random_field()) for _ in range(n)]


def test_split_records_counts_fields_in_raw_line(spark):
    expected_counts = {
        "a": 1,
        ",,,,": 5,
        '"a,b","c"",d"': 2,
        '5" disk,3" disk': 2,
        '"' + 'x,""' * 20_000 + '"': 1,
    }
    lines_df = spark.createDataFrame(
        [(text,) for text in expected_counts], "line_text string"
    )
    split_df = split_records(lines_df, NOTES_LAYOUT.columns)
    assert (
        dict(split_df.select("line_text", "field_count").collect()) == expected_counts
    )


@pytest.fixture(params=["128m", "200b"])
def any_split_size(request, settings, many_partitions):
    """Read each file as a single input split, or as many splits to simulate a large file."""
    with settings({"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def test_read_lines_returns_all_lines_except_header(spark, tmp_path, any_split_size):
    path = write_csv_file(tmp_path, "a,b\r\n" + 'a,b\r\n\n"x\n' * 50)
    assert_rows_equal(read_lines(spark, path), [("a,b",), ("",), ('"x',)] * 50)


def test_object_store_settings_omit_unset_options():
    assert object_store_settings("https://store.example", path_style=True) == {
        "spark.hadoop.fs.s3a.endpoint": "https://store.example",
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }
