"""Tests for column expressions."""

from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmart.functions.dates import calendar_fields, decade, epoch_timestamp, utc_date
from reelmart.functions.record_lists import is_unparsable, parse_list
from reelmart.functions.statistics import correlation, ntile_bucket
from reelmart.functions.text import exceeds_length, normalize_name, words
from reelmart.functions.values import exact_sum, parse_as, to_decimal

VALUE = "value"


def evaluate(spark, expression, values, sql_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"{VALUE} {sql_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    "sql_type, well_typed, ill_typed",
    [
        ("int", {"+7": 7, "-007": -7}, ["2147483648", "7.0", " 7", "7\n", "٧", "-"]),
        (
            "bigint",
            {"-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1e3", "7L"],
        ),
        (
            "double",
            {"1e2": 100.0, ".5": 0.5, "-3.": -3.0},
            [".", "1d", "0x1p3", "nan", "1,5", "1e"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "1999", "2024-02-29T00"],
        ),
        ("boolean", {"TRUE": True, "False": False}, ["yes", "1", "t", "truefalse"]),
    ],
)
def test_parse_as_casts_valid_strings_and_returns_null_otherwise(
    spark, sql_type, well_typed, ill_typed
):
    parsed = evaluate(
        spark, parse_as(F.col(VALUE), sql_type), [*well_typed, *ill_typed, None]
    )
    assert parsed == [*well_typed.values(), *[None] * (len(ill_typed) + 1)]


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    phases=[Phase.explicit, Phase.generate],
)
@given(st.lists(st.floats(-9.9e19, 9.9e19), min_size=100, max_size=200))
@example(
    [0.1, 2.82879384806159e17, 7.785385426238995e18, 2.0**63, 5e-19, 4.9e-19, -5e-19]
)
def test_to_decimal_uses_shortest_float_representation(spark, values):
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    expected = [
        context.quantize(Decimal(repr(value)), Decimal("1e-18")) for value in values
    ]
    assert (
        evaluate(spark, to_decimal(F.col(VALUE), "decimal(38,18)"), values, "double")
        == expected
    )


def test_to_decimal_returns_null_for_out_of_range_and_non_finite_values(spark):
    values = [1e20, -1e300, float("inf"), float("nan"), None]
    assert (
        evaluate(spark, to_decimal(F.col(VALUE), "decimal(38,18)"), values, "double")
        == [None] * 5
    )


def test_exact_sum_does_not_overflow(spark):
    assert evaluate(
        spark, exact_sum(VALUE), [2**63 - 1, 2**63 - 1, 2], "bigint"
    ) == [2.0**64]


def test_calendar_fields_use_iso_week_and_calendar_year(spark):
    fields = F.array(*calendar_fields(VALUE).values(), decade(VALUE))
    assert evaluate(spark, fields, [date(2021, 1, 1), date(2018, 12, 31)], "date") == [
        [1, 53, 1, 1, 2021, 2020],
        [31, 1, 12, 4, 2018, 2010],
    ]


def test_utc_date_rolls_over_at_utc_midnight(spark):
    dates = evaluate(
        spark, utc_date(F.col(VALUE)), [1_704_067_199, 1_704_067_200], "bigint"
    )
    assert dates == [date(2023, 12, 31), date(2024, 1, 1)]


def test_epoch_timestamp_accepts_seconds_or_milliseconds(spark):
    epochs = [1, 1_704_067_200_123, 0, -1, 4 * 10**12, 2**63 - 1, None]
    millis = evaluate(
        spark, F.unix_millis(epoch_timestamp(F.col(VALUE))), epochs, "bigint"
    )
    assert millis == [1000, 1_704_067_200_123, *[None] * 5]


def test_parse_list_accepts_single_and_double_quotes(spark):
    cases = {
        "[{'id': 16, 'name': 'A'}, {\"id\": 35, \"name\": \"B's\"}]": [
            (16, "A"),
            (35, "B's"),
        ],
        "{'id': 1, 'name': 'Lone', 'other': 2}": [(1, "Lone")],
        "[{'id': 7}, {'id': '8', 'name': 'Quoted'}, {'ID': 9}]": [
            (7, None),
            (None, "Quoted"),
            (None, None),
        ],
        "[]": [],
    }
    assert evaluate(spark, parse_list(VALUE), cases) == list(cases.values())


def test_is_unparsable_flags_malformed_lists(spark):
    # Synthetic malformed lists: every truncation of a valid list, plus Python-only literals.
    valid = "[{'id': 'x', 'name': 'A'}, {'id': 2, 'name': 'B'}]"
    malformed = [valid[:n] for n in range(len(valid))]
    malformed += [
        "junk",
        "12",
        "[{'id': 1}, {'name': None}]",
        "[{'id': 1, 'name': 'a\\xa9'}]",
    ]
    assert evaluate(spark, is_unparsable(F.col(VALUE)), [valid, None, *malformed]) == [
        False,
        False,
        *[True] * len(malformed),
    ]


def test_exceeds_length_counts_code_points_and_ignores_trailing_spaces(spark):
    texts = ["en   ", "🎬🎬", " en", "en\t", None]
    assert evaluate(spark, exceeds_length(VALUE, 2), texts) == [
        False,
        False,
        True,
        True,
        None,
    ]


def test_normalize_name_preserves_accents_and_non_breaking_spaces(spark):
    assert evaluate(spark, normalize_name(VALUE), [" L'ÉTÉ \t\r\n 2 ", "a\xa0b"]) == [
        "l'été 2",
        "a\xa0b",
    ]


def test_words_tokenizes_unicode_letter_sequences(spark):
    assert evaluate(spark, words(VALUE), ["It's 2x ГОРОД, it_s", " "]) == [
        ["it", "s", "x", "город", "it", "s"],
        [],
    ]


def test_ntile_bucket_matches_spark_ntile(spark):
    ranks_df = spark.range(1, 45).select(
        "id", F.explode(F.sequence(F.lit(1), "id")).alias("place")
    )
    ntile_df = ranks_df.withColumn(
        "ntile", F.ntile(10).over(Window.partitionBy("id").orderBy("place"))
    )
    assert ntile_df.filter(
        ~ntile_bucket(F.col("place"), F.col("id"), 10).eqNullSafe(F.col("ntile"))
    ).isEmpty()


def test_correlation_with_constant_column_is_null(spark):
    points_df = spark.range(3).selectExpr(
        "0.1D AS same", "id AS up", "6 - 2 * id AS down"
    )
    actual = points_df.agg(correlation("same", "up"), correlation("up", "down")).first()
    assert actual == (None, pytest.approx(-1))
