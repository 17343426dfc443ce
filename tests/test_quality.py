"""Tests for table constraints and data quality validation."""

import pytest

from reelmart.operators.constraints import ConstraintViolation, require_valid
from reelmart.tables import Table

PEOPLE = Table(
    "people",
    {"a": "int", "b": "int", "code": "string"},
    key=("a", "b"),
    required=("code",),
    max_length={"code": 2},
)


def test_require_valid_returns_row_count(spark):
    rows = [(1, 1, "en  "), (1, 2, ""), *((2, b, "fr") for b in range(-130, 130))]
    assert require_valid(spark.createDataFrame(rows, PEOPLE.schema), PEOPLE) == len(
        rows
    )
    assert require_valid(spark.createDataFrame([], PEOPLE.schema), PEOPLE) == 0


@pytest.mark.parametrize(
    "rows, violations",
    [
        ([(1, 1, None)], {("required", "code"): 1}),
        ([(1, None, "en"), (1, None, "en")], {("required", "b"): 2}),
        ([(1, 1, "en")] * 3, {("unique", "a,b"): 1}),
        ([(1, 1, "eng")], {("length", "code"): 1}),
    ],
)
def test_each_constraint_is_enforced_independently(spark, rows, violations):
    with pytest.raises(ConstraintViolation) as exc_info:
        require_valid(spark.createDataFrame(rows, PEOPLE.schema), PEOPLE)
    assert exc_info.value.violations == violations
