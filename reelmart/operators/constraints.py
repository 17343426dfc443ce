"""Validation of not-null, unique key and length constraints, which Parquet tables cannot enforce."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import exceeds_length
from reelmart.tables import Table

Rule = tuple[str, str]


class ConstraintViolation(ValueError):
    """Raised when rows violate table constraints. `violations` holds counts by rule name and column."""

    def __init__(self, table: Table, violations: dict[Rule, int]) -> None:
        summary = ", ".join(
            f"{rule} {column}: {n}" for (rule, column), n in violations.items()
        )
        super().__init__(f"rows for {table.name} break its rules ({summary})")
        self.violations = violations


def _row_rules(table: Table) -> dict[Rule, Column]:
    """Map each row-level rule to a predicate that is true when a row violates it."""
    not_null_rules = {
        ("required", name): F.col(name).isNull() for name in table.not_null
    }
    length_rules = {
        ("length", name): exceeds_length(name, n)
        for name, n in table.max_length.items()
    }
    return not_null_rules | length_rules


def violated_rules(table: Table) -> Column:
    """Return a column listing row-level violations, e.g. 'required id; length title', or null if none."""
    labels = (
        F.when(predicate, f"{rule} {name}")
        for (rule, name), predicate in _row_rules(table).items()
    )
    return F.nullif(F.concat_ws("; ", *labels), F.lit(""))


def constraint_report(df: DataFrame, table: Table, by: Sequence[str] = ()) -> DataFrame:
    """Count the violations of every rule of a keyed table in one pass, overall or per `by` group.

    'required' and 'length' count rows; 'unique' counts the non-null keys that occur more than once.

    Returns:
        The `by` columns, `rule_name`, `column_name`, `violations`, `passed` and `n_rows` (rows checked).
    """
    predicates = _row_rules(table)
    key_counts = df.groupBy(*by, *table.key).agg(
        F.count("*").alias("_rows"),
        *(
            F.count_if(predicate).alias(f"_broken_{i}")
            for i, predicate in enumerate(predicates.values())
        ),
    )
    has_key = reduce(operator.and_, (F.col(name).isNotNull() for name in table.key))
    violation_counts = {
        rule: F.coalesce(F.sum(f"_broken_{i}"), F.lit(0))
        for i, rule in enumerate(predicates)
    }
    violation_counts["unique", ",".join(table.key)] = F.count_if(
        has_key & (F.col("_rows") > 1)
    )
    report_rows = (
        F.struct(
            F.lit(rule).alias("rule_name"),
            F.lit(name).alias("column_name"),
            n.alias("violations"),
        )
        for (rule, name), n in violation_counts.items()
    )
    return (
        key_counts.groupBy(*by)
        .agg(
            F.array(*report_rows).alias("_lines"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("n_rows"),
        )
        .select(*by, F.inline("_lines"), "n_rows")
        .withColumn("passed", F.col("violations") == 0)
        .select(*by, "rule_name", "column_name", "violations", "passed", "n_rows")
    )


def count_violations(df: DataFrame, table: Table) -> dict[Rule, int]:
    """Return the violation count for each failed rule."""
    failed_rules = constraint_report(df, table).filter(~F.col("passed")).collect()
    return {(row.rule_name, row.column_name): row.violations for row in failed_rules}


def require_valid(df: DataFrame, table: Table) -> int:
    """Return the row count, or raise `ConstraintViolation` if any constraint is violated."""
    n_rows, is_valid = _check_constraints(df, table)
    if not is_valid:
        raise ConstraintViolation(table, count_violations(df, table))
    return n_rows


def _check_constraints(df: DataFrame, table: Table) -> tuple[int, bool]:
    """Return the row count and whether all constraints hold. Cheaper than counting violations.

    Integer keys are packed into bitmaps of 64 consecutive values. A bitmap with fewer set bits than
    rows indicates a duplicate. Generated ids are largely contiguous, so far fewer rows are shuffled.
    """
    *leading_keys, last_key = table.key
    bucket, bit_mask = F.col(last_key), F.lit(1)
    if table.columns[last_key] in ("int", "bigint"):
        bucket = F.shiftright(last_key, 6)
        bit_mask = F.expr(f"shiftleft(1L, int(`{last_key}` & 63))")
    has_violation = reduce(operator.or_, _row_rules(table).values())
    bucket_stats = df.groupBy(*leading_keys, bucket).agg(
        F.count("*").alias("_rows"),
        (
            (F.bit_count(F.bit_or(bit_mask)) < F.count("*")) | F.bool_or(has_violation)
        ).alias("_faulty"),
    )
    return tuple(
        bucket_stats.agg(
            F.zeroifnull(F.sum("_rows")), F.count_if("_faulty") == 0
        ).first()
    )
