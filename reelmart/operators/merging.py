"""Operators for merging a source batch into a keyed table.

Each operator returns merged rows with a `merge_action` column of 'kept', 'updated' or 'inserted'.
Rows are never deleted, and null keys never match.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.cleaning import first_per_key
from reelmart.operators.joins import lookup
from reelmart.operators.ranking import number_rows_by_position, number_rows
from reelmart.scratch import materialize

ACTION = "merge_action"
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Overwrite matched target rows with source values, including nulls, and insert unmatched source rows.

    The key must be unique on both sides. Duplicate keys remain in the result and are caught by
    validation before publishing.
    """
    value_columns = [name for name in target.columns if name not in key]
    joined = target.withColumn("_stored", F.lit(True)).join(
        source.select(*key, F.struct(*value_columns).alias("_new")),
        list(key),
        "full_outer",
    )
    action = F.when(F.col("_stored").isNull(), INSERTED).otherwise(_update_action())
    return joined.withColumns(_updated_columns(value_columns)).select(
        *target.columns, action.alias(ACTION)
    )


def insert_missing(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert unmatched source rows without updating existing ones. The key must be unique on both sides."""
    new_rows = source.select(*target.columns).join(target, list(key), "left_anti")
    return target.withColumn(ACTION, F.lit(KEPT)).unionByName(
        new_rows.withColumn(ACTION, F.lit(INSERTED))
    )


class Changes(NamedTuple):
    """The change set for merging a batch into a table with surrogate ids.

    Attributes:
        updates: Materialized new values for each matched key, applied by `update_matched`.
        inserts: Complete new rows, with ids greater than all existing ids.
        overwritten: Materialized pre-update rows for the matched keys, with metadata columns instead
            of ids and with the new values in `_new`. Avoids rescanning the table for those rows.
    """

    updates: DataFrame
    inserts: DataFrame
    overwritten: DataFrame

    def applied_to(self, target: DataFrame, key: Sequence[str]) -> DataFrame:
        """Apply the changes to `target`, which may be just the part of the table containing the updated keys."""
        return update_matched(target, self.updates, key).union(self.inserts)


def plan_sequenced_upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    id_column: str,
    sequence_by: Sequence[str],
    metadata_columns: Sequence[str] = (),
) -> Changes:
    """Plan an upsert on a natural key that may have duplicates on both sides.

    Each matched target row keeps its id and takes the values of the latest source row for its key,
    as ordered by `sequence_by`. All source rows with an unmatched key are inserted.

    Args:
        source: Materialized rows whose `id_column` was generated by `monotonically_increasing_id`.
        metadata_columns: Columns of `target` outside the table schema, such as each row's storage location.
    """
    table = target.drop(*metadata_columns)
    latest_records = first_per_key(source, key, [*map(F.desc, sequence_by)]).select(
        *table.drop(id_column).columns
    )
    matches, overwritten = _find_matches(target.drop(id_column), latest_records, key)
    new_rows = lookup(
        number_rows_by_position(source, id_column), matches, key, "left_anti"
    )
    return Changes(matches, _assign_insert_ids(table, new_rows, id_column), overwritten)


def plan_distinct_upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    id_column: str,
    metadata_columns: Sequence[str] = (),
) -> Changes:
    """Plan an upsert like `plan_sequenced_upsert`, for a source with unique keys and no ids.

    New rows are numbered consecutively in key order, so reruns assign the same ids.
    """
    table = target.drop(*metadata_columns)
    source = source.select(*table.drop(id_column).columns)
    matches, overwritten = _find_matches(target.drop(id_column), source, key)
    new_rows = number_rows(source.join(matches, list(key), "left_anti"), key)
    return Changes(matches, _assign_insert_ids(table, new_rows, id_column), overwritten)


def update_matched(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Update all matched target rows with the source's non-key columns. Source keys must be unique."""
    value_columns = source.drop(*key).columns
    joined = lookup(
        target, source.select(*key, F.struct(*value_columns).alias("_new")), key, "left"
    )
    return joined.withColumns(_updated_columns(value_columns)).select(
        *target.columns, _update_action().alias(ACTION)
    )


def _find_matches(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the matched source rows and the matched target rows. Source keys must be unique.

    The target is shuffled once, or not at all if the source is small enough to broadcast. There are
    usually few matches, so once Spark knows their materialized size, it can broadcast them and
    rewrite the target without a shuffle.
    """
    new_values = source.select(*key, F.struct(*source.drop(*key).columns).alias("_new"))
    overwritten = materialize(lookup(target, new_values, key))
    return (
        materialize(overwritten.select(*key, "_new.*").dropDuplicates(list(key))),
        overwritten,
    )


def _assign_insert_ids(
    target: DataFrame, new_rows: DataFrame, id_column: str
) -> DataFrame:
    """Assign each new row an id equal to the target's maximum id plus its `row_no`."""
    max_id = target.agg(F.zeroifnull(F.max(id_column))).scalar()
    with_ids = new_rows.withColumn(id_column, max_id + F.col("row_no"))
    return with_ids.select(*target.columns, F.lit(INSERTED).alias(ACTION))


def _updated_columns(value_columns: Sequence[str]) -> dict[str, Column]:
    """Build update expressions for matched rows. The `_new` struct distinguishes a null value from no match."""
    new_values = F.col("_new")
    return {
        name: F.when(new_values.isNotNull(), new_values[name]).otherwise(F.col(name))
        for name in value_columns
    }


def _update_action() -> Column:
    return F.when(F.col("_new").isNotNull(), UPDATED).otherwise(KEPT)
