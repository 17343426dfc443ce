"""Null filtering, deduplication and casting to a table schema."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.values import is_filled, to_decimal
from reelmart.operators.ranking import Order, top_k
from reelmart.tables import Table


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of `columns` (all columns by default).

    Unlike with `dropna`, the null predicates are pushed down into Parquet and JDBC scans.
    """
    dtypes = dict(df.dtypes)
    predicates = (
        is_filled(F.col(name), dtypes[name]) for name in columns or df.columns
    )
    return df.filter(reduce(operator.and_, predicates))


def first_per_key(df: DataFrame, key: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by `key`, keeping the first row by `order_by` so that reruns are deterministic."""
    return top_k(df, 1, order_by, key, rank="_rank").drop("_rank")


def try_convert(value: Column, from_type: str, to_type: str) -> Column:
    """Cast `value` to `to_type`, returning null if the cast fails."""
    if from_type == to_type:
        return value
    if from_type == "double" and to_type.startswith("decimal"):
        return to_decimal(value, to_type)
    return value.try_cast(to_type)


def conform_to_schema(
    df: DataFrame, table: Table, *extra_columns: Column | str
) -> DataFrame:
    """Select and cast the table's columns in schema order, followed by `extra_columns`."""
    dtypes = dict(df.dtypes)
    columns = (
        try_convert(F.col(name), dtypes[name], sql_type).alias(name)
        for name, sql_type in table.columns.items()
    )
    return df.select(*columns, *extra_columns)
