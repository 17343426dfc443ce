"""Parse string-encoded list columns and explode them into rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.record_lists import is_unparsable, parse_list

ListKeys = Mapping[str, tuple[str, str]]


def flatten_lists(
    df: DataFrame, list_keys: ListKeys, *parent_cols: Column | str
) -> DataFrame:
    """Explode several list columns into one row per element, in a single pass over `df`.

    Args:
        list_keys: For each list column, the name and type of its elements' key.
        parent_cols: Columns of the parent row to include with each element.

    Returns:
        `parent_cols`, then `list_name`, `item_no` (1-based), `item_key` (as a string) and `item_name`.
    """
    common_type = "array<struct<item_key: string, item_name: string>>"
    parsed_cols = [
        parse_list(name, *key).cast(common_type).alias(name)
        for name, key in list_keys.items()
    ]
    wide = df.select(*parent_cols, *parsed_cols)
    parent_names = wide.columns[: len(parent_cols)]
    return (
        wide.unpivot(parent_names, list(list_keys), "list_name", "items")
        .select(
            *parent_names,
            "list_name",
            F.posexplode_outer("items").alias("offset", "item"),
        )
        .filter(F.col("offset").isNotNull())
        .select(
            *parent_names, "list_name", (F.col("offset") + 1).alias("item_no"), "item.*"
        )
    )


def explode_elements_with_id(
    df: DataFrame, list_col: str, prefix: str, *parent_cols: Column | str
) -> DataFrame:
    """Return `parent_cols`, `<prefix>_id` and `<prefix>_name` for every list element with a non-null ID."""
    id_col = f"{prefix}_id"
    name_col = f"{prefix}_name"
    elements = F.inline_outer(parse_list(list_col)).alias(id_col, name_col)
    return df.select(*parent_cols, elements).filter(F.col(id_col).isNotNull())


def count_unparsable(df: DataFrame, list_keys: ListKeys) -> dict[str, int]:
    """Count the rows that fail to parse in each list column."""
    counts = (
        F.count_if(is_unparsable(F.col(name), *key)).alias(name)
        for name, key in list_keys.items()
    )
    return df.agg(*counts).first().asDict()
