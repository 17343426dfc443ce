"""Data profiling: previews, schemas, distinct counts and type inference for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.values import is_filled, parse_as
from reelmart.operators.joins import lookup
from reelmart.operators.ranking import top_k
from reelmart.scratch import materialize
from reelmart.session import task_count
from reelmart.sources.reports import create_report_df

# 2**14 registers give a HyperLogLog estimate a standard error of about 0.8%.
SKETCH_PRECISION = 14

# With this many counters, a frequent-items sketch has an error below 0.006% of the row count.
TRACKED_ITEMS = 49_152

_MERGE_GROUPS = 512

# Cells per task: enough to justify the task overhead, and few enough to fit in memory if all are distinct.
_FEWEST_CELLS, _MOST_CELLS = 50_000, 1_000_000

# Candidate types for inference, narrowest first, mapped to their count column names.
_CANDIDATE_TYPES = {
    "bigint": "n_integer",
    "double": "n_number",
    "date": "n_date",
    "boolean": "n_boolean",
}


def preview(rows: DataFrame, n: int, *, with_schema: bool = False) -> None:
    """Print the first `n` rows and, optionally, the schema."""
    rows.show(n)
    if with_schema:
        rows.printSchema()


def describe_columns(rows: DataFrame) -> DataFrame:
    """Return the schema as rows: `column_name`, `column_no` (1-based), `data_type` and `nullable`."""
    records = (
        {
            "column_name": field.name,
            "column_no": column_no,
            "data_type": field.dataType.simpleString(),
            "nullable": field.nullable,
        }
        for column_no, field in enumerate(rows.schema, start=1)
    )
    schema = "column_name string, column_no int, data_type string, nullable boolean"
    return create_report_df(rows.sparkSession, records, schema)


def _unpivot_cells(rows: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot to one row per cell: `id_cols`, `column_name` and `value`, which is null for null and NaN.

    `value` is a struct with one field per data type, so values of any type are compared exactly
    and any number of columns can share one aggregation.
    """
    column_types = dict(rows.dtypes)
    distinct_types = list(dict.fromkeys(column_types[name] for name in columns))
    value_type = f"struct<{', '.join(f'slot_{i}: {sql_type}' for i, sql_type in enumerate(distinct_types))}>"

    def to_value_struct(name: str) -> Column:
        column = F.col(f"`{name}`")
        fields = (
            column if sql_type == column_types[name] else F.lit(None)
            for sql_type in distinct_types
        )
        return F.when(
            is_filled(column, column_types[name]), F.struct(*fields).cast(value_type)
        ).alias(name)

    wide = rows.select(*id_cols, *map(to_value_struct, columns))
    return wide.unpivot(list(id_cols), None, "column_name", "value")


def _with_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that value counts include every column, even for an empty table."""
    null_row = rows.sparkSession.range(0, 1, 1, 1).drop("id")
    return rows.unionByName(null_row, allowMissingColumns=True)


def distinct_counts(rows: DataFrame) -> DataFrame:
    """Return `column_name` and the exact `n_distinct` for every column, excluding null and NaN."""
    distinct_values = _unpivot_cells(_with_null_row(rows), rows.columns).distinct()
    return distinct_values.groupBy("column_name").agg(
        F.count("value").alias("n_distinct")
    )


def _sketch_merge_bucket() -> Column:
    """Assign each partition's sketch to a merge bucket, so that no single task receives them all."""
    return F.pmod(F.spark_partition_id(), _MERGE_GROUPS)


def estimated_distinct_counts(rows: DataFrame) -> DataFrame:
    """Return `column_name`, the exact `n_filled` and a HyperLogLog `approx_distinct` for every column.

    Each task emits one small sketch per column, so no raw values are shuffled.
    """
    summaries = []
    for name, sql_type in rows.dtypes:
        column = F.col(f"`{name}`")
        has_value = is_filled(column, sql_type)
        sketch = F.hll_sketch_agg(
            F.when(has_value, F.xxhash64(column)), SKETCH_PRECISION
        ).alias("sketch")
        summaries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(has_value).alias("n"),
                sketch,
            )
        )
    return (
        _with_null_row(rows)
        .withColumn("_group", _sketch_merge_bucket())
        .groupBy("_group")
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_filled"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def numeric_profile(rows: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Compute the row count, missing count, exact distinct count and range of numeric columns.

    Returns one row per column and `scope`, which is a value of `by` cast to string, or 'all'.

    Cells are repartitioned into fixed-size tasks before counting, so memory per task does not grow
    with the table. Salting with the input partition ID spreads hot values across tasks.
    """
    n_tasks = task_count(
        rows.sparkSession, rows.count() * len(columns), _FEWEST_CELLS, _MOST_CELLS
    )
    cell_key = ("column_name", "value")
    cells = _unpivot_cells(
        rows.withColumn("_part", F.spark_partition_id()), columns, by, "_part"
    )
    partial_counts = (
        cells.repartition(n_tasks, *cell_key, "_part")
        .groupBy(*cell_key, "_part", by)
        .count()
    )
    scope_counts = (
        partial_counts.repartition(n_tasks, *cell_key)
        .withColumn("scope", F.explode(F.array(F.col(by).cast("string"), F.lit("all"))))
        .groupBy("scope", *cell_key)
        .agg(F.sum("count").alias("n"))
    )
    default_counts = create_report_df(
        rows.sparkSession,
        ({"scope": "all", "column_name": name, "n": 0} for name in columns),
        "scope string, column_name string, n bigint",
    )
    value_fields = partial_counts.schema["value"].dataType.names
    numeric_value = F.coalesce(
        *(F.col("value")[field].cast("double") for field in value_fields)
    )
    return (
        scope_counts.unionByName(default_counts, allowMissingColumns=True)
        .groupBy("scope", "column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias(
                "n_missing"
            ),
            F.count("value").alias("n_distinct"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Count each string column's parsable values per type, and infer the narrowest type that fits all."""
    text = F.col("text")
    counts = (
        _with_null_row(raw_df)
        .unpivot([], None, "column_name", "text")
        .groupBy("column_name")
        .agg(
            F.count(text).alias("n_values"),
            *(
                F.count(parse_as(text, sql_type)).alias(count_col)
                for sql_type, count_col in _CANDIDATE_TYPES.items()
            ),
        )
    )
    matching_types = (
        F.when(
            (F.col(count_col) > 0) & (F.col(count_col) == F.col("n_values")), sql_type
        )
        for sql_type, count_col in _CANDIDATE_TYPES.items()
    )
    return counts.withColumn(
        "inferred_type", F.coalesce(*matching_types, F.lit("string"))
    )


def most_frequent(
    rows: DataFrame,
    item_col: str,
    k: int,
    by: str,
    max_tracked_items: int = TRACKED_ITEMS,
) -> DataFrame:
    """Estimate each group's `k` most frequent non-null items with a sketch of `max_tracked_items` counters.

    The sketch reports only items whose count exceeds its error bound. Groups with fewer than
    `k` such items fall back to exact counts.

    Returns:
        `by`, `rank_no`, `item_col`, `approx_rows` and the exact `group_rows`.
    """
    items = rows.filter(F.col(item_col).isNotNull()).select(by, item_col)
    sketch = F.call_function(
        "approx_top_k_accumulate", item_col, F.lit(max_tracked_items)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(max_tracked_items)
    )
    estimates = materialize(
        items.withColumn("_group", _sketch_merge_bucket())
        .groupBy(by, "_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
        .groupBy(by)
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("group_rows"))
        .select(
            by,
            F.call_function("approx_top_k_estimate", "sketch", F.lit(k)).alias("top"),
            "group_rows",
        )
    )
    counts = estimates.filter(F.size("top") == k).select(
        by, F.inline("top").alias(item_col, "count"), "group_rows"
    )
    fallback_groups = estimates.filter(F.size("top") < k).drop("top")
    if not fallback_groups.isEmpty():
        counts = counts.unionByName(
            lookup(items, fallback_groups, [by])
            .groupBy(by, item_col, "group_rows")
            .count()
        )
    return top_k(counts, k, [F.desc("count"), item_col], [by]).select(
        by, "rank_no", item_col, F.col("count").alias("approx_rows"), "group_rows"
    )
