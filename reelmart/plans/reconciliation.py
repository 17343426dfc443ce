"""Load files that were corrupted in transfer and reconcile their line counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.values import is_finite, parse_as
from reelmart.model import CPI, CPI_FILE, RATED_PAIR, RATINGS, RATINGS_FILE
from reelmart.operators.joins import lookup
from reelmart.plans import shaping
from reelmart.plans.shaping import StagingResult
from reelmart.plans.upserts import merge_delivery
from reelmart.ratings import has_both_ids
from reelmart.scratch import frees_scratch, materialize
from reelmart.sources.csv_records import read_lines, split_records
from reelmart.sources.warehouse import Warehouse
from reelmart.tables import CsvLayout, Table

RECONCILIATION = Table(
    "reconciliation",
    {
        "file_name": "string",
        "outcome": "string",
        "n_lines": "bigint",
        "value_sum": "double",
    },
    key=("file_name", "outcome"),
)


def _is_merged() -> Column:
    return F.col("outcome").isin("matched", "inserted")


def _parse_and_validate_lines(
    lines_df: DataFrame, layout: CsvLayout, has_key: Column
) -> DataFrame:
    """Parse each line into typed fields and set `fault` to its line-level validation error, if any."""
    fields_df = split_records(lines_df, layout.columns, keep_blank=True)
    typed_df = fields_df.withColumns(
        {
            name: parse_as(F.col(name), sql_type)
            for name, sql_type in layout.columns.items()
        }
    )
    has_unbalanced_quotes = F.regexp_count("line_text", F.lit('"')) % 2 == 1
    error = (
        F.when(F.trim("line_text") == "", "blank")
        .when(has_unbalanced_quotes, "broken")
        .when(~has_key, "no_key")
    )
    return typed_df.withColumn("fault", error)


def _with_outcome(lines_df: DataFrame, stored_keys_df: DataFrame) -> DataFrame:
    joined_df = lookup(
        lines_df,
        stored_keys_df.distinct().withColumn("match", F.lit("matched")),
        stored_keys_df.columns,
        "left",
    )
    return materialize(
        joined_df.withColumn(
            "outcome", F.coalesce("fault", "match", F.lit("inserted"))
        ).drop("match")
    )


def _validate_price_index_lines(lines_df: DataFrame) -> DataFrame:
    typed_df = _parse_and_validate_lines(
        lines_df, CPI_FILE, F.col("obs_date").isNotNull()
    )
    with_counts_df = lookup(
        typed_df,
        typed_df.filter("fault IS NULL").groupBy("obs_date").count(),
        ["obs_date"],
        "left",
    )
    return with_counts_df.withColumn(
        "fault", F.coalesce("fault", F.when(F.col("count") > 1, "repeated_date"))
    )


def _totals(lines_df: DataFrame, layout: CsvLayout, value_col: str) -> DataFrame:
    merged_value = F.when(
        _is_merged() & is_finite(F.col(value_col)), F.col(value_col).cast("double")
    )
    by_outcome = lines_df.groupBy(F.lit(layout.name).alias("file_name"), "outcome")
    return by_outcome.agg(
        F.count("*").alias("n_lines"), F.sum(merged_value).alias("value_sum")
    )


def _get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(~_is_merged() & (F.col("outcome") != "blank")).selectExpr(
        "line_text", "outcome AS reason"
    )


@frees_scratch
def reconcile_files(warehouse: Warehouse, base_path: str, delivery: str) -> DataFrame:
    """Load the ratings and price index files under `base_path` and publish a reconciliation report.

    Each line gets the first applicable `outcome`: 'blank', 'broken' (an odd number of quotes),
    'no_key', 'repeated_date', 'matched' or 'inserted'. Matched and inserted lines are merged, and
    `value_sum` is the sum of their finite values. Other non-blank lines are quarantined unchanged.
    Nothing is merged unless the outcome counts add up to each file's line count.
    """
    for table in (RATINGS, CPI, RECONCILIATION):
        warehouse.create_table(table)
    lines_by_file = {
        layout: read_lines(warehouse.spark, layout.path(base_path))
        for layout in (RATINGS_FILE, CPI_FILE)
    }
    rating_lines_df = _parse_and_validate_lines(
        lines_by_file[RATINGS_FILE], RATINGS_FILE, has_both_ids()
    )
    ratings_df = _with_outcome(
        rating_lines_df, warehouse.read(RATINGS).select(*RATED_PAIR)
    )
    cpi_df = _with_outcome(
        _validate_price_index_lines(lines_by_file[CPI_FILE]),
        warehouse.read(CPI).selectExpr("date_cd AS obs_date"),
    )

    totals_df = _totals(ratings_df, RATINGS_FILE, "rating").union(
        _totals(cpi_df, CPI_FILE, "index_value")
    )
    report = warehouse.prepare(RECONCILIATION, totals_df)
    reported_counts = dict(report.rows.groupBy("file_name").sum("n_lines").collect())
    for layout, lines_df in lines_by_file.items():
        if reported_counts.get(layout.name, 0) != lines_df.count():
            raise RuntimeError(
                f"the outcomes of {layout.file_name} do not add up to its lines"
            )

    valid_ratings_df = shaping.ratings(
        ratings_df.filter(_is_merged()).select(*RATINGS_FILE.columns)
    ).rows
    merge_delivery(
        warehouse,
        RATINGS,
        StagingResult(valid_ratings_df, _get_rejected_lines(ratings_df)),
        delivery,
    )
    valid_cpi_df = shaping.price_index_rows(cpi_df.filter(_is_merged()))
    merge_delivery(
        warehouse,
        CPI,
        StagingResult(valid_cpi_df, _get_rejected_lines(cpi_df)),
        delivery,
    )
    warehouse.publish(report)
    return warehouse.read(RECONCILIATION)
