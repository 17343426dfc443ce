"""Backfill the warehouse from scratch by replaying every historical batch."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.model import (
    CPI,
    DATE,
    GENRE,
    MOVIE_GENRE,
    MOVIES,
    RATINGS,
    RAW_TABLES,
    TABLES,
)
from reelmart.plans import shaping
from reelmart.plans.gate import check_warehouse, record_gate
from reelmart.plans.loading import DeliveryLoad, Feeds, LoadOptions, LoadReport
from reelmart.plans.workspace import create_warehouse
from reelmart.sources.dataset import batch, batch_numbers, read_table
from reelmart.sources.reports import create_report_df
from reelmart.sources.warehouse import Warehouse
from reelmart.tables import Table

LOAD_AUDIT = Table(
    "load_audit",
    {
        "batch_no": "int",
        "table_name": "string",
        "rows_staged": "bigint",
        "rows_inserted": "bigint",
        "rows_after": "bigint",
    },
    key=("batch_no", "table_name"),
)


def _batch_feeds(
    ratings: DataFrame, movies: DataFrame, price_index: DataFrame
) -> Feeds:
    return {
        RATINGS: lambda: shaping.ratings(ratings),
        MOVIES: lambda: shaping.movies(movies),
        MOVIE_GENRE: lambda: shaping.movie_genres(movies),
        GENRE: lambda: shaping.genres(movies),
        DATE: lambda: shaping.build_date_dimension(movies),
        CPI: lambda: shaping.validate_price_index(price_index),
    }


def backfill(
    warehouse: Warehouse, data_dir: str, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Load a dataset's raw batches in order, write the audit table and run the quality gate.

    Batches that the journal shows as loaded are skipped, so a rerun resumes or catches up.
    """
    spark = warehouse.spark
    warehouse.create_tables(TABLES)
    warehouse.create_table(LOAD_AUDIT)
    raw_dfs = [read_table(spark, data_dir, f"raw_{table.name}") for table in RAW_TABLES]
    audit_records = []
    for batch_no in batch_numbers(*raw_dfs):
        feeds = _batch_feeds(*(batch(df, batch_no) for df in raw_dfs))
        load_counts = DeliveryLoad(warehouse, f"batch_{batch_no}", feeds, options).run()
        audit_records += [{"batch_no": batch_no, **record} for record in load_counts]
    warehouse.publish(
        warehouse.prepare(
            LOAD_AUDIT, create_report_df(spark, audit_records, LOAD_AUDIT.schema)
        )
    )
    return LoadReport(audit_records, check_warehouse(warehouse))


def warehouse_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    must_pass: bool = False,
) -> DataFrame:
    """Build a new warehouse from all historical batches, and return an audit row per batch and table.

    The audit records the rows staged and inserted by each batch, and the table's resulting row count.
    A price index batch with duplicate dates stages no rows.
    Quality gate results are written to `gate_report`. With `must_pass`, a failed check raises an error.
    """
    warehouse = create_warehouse(spark, output)
    record_gate(warehouse, backfill(warehouse, data_dir).gate, must_pass)
    return warehouse.read(LOAD_AUDIT)
