"""Set up an isolated warehouse and input files for a job, without modifying the source dataset."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession

from reelmart.scratch import output_folder, scratch_folder
from reelmart.sources.csv_records import write_records
from reelmart.sources.dataset import read_for_parsing, table_path
from reelmart.sources.warehouse import Warehouse
from reelmart.tables import CsvLayout, Table


def create_warehouse(spark: SparkSession, location: str | None = None) -> Warehouse:
    """A new namespace without tables, at `location` or else in the shared folder."""
    warehouse_dir = output_folder(spark, "warehouse", location)
    warehouse = Warehouse(spark, warehouse_dir, f"movies_{uuid4().hex[:12]}")
    warehouse.create_namespace()
    return warehouse


def warehouse_from_snapshot(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[Table],
    location: str | None = None,
) -> Warehouse:
    """Create a warehouse initialized from the dataset's `stored_*` tables, without copying them."""
    warehouse = create_warehouse(spark, location)
    for table in tables:
        warehouse.create_table(
            table, starting_from=table_path(data_dir, f"stored_{table.name}")
        )
    return warehouse


def restore_delivery(
    spark: SparkSession, data_dir: str, layouts: Iterable[CsvLayout]
) -> str:
    """Restore CSV files from the dataset's archived `*_csv` records and return their base path."""
    base_path = scratch_folder(spark, "delivery")
    for layout in layouts:
        write_records(
            read_for_parsing(spark, data_dir, f"{layout.name}_csv"), base_path, layout
        )
    return base_path
