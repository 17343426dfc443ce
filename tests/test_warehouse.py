"""Tests for creating, publishing and dropping catalog tables."""

import json
from pathlib import Path

import pytest

from reelmart.model import GENRE, MOVIE_GENRE, MOVIES, TABLES
from reelmart.operators.constraints import ConstraintViolation
from reelmart.sources.warehouse import Warehouse, drop_all_tables, list_tables
from tests.support import assert_rows_equal


def prepare(warehouse, table, rows):
    return warehouse.prepare(table, warehouse.spark.createDataFrame(rows, table.schema))


def list_data_files(warehouse) -> list[Path]:
    return list(Path(warehouse.location.removeprefix("file:")).rglob("*.parquet"))


def test_create_tables_sets_constraint_properties_and_preserves_rows(spark, warehouse):
    warehouse.create_tables(TABLES)
    warehouse.publish(prepare(warehouse, GENRE, [(1, "Drama")]))
    warehouse.create_tables(TABLES)

    assert len(warehouse.table_names()) == 12
    assert_rows_equal(warehouse.read(GENRE), [(1, "Drama")])
    properties = dict(
        spark.sql(
            f"SHOW TBLPROPERTIES {warehouse.namespace}.{MOVIES.staging.name}"
        ).collect()
    )
    assert properties["reelmart.key"] == "movie_id"
    assert "release_date" in properties["reelmart.required"]
    assert "title=300" in properties["reelmart.max_length"]


def test_rejects_namespace_registered_at_different_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="is kept at"):
        Warehouse(
            spark, str(tmp_path / "elsewhere"), warehouse.namespace
        ).create_namespace()


def test_rejects_location_with_data_not_registered_in_catalog(spark, warehouse):
    warehouse.create_table(GENRE)
    warehouse.publish(prepare(warehouse, GENRE, [(1, "Drama")]))
    with pytest.raises(ValueError, match="another namespace or metastore"):
        Warehouse(spark, warehouse.location, "unheard_of").create_tables(TABLES)


def test_rows_are_visible_only_after_publish_and_existing_readers_keep_snapshot(
    warehouse,
):
    warehouse.create_table(GENRE)
    warehouse.publish(prepare(warehouse, GENRE, [(1, "old")]))
    version = prepare(warehouse, GENRE, [(1, "new")])
    snapshot_df = warehouse.read(GENRE)
    warehouse.publish(version)
    assert_rows_equal(snapshot_df, [(1, "old")])
    assert_rows_equal(warehouse.read(GENRE), [(1, "new")])


def test_constraint_violation_leaves_no_orphan_tables_or_files(spark, warehouse):
    warehouse.create_table(GENRE)
    with pytest.raises(ConstraintViolation):
        prepare(warehouse, GENRE, [(1, "a"), (1, "b")])
    assert list_tables(spark, warehouse.namespace) == ["genre"]
    assert list_data_files(warehouse) == []


def test_logs_existing_violations_and_rejects_only_new_ones(
    spark, warehouse, tmp_path, caplog
):
    duplicate_rows = [(1, 1), (1, 1)]
    snapshot_path = str(tmp_path / "snapshot")
    spark.createDataFrame(duplicate_rows, MOVIE_GENRE.schema).write.parquet(
        snapshot_path
    )
    warehouse.create_table(MOVIE_GENRE, starting_from=snapshot_path)
    assert prepare(warehouse, MOVIE_GENRE, [*duplicate_rows, (2, 2)]).row_count == 3
    assert "unique movie_id,genre_id: 1" in caplog.text
    with pytest.raises(ConstraintViolation):
        prepare(warehouse, MOVIE_GENRE, [*duplicate_rows, (2, 2), (2, 2)])


def test_multi_table_publish_rolls_back_on_failure(warehouse):
    warehouse.create_table(GENRE)
    warehouse.publish(prepare(warehouse, GENRE, [(1, "old")]))
    missing_table_version = prepare(warehouse, MOVIE_GENRE, [(1, 1)])
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        warehouse.publish(
            prepare(warehouse, GENRE, [(1, "new")]), missing_table_version
        )
    assert_rows_equal(warehouse.read(GENRE), [(1, "old")])


def test_run_expires_only_versions_it_created(spark, warehouse):
    warehouse.create_table(GENRE)
    earlier_run_version = prepare(warehouse, GENRE, [(0, "a")])
    warehouse.publish(earlier_run_version)

    later_run = Warehouse(spark, warehouse.location, warehouse.namespace)
    versions = [prepare(later_run, GENRE, [(n, "a")]) for n in (1, 2, 3)]
    for version in versions:
        later_run.publish(version)
    assert set(later_run.superseded_versions()) == {
        earlier_run_version.name,
        versions[1].name,
    }
    assert later_run.live_version("genre") == versions[2].name


def test_staging_and_quarantine_overwrite_previous_attempt(spark, warehouse):
    df = spark.createDataFrame([(1, "a", "too odd")], f"{GENRE.schema}, reason string")
    for batch_id in ("monday", "monday", "tuesday"):
        warehouse.stage(GENRE, df)
        warehouse.quarantine(GENRE, df, batch_id)
    warehouse.quarantine(GENRE, df.filter("false"), "tuesday")

    assert_rows_equal(warehouse.read(GENRE.staging), [(1, "a")])
    ((record, reason, batch_id),) = warehouse.quarantined(GENRE).collect()
    assert (json.loads(record), reason, batch_id) == (
        {"genre_id": 1, "genre_name": "a"},
        "too odd",
        "monday",
    )


def test_drop_all_tables_deletes_data_but_preserves_external_snapshots(
    spark, warehouse, tmp_path
):
    snapshot_path = str(tmp_path / "snapshot")
    spark.createDataFrame([(1, 1)], MOVIE_GENRE.schema).write.parquet(snapshot_path)
    warehouse.create_table(MOVIE_GENRE, starting_from=snapshot_path)
    warehouse.create_table(GENRE)
    for name in ("old", "new"):
        warehouse.publish(prepare(warehouse, GENRE, [(1, name)]))
    spark.sql(
        f"CREATE VIEW {warehouse.namespace}.names AS SELECT * FROM {warehouse.namespace}.genre"
    )
    spark.range(1).createOrReplaceTempView("unrelated")

    assert len(drop_all_tables(spark, warehouse.namespace)) == 5
    assert drop_all_tables(spark, warehouse.namespace) == []
    assert list_data_files(warehouse) == []
    assert spark.catalog.databaseExists(warehouse.namespace)
    assert (
        spark.read.parquet(snapshot_path).count()
        == spark.table("unrelated").count()
        == 1
    )
