"""Tests for the command-line interface."""

import pytest

from reelmart.cli import discover_jobs, main
from tests.delivery import write_delivery


@pytest.fixture
def on_warehouse(spark, warehouse):
    warehouse_args = [
        "--warehouse",
        warehouse.location,
        "--namespace",
        warehouse.namespace,
    ]
    return lambda *args: main([*args, *warehouse_args], spark)


def test_empty_backfill_fails_quality_gate(on_warehouse, empty_dir):
    assert on_warehouse("backfill", empty_dir) == 1


def test_file_based_job_rejects_catalog_source(spark):
    with pytest.raises(ValueError, match="give it a folder"):
        main(["run", "repair_repeated_ratings", "catalog:movies"], spark)


def test_peek_and_profile_run_without_a_warehouse(spark, tmp_path, capsys):
    delivery_dir = write_delivery(tmp_path / "delivery")
    main(["peek", f"{delivery_dir}/ratings.csv", "--infer"], spark)
    main(["profile", "--input", delivery_dir], spark)
    output = capsys.readouterr().out
    assert "rating: double" in output and "distinct_genre_names" in output


def test_lists_every_job_with_its_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)
