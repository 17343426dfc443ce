"""Tests for JDBC transfers against an embedded database."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from reelmart.sources.database import (
    PASSWORD_VARIABLE,
    URL_SETTING,
    configured_database,
    embedded_database,
)
from reelmart.tables import Table


@pytest.fixture
def double_uploads(monkeypatch):
    """Return a function that duplicates the next N JDBC writes, simulating a task retry after commit."""
    original_jdbc = DataFrameWriter.jdbc
    pending_modes = []

    def write_twice(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if pending_modes:
            original_jdbc(writer, url, table, pending_modes.pop(), properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    return lambda n_writes: pending_modes.extend(["append"] * n_writes)


def test_credentials_are_read_from_environment_and_hidden_from_repr(
    spark, settings, monkeypatch
):
    # The URL and password are dummy values.
    monkeypatch.setenv(PASSWORD_VARIABLE, "not-a-real-password")
    with settings({URL_SETTING: "jdbc:postgresql://db.example/movies"}):
        database = configured_database(spark)
    assert database.properties["password"] == "not-a-real-password"
    assert "password" not in repr(database) and "db.example" not in repr(database)


@pytest.fixture(params=["", "file:", "file://", "file://localhost"])
def checkpoint_folder(request, tmp_path, monkeypatch):
    """Return a local checkpoint directory, parametrized over the path and URI formats Spark accepts."""
    checkpoint_dir = tmp_path / "shared folder"
    monkeypatch.setattr(
        "reelmart.scratch.shared_folder",
        lambda spark: f"{request.param}{checkpoint_dir}",
    )
    return checkpoint_dir


def test_embedded_database_rejects_non_local_path(spark, tmp_path):
    with pytest.raises(ValueError, match=f"needs a local folder.*{URL_SETTING}"):
        embedded_database(spark, f"hdfs://{tmp_path}/database")
