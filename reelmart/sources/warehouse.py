"""A namespace of Parquet tables in Spark's catalog, updated with the write-audit-publish pattern.

Parquet cannot be updated in place. New data is written as a version, a separate table named
`<table>__<suffix>`, and validated after writing. Publishing then points the final table at the
version's directory. This is a single metadata-only catalog call, so readers see either the old rows
or the new ones, never a mix, and running queries keep their files. A single writer is assumed.

An incremental table is a view over several versions. Merges are copy-on-write: they write only the
new rows and the files containing changed rows, and a single catalog call redefines the view to read
the new version instead of those files. All other files are left untouched.
"""

import json
import logging
import operator
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.cleaning import conform_to_schema
from reelmart.operators.constraints import (
    ConstraintViolation,
    count_violations,
    require_valid,
)
from reelmart.operators.profiling import describe_columns
from reelmart.sources.filesystem import SharedPath
from reelmart.sources.journal import Journal
from reelmart.sources.reports import create_report_df
from reelmart.tables import Table

log = logging.getLogger(__name__)

_VERSION_NAME = re.compile(r"\w+__\d{14}_[0-9a-f]{8}")
_CREATED = "reelmart.created"
_STAGED = "reelmart.staged"

# Hash of a row's source file name, which is much cheaper to shuffle than the name itself.
# A hash collision only causes both files to be rewritten together.
FILE_TAG = "_file_tag"

# Maps each version referenced by an incremental table, oldest first, to its replaced files.
Parts = dict[str, list[str]]


@dataclass(frozen=True)
class Version:
    """A validated table version, ready to publish.

    Attributes:
        rows: The written rows, including any audit columns.
        row_count: The table's total row count once this version is published.
        kept: The parts retained from earlier versions, if the table is incremental.
    """

    table: Table
    name: str
    rows: DataFrame
    row_count: int
    kept: Parts


class Warehouse:
    """The final, staging and quarantine tables of one namespace, stored under `location`."""

    def __init__(
        self, spark: SparkSession, location: str, namespace: str = "movies"
    ) -> None:
        self.spark = spark
        self.location = SharedPath(spark, location).absolute()
        self.namespace = namespace
        self._published: dict[str, list[Version]] = defaultdict(list)
        self._version_notes = Journal(spark, f"{self.location}/_versions")

    def create_namespace(self) -> None:
        """Create the namespace if it does not exist.

        Raises `ValueError` if it exists at another location, or if the location contains a warehouse
        that is not registered in this catalog and would otherwise appear empty.
        """
        namespace = _quote_identifier(self.namespace)
        if not self.spark.catalog.databaseExists(namespace):
            paths = SharedPath(self.spark, f"{self.location}/*").matches()
            if any(_VERSION_NAME.fullmatch(path.rpartition("/")[2]) for path in paths):
                raise ValueError(
                    f"{self.location} holds a warehouse of another namespace or metastore"
                )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {_quote_literal(self.location)}"
            )
        actual_location = unquote(self.spark.catalog.getDatabase(namespace).locationUri)
        if SharedPath(self.spark, actual_location).absolute() != self.location:
            raise ValueError(
                f"namespace {self.namespace} is kept at {actual_location}, not {self.location}"
            )

    def create_tables(self, tables: Iterable[Table]) -> None:
        """Create the namespace, the tables and their staging tables if they do not exist."""
        self.create_namespace()
        existing_tables = set(self.table_names())
        for table in tables:
            for target in (table, table.staging):
                if target.name not in existing_tables:
                    self.create_table(target)

    def create_table(self, table: Table, starting_from: str | None = None) -> None:
        """Create a table if it does not exist, recording its constraints as table properties.

        Args:
            starting_from: Parquet files to use as the initial data. They are never copied or
                modified, and dropping the table leaves them in place.
        """
        properties = {
            "reelmart.key": ",".join(table.key),
            "reelmart.required": ",".join(table.not_null),
            "reelmart.max_length": ",".join(
                f"{name}={n}" for name, n in table.max_length.items()
            ),
            _CREATED: _generate_version_suffix(),
        }
        properties_sql = ", ".join(
            f"'{name}' = {_quote_literal(value)}" for name, value in properties.items()
        )
        location = ""
        if starting_from:
            location = f"LOCATION {_quote_literal(SharedPath(self.spark, starting_from).existing())}"
        name = self._sql_name(table.name)
        definition = f"({table.schema}) USING parquet {location}"
        if not table.incremental:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} {definition} TBLPROPERTIES ({properties_sql})"
            )
        elif not self.spark.catalog.tableExists(name):
            initial_version = f"{table.name}__{_generate_version_suffix()}"
            self.spark.sql(
                f"CREATE TABLE {self._sql_name(initial_version)} {definition}"
            )
            self.spark.sql(
                f"CREATE VIEW {name} TBLPROPERTIES ({properties_sql}) AS {self._view(table, {initial_version: []})}"
            )

    def table_names(self) -> list[str]:
        """List the namespace's tables, excluding the underlying version tables."""
        names = list_tables(self.spark, self.namespace)
        return [name for name in names if not _VERSION_NAME.fullmatch(name)]

    def describe(self) -> DataFrame:
        """Return one row per column of each table, including the table's `row_count`."""
        schema = "table_name string, column_name string, column_no int, data_type string, row_count bigint"
        summary_dfs = [create_report_df(self.spark, [], schema)]
        for name in self.table_names():
            df = self.spark.table(self._sql_name(name))
            row_count = df.agg(F.count("*")).scalar()
            summary_dfs.append(
                describe_columns(df)
                .drop("nullable")
                .select(
                    F.lit(name).alias("table_name"), "*", row_count.alias("row_count")
                )
            )
        return reduce(DataFrame.union, summary_dfs)

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self._sql_name(table.name))

    def read_tagged(self, table: Table) -> DataFrame:
        """Read an incremental table with the `FILE_TAG` column added."""
        return self._located(table, self._parts(self.live_version(table.name))).select(
            *table.columns, _file_tag()
        )

    def journal(self, delivery: str) -> Journal:
        """Return the journal that tracks a delivery's load progress."""
        if not re.fullmatch(r"\w[\w.+-]*", delivery):
            raise ValueError(
                f"delivery name {delivery!r} cannot be used as a folder name"
            )
        return Journal(self.spark, f"{self.location}/_journal/{delivery}")

    def stage(self, table: Table, df: DataFrame) -> str:
        """Overwrite the staging table and return this attempt's ID.

        The staging table exposes only the target's columns. Extra columns are preserved in its files
        and can be read with `staged_rows`.
        """
        name = self._sql_name(table.staging.name)
        attempt_id = _generate_version_suffix()
        self.drop_staging(table)
        self.create_table(table.staging)
        self.spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ('{_STAGED}' = '{attempt_id}')"
        )
        _conform_with_extra_columns(df, table).write.mode("append").parquet(
            self._live_location(table.staging.name)
        )
        self.spark.catalog.refreshTable(name)
        return attempt_id

    def staged_rows(self, table: Table, extra_schema: str) -> DataFrame:
        """Read the staged rows, including the extra columns declared in `extra_schema`."""
        location = self._live_location(table.staging.name)
        return self.spark.read.schema(f"{table.schema}, {extra_schema}").parquet(
            location
        )

    def staging_stamp(self, table: Table) -> str | None:
        """Return the ID of the last attempt that started writing the staging table, if any."""
        return self._property(table.staging, _STAGED)

    def creation_stamp(self, table: Table) -> str | None:
        """Return an ID that changes when the table is dropped and recreated."""
        return self._property(table, _CREATED)

    def drop_staging(self, table: Table) -> None:
        self._drop(table.staging.name)

    def quarantine(self, table: Table, rejected_df: DataFrame, delivery: str) -> None:
        """Store rejected rows as JSON with their `reason`. A rerun overwrites the delivery's partition."""
        name = self._sql_name(f"quarantine_{table.name}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (record string, reason string, delivery string) "
            "USING parquet PARTITIONED BY (delivery)"
        )
        record = F.to_json(F.struct(*rejected_df.drop("reason").columns))
        self.spark.sql(
            f"INSERT OVERWRITE {name} PARTITION (delivery = {{delivery}}) SELECT * FROM {{rows}}",
            delivery=delivery,
            rows=rejected_df.select(record.alias("record"), "reason"),
        )

    def quarantined(self, table: Table) -> DataFrame:
        """Return the `record`, `reason` and `delivery` of every row rejected from the table."""
        return self.spark.table(self._sql_name(f"quarantine_{table.name}"))

    def prepare(self, table: Table, df: DataFrame) -> Version:
        """Write a new, unpublished version of a table and validate the written data.

        Raises `ConstraintViolation` if it has more duplicate keys or missing required values than
        the live table, so existing violations do not block every load. Length violations do not block
        a load either, as only a database would reject them. Both kinds are counted and logged.
        """
        return self._prepare(table, df, kept={})

    def prepare_change(
        self,
        table: Table,
        changed_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> Version:
        """Like `prepare`, but for an incremental table: rewrite only the files containing changed rows.

        Args:
            changed_df: The changed rows, with the `FILE_TAG` column from `read_tagged`.
            merge: Takes the rows of the affected files and returns their replacements. It must preserve
                existing keys, and keys of new rows must not exist anywhere in the table.
        """
        parts = self._parts(self.live_version(table.name))
        current_df = self._located(table, parts)
        affected_files = defaultdict(list)
        changed_tags = {
            tag for (tag,) in changed_df.select(FILE_TAG).distinct().collect()
        }
        for version, file, tag in (
            current_df.select("_version", "_file")
            .distinct()
            .select("*", _file_tag())
            .collect()
        ):
            if tag in changed_tags:
                affected_files[version].append(file)

        file_filters = (
            F.col("_file").isin(files) & (F.col("_version") == name)
            for name, files in affected_files.items()
        )
        affected_df = current_df.filter(
            reduce(operator.or_, file_filters, F.lit(False))
        ).select(*table.columns)
        kept = {}
        for name, replaced_files in parts.items():
            if len(replaced_files + affected_files[name]) < len(
                self.spark.table(self._sql_name(name)).inputFiles()
            ):
                kept[name] = replaced_files + affected_files[name]
        return self._prepare(table, merge(affected_df), kept)

    def publish(self, *versions: Version) -> None:
        """Publish the versions in order. If one fails, roll back those already published."""
        previous_definitions = [
            self._live_definition(version.table) for version in versions[:-1]
        ]
        for index, version in enumerate(versions):
            try:
                self._point(version.table, self._definition(version))
            except Exception:
                for published, definition in zip(
                    versions[:index], previous_definitions
                ):
                    self._point(published.table, definition)
                raise
        for version in versions:
            log.info("published %s with %d rows", version.name, version.row_count)
            self._retire_own_versions(version)

    def live_version(self, table_name: str) -> str:
        """Return the name of the latest version that the table references."""
        metadata = self._described(table_name)
        if "view_text" in metadata:
            return _VERSION_NAME.findall(metadata["view_text"])[-1]
        return metadata["location"].rpartition("/")[2]

    def superseded_versions(self) -> list[str]:
        """List versions that no table references. They can be dropped once no query is reading them."""
        live_versions = {
            version
            for name in self.table_names()
            for version in self._shown_versions(name)
        }
        names = list_tables(self.spark, self.namespace)
        return [
            name
            for name in names
            if _VERSION_NAME.fullmatch(name) and name not in live_versions
        ]

    def _prepare(self, table: Table, df: DataFrame, kept: Parts) -> Version:
        name = f"{table.name}__{_generate_version_suffix()}"
        _conform_with_extra_columns(df, table).write.saveAsTable(
            self._sql_name(name), "parquet"
        )
        written_df = self.spark.table(self._sql_name(name))
        try:
            row_count = self._audit(table, written_df)
        except Exception:
            self._drop(name)
            raise
        if kept:
            self._version_notes.put(name, kept)
            row_count += self.spark.sql(self._view(table, kept)).count()
        return Version(table, name, written_df, row_count, kept)

    def _audit(self, table: Table, written_df: DataFrame) -> int:
        try:
            return require_valid(written_df, table)
        except ConstraintViolation as exc:
            existing_violations = count_violations(self.read(table), table)
            if any(
                rule[0] != "length" and n > existing_violations.get(rule, 0)
                for rule, n in exc.violations.items()
            ):
                raise
            log.warning("the stored %s", exc)
            return written_df.count()

    def _retire_own_versions(self, version: Version) -> None:
        """Drop versions published by this instance, except the latest two and those they reference."""
        history = self._published[version.table.name]
        history.append(version)
        retained_names = {
            name for recent in history[-2:] for name in (recent.name, *recent.kept)
        }
        for expired in [entry for entry in history if entry.name not in retained_names]:
            self._drop(expired.name)
        history[:] = [entry for entry in history if entry.name in retained_names]

    def _parts(self, version: str) -> Parts:
        return {**(self._version_notes.get(version) or {}), version: []}

    def _located(self, table: Table, parts: Parts) -> DataFrame:
        return self.spark.sql(
            self._view(
                table, parts, "'{version}' AS _version", "_metadata.file_name AS _file"
            )
        )

    def _view(self, table: Table, parts: Parts, *extra_columns: str) -> str:
        """Build the query that unions the parts. Spark prunes the replaced files without opening them."""
        queries = []
        for version, replaced_files in parts.items():
            columns = [
                *map(_quote_identifier, table.columns),
                *(column.format(version=version) for column in extra_columns),
            ]
            query = f"SELECT {', '.join(columns)} FROM {self._sql_name(version)}"
            where_clause = f" WHERE _metadata.file_name NOT IN ({', '.join(map(_quote_literal, replaced_files))})"
            queries.append(query + where_clause if replaced_files else query)
        return " UNION ALL ".join(queries)

    def _definition(self, version: Version) -> str:
        if version.table.incremental:
            return self._view(version.table, {**version.kept, version.name: []})
        return f"{self.location}/{version.name}"

    def _live_definition(self, table: Table) -> str:
        return self._described(table.name)[
            "view_text" if table.incremental else "location"
        ]

    def _shown_versions(self, name: str) -> list[str]:
        metadata = self._described(name)
        return _VERSION_NAME.findall(metadata.get("view_text") or metadata["location"])

    def _property(self, table: Table, key: str) -> str | None:
        name = self._sql_name(table.name)
        if not self.spark.catalog.tableExists(name):
            return None
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(key)

    def _described(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self._sql_name(name)} AS JSON"
            ).first()[0]
        )

    def _live_location(self, name: str) -> str:
        return self._described(name)["location"]

    def _point(self, table: Table, definition: str) -> None:
        if table.incremental:
            self.spark.sql(f"ALTER VIEW {self._sql_name(table.name)} AS {definition}")
        else:
            self.spark.sql(
                f"ALTER TABLE {self._sql_name(table.name)} SET LOCATION {_quote_literal(definition)}"
            )

    def _drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._sql_name(name)}")

    def _sql_name(self, name: str) -> str:
        return f"{_quote_identifier(self.namespace)}.{_quote_identifier(name)}"


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """List all tables and views in a namespace, excluding the session's temporary views."""
    if not spark.catalog.databaseExists(_quote_identifier(namespace)):
        return []
    tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(namespace)}").collect()
    return sorted(table.tableName for table in tables if not table.isTemporary)


def drop_all_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Drop all tables and views in a namespace and return their names. The namespace is not dropped.

    The catalog deletes the data of managed tables and leaves that of external tables in place.
    """
    names = list_tables(spark, namespace)
    for name in names:
        qualified_name = f"{_quote_identifier(namespace)}.{_quote_identifier(name)}"
        object_type = (
            "VIEW"
            if spark.catalog.getTable(qualified_name).tableType == "VIEW"
            else "TABLE"
        )
        spark.sql(f"DROP {object_type} IF EXISTS {qualified_name}")
        log.info("dropped %s", qualified_name)
    return names


def _file_tag() -> Column:
    return F.hash("_file").alias(FILE_TAG)


def _conform_with_extra_columns(df: DataFrame, table: Table) -> DataFrame:
    return conform_to_schema(
        df, table, *(column for column in df.columns if column not in table.columns)
    )


def _generate_version_suffix() -> str:
    return f"{datetime.now(UTC):%Y%m%d%H%M%S}_{uuid4().hex[:8]}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
