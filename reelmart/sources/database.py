"""Read and write relational databases over JDBC."""

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import exceeds_length
from reelmart.functions.values import FLOATING_TYPES, is_finite
from reelmart.operators.cleaning import conform_to_schema
from reelmart.scratch import output_folder
from reelmart.session import is_local
from reelmart.tables import Table

URL_SETTING = "spark.reelmart.database.url"
SCHEMA_SETTING = "spark.reelmart.database.schema"
USER_VARIABLE = "REELMART_DATABASE_USER"
PASSWORD_VARIABLE = "REELMART_DATABASE_PASSWORD"

_COLUMN_TYPES = {"double": "DOUBLE PRECISION", "float": "REAL", "int": "INTEGER"}
# Used for string columns with no declared limit. Longer values are rejected, never truncated.
_DEFAULT_VARCHAR_LENGTH = 4000
_MAX_UPLOAD_ATTEMPTS = 3

# Tracks the deliveries loaded into each table. An entry commits in the same transaction as its rows.
_LOADED_DELIVERIES_TABLE = Table(
    "loaded_deliveries",
    {"table_name": "string", "delivery": "string"},
    key=("table_name", "delivery"),
    max_length={"table_name": 200, "delivery": 200},
)


@dataclass(frozen=True)
class Database:
    """JDBC client for a database that supports standard SQL.

    Spark commits each task separately, so a failed write leaves partial data and a retried task
    inserts duplicates. Rows are therefore written to a staging table first, then copied to the
    target in one transaction once the row count is verified.

    Attributes:
        properties: Connection properties such as `user` and `password`. Like the URL, they are
            excluded from the repr.
        schema: Schema containing the tables, created if missing. Defaults to the user's schema.
        connections: Maximum number of tasks connected to the database concurrently.
        batch_size: Rows written or fetched per round trip.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    connections: int = 8
    batch_size: int = 10_000

    def create_table(self, table: Table) -> None:
        """Create the table and its constraints if it does not exist.

        Clears the load history of any dropped table of the same name, so its deliveries can be reloaded.
        """
        with self._transaction() as connection:
            if self.schema and (self.schema,) not in _fetch_catalog_rows(
                connection.getMetaData().getSchemas(), "TABLE_SCHEM"
            ):
                _execute(connection, f"CREATE SCHEMA {quoted(self.schema)}")
            existing_tables = self._table_names(connection)
            if table.name in existing_tables:
                return
            _execute(
                connection,
                f"CREATE TABLE {self.sql_name(table.name)} ({_definition(table)})",
            )
            if _LOADED_DELIVERIES_TABLE.name in existing_tables:
                clear_history_sql = f'DELETE FROM {self.sql_name(_LOADED_DELIVERIES_TABLE.name)} WHERE "table_name" = ?'
                _execute(connection, clear_history_sql, table.name)

    def create_index(self, table: Table, columns: Sequence[str]) -> None:
        """Create an index on the columns if it does not exist."""
        index_name = "_".join([table.name, *columns])
        with self._transaction() as connection:
            schema = self.schema or connection.getSchema()
            indexes = connection.getMetaData().getIndexInfo(
                None, schema, table.name, False, True
            )
            if (index_name,) not in _fetch_catalog_rows(indexes, "INDEX_NAME"):
                on_clause = (
                    f"{self.sql_name(table.name)} ({format_identifier_list(columns)})"
                )
                _execute(
                    connection, f"CREATE INDEX {quoted(index_name)} ON {on_clause}"
                )

    def drop_table(self, name: str) -> None:
        if name in self.table_names():
            self.execute(f"DROP TABLE {self.sql_name(name)}")

    def table_names(self) -> list[str]:
        with self._transaction() as connection:
            return self._table_names(connection)

    def sql_name(self, table_name: str) -> str:
        return ".".join(quoted(name) for name in (self.schema, table_name) if name)

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self._transaction() as connection:
            for statement in statements:
                _execute(connection, statement)

    def number(self, query: str, *params: str) -> int:
        """Run a scalar query and return its integer result, or 0 if it is null."""
        with self._transaction() as connection, _prepare_statement(
            connection, query, params
        ) as statement:
            result_set = statement.executeQuery()
            result_set.next()
            return result_set.getLong(1)

    def count(self, table_name: str) -> int:
        return self.number(f"SELECT COUNT(*) FROM {self.sql_name(table_name)}")

    def insert(self, table: Table, df: DataFrame) -> None:
        """Insert the rows atomically."""
        with self._uploaded(table, df) as staging_table:
            self.execute(self._copy_statement(staging_table, table))

    def append(self, table: Table, df: DataFrame, delivery: str) -> bool:
        """Append a delivery's rows atomically. Return False if the delivery is already loaded."""
        self.create_table(_LOADED_DELIVERIES_TABLE)
        entry = (table.name, delivery)
        history_table = self.sql_name(_LOADED_DELIVERIES_TABLE.name)
        if self.number(
            f'SELECT COUNT(*) FROM {history_table} WHERE "table_name" = ? AND "delivery" = ?',
            *entry,
        ):
            return False
        with self._uploaded(
            table, df
        ) as staging_table, self._transaction() as connection:
            _execute(connection, f"INSERT INTO {history_table} VALUES (?, ?)", *entry)
            _execute(connection, self._copy_statement(staging_table, table))
        return True

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Atomically replace rows with matching keys and insert the rest."""
        with self._uploaded(table, df) as staging_table:
            self.execute(*self.upsert_statements(staging_table, table))

    def delete(self, table: Table, keys_df: DataFrame) -> None:
        """Atomically delete the rows with the given keys."""
        key_table = Table(table.name, {name: table.columns[name] for name in table.key})
        with self._uploaded(key_table, keys_df) as staging_table:
            self.execute(self._delete_statement(staging_table, table))

    def upsert_statements(self, source: str, table: Table) -> list[str]:
        """Return the SQL statements that upsert the table named `source` into `table`."""
        return [
            self._delete_statement(source, table),
            self._copy_statement(source, table),
        ]

    def read(self, table: Table, partition_columns: Sequence[str] = ()) -> DataFrame:
        """Read the whole table in up to `connections` disjoint partitions.

        If the first key column is an integer, the read is range-partitioned on it and uses the index.
        Otherwise it is partitioned by modulo on the non-null integer `partition_columns`, if given.
        Modulo partitions stay balanced despite a hot value, but each requires a full table scan.
        """
        num_partitions = self.connections
        predicates = None
        if table.key and table.columns[table.key[0]] in ("int", "bigint"):
            key_column = quoted(table.key[0])
            qualified_name = self.sql_name(table.name)
            min_key, max_key = (
                self.number(f"SELECT {agg}({key_column}) FROM {qualified_name}")
                for agg in ("MIN", "MAX")
            )
            bounds = sorted(
                {
                    min_key + (max_key + 1 - min_key) * i // num_partitions
                    for i in range(num_partitions + 1)
                }
            )
            predicates = [
                f"{key_column} BETWEEN {start} AND {stop - 1}"
                for start, stop in pairwise(bounds)
            ]
        elif partition_columns:
            remainder_sum = " + ".join(
                f"ABS(MOD({quoted(name)}, {num_partitions}))"
                for name in partition_columns
            )
            predicates = [
                f"MOD({remainder_sum}, {num_partitions}) = {i}"
                for i in range(num_partitions)
            ]
        properties = {**self.properties, "fetchsize": str(self.batch_size)}
        df = self.spark.read.jdbc(
            self.url,
            self.sql_name(table.name),
            predicates=predicates,
            properties=properties,
        )
        return conform_to_schema(df, table)

    def _table_names(self, connection) -> list[str]:
        schema = self.schema or connection.getSchema()
        tables = connection.getMetaData().getTables(None, schema, "%", None)
        # JDBC treats the schema as a LIKE pattern where `_` matches any character, so filter for exact matches.
        catalog_rows = _fetch_catalog_rows(
            tables, "TABLE_SCHEM", "TABLE_TYPE", "TABLE_NAME"
        )
        return sorted(
            name
            for table_schema, table_type, name in catalog_rows
            if (table_schema, table_type) == (schema, "TABLE")
        )

    def _delete_statement(self, source: str, table: Table) -> str:
        target = self.sql_name(table.name)
        join_condition = " AND ".join(
            f"s.{quoted(name)} = {target}.{quoted(name)}" for name in table.key
        )
        return f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {self.sql_name(source)} s WHERE {join_condition})"

    def _copy_statement(self, source: str, table: Table) -> str:
        """Build an INSERT ... SELECT, casting string columns because Spark may have created them as CLOBs."""
        max_lengths = _varchar_lengths(table)
        select_exprs = (
            (
                f"CAST({quoted(name)} AS VARCHAR({max_lengths[name]}))"
                if name in max_lengths
                else quoted(name)
            )
            for name in table.columns
        )
        insert_clause = f"INSERT INTO {self.sql_name(table.name)} ({format_identifier_list(table.columns)})"
        order_by_clause = (
            f" ORDER BY {format_identifier_list(table.key)}" if table.key else ""
        )
        return f"{insert_clause} SELECT {', '.join(select_exprs)} FROM {self.sql_name(source)}{order_by_clause}"

    @contextmanager
    def _uploaded(self, table: Table, df: DataFrame) -> Iterator[str]:
        """Upload `df` to a staging table, yield the table's name and drop it on exit."""
        staging_table = f"upload_{uuid4().hex}"
        try:
            self._fill(
                staging_table, sanitize_for_jdbc(df, table), _varchar_lengths(table)
            )
            yield staging_table
        finally:
            self.drop_table(staging_table)

    def _fill(
        self, staging_table: str, df: DataFrame, max_lengths: Mapping[str, int]
    ) -> None:
        """Load the staging table, retrying on a row count mismatch such as duplicates from a retried task."""
        overflow_exprs = (
            F.count_if(exceeds_length(name, max_length))
            for name, max_length in max_lengths.items()
        )
        expected_count, *overflow_counts = df.agg(F.count("*"), *overflow_exprs).first()
        if any(overflow_counts):
            raise ValueError(
                f"text is too long for its database column: {dict(zip(max_lengths, overflow_counts))}"
            )
        for _ in range(_MAX_UPLOAD_ATTEMPTS):
            writer = df.write.options(
                batchsize=self.batch_size, numPartitions=self.connections
            )
            writer.jdbc(
                self.url,
                self.sql_name(staging_table),
                mode="overwrite",
                properties=dict(self.properties),
            )
            if (actual_count := self.count(staging_table)) == expected_count:
                return
        raise RuntimeError(
            f"{expected_count} rows were sent to the database but {actual_count} arrived"
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC connection, committing on success and rolling back on error."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def configured_database(spark: SparkSession) -> Database:
    """Return the database configured by `URL_SETTING` and `SCHEMA_SETTING`, with credentials from the environment.

    If no URL is set, a local session gets a new embedded database visible only to its own process.
    On a cluster the URL is required.
    """
    url, schema = (spark.conf.get(name, None) for name in (URL_SETTING, SCHEMA_SETTING))
    if url:
        credentials = {
            "user": os.environ.get(USER_VARIABLE),
            "password": os.environ.get(PASSWORD_VARIABLE),
        }
        return Database(
            spark,
            url,
            {name: value for name, value in credentials.items() if value},
            schema,
        )
    if not is_local(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    return replace(
        embedded_database(spark, output_folder(spark, "database")), schema=schema
    )


def embedded_database(spark: SparkSession, database_dir: str) -> Database:
    """Return an embedded Derby database in a local directory, for single-process sessions."""
    uri = spark._jvm.org.apache.hadoop.fs.Path(database_dir).toUri()
    if uri.getScheme() not in (None, "file"):
        raise ValueError(
            f"an embedded database needs a local folder: choose one, or set {URL_SETTING}"
        )
    # Pass only the path, because Derby parses the slashes in `file://` as the start of a server address.
    return Database(spark, f"jdbc:derby:{uri.getPath()};create=true")


def sanitize_for_jdbc(df: DataFrame, table: Table) -> DataFrame:
    """Conform `df` to the table schema and replace NaN and infinity, which standard SQL lacks, with null."""
    float_columns = [
        name for name, sql_type in table.columns.items() if sql_type in FLOATING_TYPES
    ]
    finite_exprs = {
        name: F.when(is_finite(F.col(name)), F.col(name)) for name in float_columns
    }
    return conform_to_schema(df, table).withColumns(finite_exprs)


def _varchar_lengths(table: Table) -> dict[str, int]:
    """Return VARCHAR lengths by column, doubling declared limits as some databases count an emoji as two characters."""
    string_columns = (
        name for name, sql_type in table.columns.items() if sql_type == "string"
    )
    return {
        name: (
            2 * table.max_length[name]
            if name in table.max_length
            else _DEFAULT_VARCHAR_LENGTH
        )
        for name in string_columns
    }


def _definition(table: Table) -> str:
    clauses, max_lengths = [], _varchar_lengths(table)
    for name, sql_type in table.columns.items():
        column_type = (
            f"VARCHAR({max_lengths[name]})"
            if name in max_lengths
            else _COLUMN_TYPES.get(sql_type, sql_type)
        )
        clauses.append(
            f"{quoted(name)} {column_type}{' NOT NULL' if name in table.not_null else ''}"
        )
    if table.key:
        clauses.append(f"PRIMARY KEY ({format_identifier_list(table.key)})")
    return ", ".join(clauses)


def _fetch_catalog_rows(result_set, *columns: str) -> list[tuple[str, ...]]:
    """Fetch the given columns from a JDBC metadata result set, then close it."""
    with closing(result_set):
        return [
            tuple(map(result_set.getString, columns))
            for _ in iter(result_set.next, False)
        ]


@contextmanager
def _prepare_statement(connection, sql: str, params: Sequence[str]) -> Iterator:
    with closing(connection.prepareStatement(sql)) as statement:
        for index, value in enumerate(params, start=1):
            statement.setString(index, value)
        yield statement


def _execute(connection, sql: str, *params: str) -> None:
    with _prepare_statement(connection, sql, params) as statement:
        statement.execute()


def quoted(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def format_identifier_list(identifiers: Iterable[str]) -> str:
    return ", ".join(map(quoted, identifiers))
