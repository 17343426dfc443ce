"""Table definitions. One definition drives creation, type conversion, merging and validation."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


def ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table's ordered columns and constraints.

    Parquet does not enforce constraints, so `operators.constraints` validates them.

    Attributes:
        key: Primary key columns, which are non-null and together identify a row.
        required: Additional non-nullable columns.
        max_length: Maximum length in characters, per string column.
        required_in_staging: Columns that are non-nullable in new rows but nullable in stored rows.
        incremental: Whether the table is too large for a full rewrite on every merge.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    required_in_staging: tuple[str, ...] = ()
    incremental: bool = False

    @property
    def schema(self) -> str:
        return ddl(self.columns)

    @property
    def not_null(self) -> tuple[str, ...]:
        return self.key + self.required

    @property
    def staging(self) -> "Table":
        """The staging table that holds a delivery until it is merged into this table."""
        required = self.required + self.required_in_staging
        return replace(
            self, name=f"stage_{self.name}", required=required, incremental=False
        )


@dataclass(frozen=True, eq=False)
class CsvLayout:
    """A source CSV file's name, relative to the delivery's base path, and its ordered columns.

    Attributes:
        multiline: Whether a quoted field may span lines. If not, every line is one record.
    """

    name: str
    file_name: str
    columns: Mapping[str, str]
    multiline: bool = False

    def path(self, base_path: str) -> str:
        """Return the path of the file, or folder of part files, under a local, HDFS or object-store prefix."""
        return f"{base_path.rstrip('/')}/{self.file_name}"
