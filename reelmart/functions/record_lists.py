"""Parsing of record lists serialized as strings, such as `[{'id': 308, 'name': 'Slapstick'}]`."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_list(text: Column | str, key: str = "id", key_type: str = "bigint") -> Column:
    """Parse single- or double-quoted JSON into an array of `(key, name)` structs.

    A single object becomes a one-element array, and missing or mistyped fields become null.
    Returns null for malformed JSON, such as truncated text or text containing a Python `None`.
    """
    return F.from_json(text, f"array<struct<{key}: {key_type}, name: string>>")


def is_unparsable(text: Column, key: str = "id", key_type: str = "bigint") -> Column:
    """Check whether the text is non-null but cannot be parsed as a record list."""
    return text.isNotNull() & parse_list(text, key, key_type).isNull()
