"""Column expressions for document text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster `lower` when the text is pure ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def row_key() -> Column:
    """Build a join key that distinguishes documents with duplicate or null IDs. Identical rows share a key."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))
