"""Text length checks, normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exceeds_length(text: Column | str, limit: int) -> Column:
    """Check whether the text is too long for a SQL `VARCHAR(limit)` column, ignoring trailing spaces."""
    return F.length(F.rtrim(text)) > limit


def normalize_name(text: Column | str) -> Column:
    """Lowercase and trim the text and collapse whitespace, so that name variants can be compared."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def words(text: Column | str) -> Column:
    """Split text into lowercase words (runs of Unicode letters), preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
