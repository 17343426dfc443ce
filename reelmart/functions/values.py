"""Strict conversions between string, floating-point and decimal values that never raise on bad data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FLOATING_TYPES = ("float", "double")

_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"NaN|[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Accepted format for each type. A plain cast would also accept "1d", "yes" or "1999".
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "float": _NUMBER,
    "double": _NUMBER,
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i)true|false",
}


def parse_as(text: Column, sql_type: str) -> Column:
    """Parse `text` as `sql_type`, returning null if it is not a valid value of that type."""
    if sql_type == "string":
        return text
    return F.when(
        text.rlike(rf"\A(?:{_TYPE_PATTERNS[sql_type]})\z"), text.try_cast(sql_type)
    )


def is_filled(value: Column, sql_type: str) -> Column:
    """Check whether a value of the given type is neither null nor NaN."""
    return (
        value.isNotNull() & ~F.isnan(value)
        if sql_type in FLOATING_TYPES
        else value.isNotNull()
    )


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null."""
    return F.abs(value) < float("inf")


def to_decimal(value: Column, decimal_type: str) -> Column:
    """Convert a double to its shortest decimal representation in the given type, or null on overflow.

    Java before version 19 prints some doubles above 2**53 with extra digits. These are integers, so
    values up to 1e20 are rebuilt exactly from their high and low parts, then rounded to the fewest
    significant digits that still round-trip to the same double.
    """
    high = F.floor(value / 2**32)
    low = (value - high.cast("double") * 2**32).cast("bigint")
    exact = high.cast("decimal(20,0)") * 2**32 + low
    candidates = (F.bround(exact, -digits) for digits in range(5, -1, -1))
    shortest = F.coalesce(
        *(
            F.when(rounded.cast("string").cast("double") == value, rounded)
            for rounded in candidates
        )
    )
    is_large = F.abs(value).between(2.0**53, 1e20)
    return F.when(is_large, shortest.try_cast(decimal_type)).otherwise(
        value.try_cast(decimal_type)
    )


def exact_sum(amount: Column | str) -> Column:
    """Sum 64-bit integers into a double without overflow or dependence on summation order."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(amount.cast("decimal(28,0)")).cast("double")
