"""Normalisation of object ids from different publishers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, trim, when

# Characters that wrap the repr of a Python bytes value, as in b'123'.
BYTES_LITERAL_PREFIX = "b'"


def unwrapped_id(column: str = "object_id") -> Column:
    """Strip leading and trailing ``b`` and ``'`` characters from the id, preserving case and spaces."""
    return btrim(column, lit(BYTES_LITERAL_PREFIX))


def integer_id(column: str = "object_id") -> Column:
    """Trim the id and cast it to a 64-bit integer. Return null unless it is digits with an optional sign."""
    trimmed_id = trim(column)
    return when(trimmed_id.rlike(r"\A[+-]?[0-9]+\z"), trimmed_id.try_cast("bigint"))
