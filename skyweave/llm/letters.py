"""Text functions in built-in expressions only."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, octet_length, translate, when


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and all other letters as they are.

    ``lower`` is many times faster than ``translate``, but does the same only to a text that is all ASCII.
    """
    by_letter = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(by_letter)
