"""Text normalization limited to spaces and ASCII letters, so non-ASCII text compares exactly."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_lower(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty."""
    return F.nullif(
        F.translate(F.trim(column), ascii_uppercase, ascii_lowercase), F.lit("")
    )


def clean_upper(column: str) -> Column:
    """Trim spaces and uppercase ASCII letters, returning null if the result is empty."""
    return F.nullif(
        F.translate(F.trim(column), ascii_lowercase, ascii_uppercase), F.lit("")
    )
