"""Expressions over key columns."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_key(natural_key: str, start_col: str) -> Column:
    """Build a version's surrogate key: the hex MD5 of its natural key followed by its start time.

    The timestamp is formatted as ``yyyy-MM-dd HH:mm:ss`` plus any fractional seconds without
    trailing zeros, so the key is deterministic across jobs. Returns null if either input is null.
    """
    return F.md5(
        F.concat(F.col(natural_key).cast("string"), F.col(start_col).cast("string"))
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return true where none of ``columns`` is null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))
