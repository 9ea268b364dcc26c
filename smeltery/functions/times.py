"""Date and time arithmetic on wall-clock (``timestamp_ntz``) timestamps.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def calendar_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(calendar_date(timestamp), "month")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return exact seconds from ``start`` to ``end``; null if either is null or ``end < start``."""
    return F.when(
        F.col(end) >= F.col(start), (F.col(end) - F.col(start)).cast("decimal(20,6)")
    )


def whole_seconds(start: str, end: str) -> Column:
    """Return :func:`elapsed_seconds` truncated to whole seconds."""
    return F.when(
        F.col(end) >= F.col(start), (F.col(end) - F.col(start)).cast("bigint")
    )
