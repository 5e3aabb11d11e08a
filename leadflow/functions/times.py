"""Date and timezone-naive timestamp expressions, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.text import ColumnOrName, as_column, quoted

# CRM timestamp format, e.g. 2024-06-01T12:00:00.000+0530.
_CRM_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]([01]\d|2[0-3])[0-5]\d\z"
)


def crm_instant(name: str = "lastmodifieddate") -> Column:
    """Parse a CRM timestamp string and convert it to UTC; null for any other format.

    The offset is subtracted manually because ``try_to_timestamp`` returns a timezone-aware value
    and still raises on some malformed input.
    """
    column = quoted(name)
    local_time = f"try_cast(left({column}, 23) AS timestamp_ntz)"
    hhmm = f"CAST(substr({column}, 24) AS int)"
    offset = f"make_dt_interval(0, CAST({hhmm} / 100 AS int), {hhmm} % 100)"
    utc_time = f"IF(endswith({column}, '0000'), {local_time}, {local_time} - {offset})"
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_CRM_TIMESTAMP_PATTERN}' THEN {utc_time} END"
    )


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp like ``2025-01-01 00:00:00``, truncating fractional seconds."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def days_until(end_date: date, timestamp: ColumnOrName) -> Column:
    """Return the number of calendar days from ``timestamp`` to ``end_date``."""
    return F.datediff(F.to_date(timestamp_literal(end_date)), F.to_date(timestamp))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
