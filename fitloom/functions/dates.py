"""Timestamp parsing and date part extraction, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.columns import ColumnOrName, column

# Matches exactly yyyy-MM-dd HH:mm:ss, excluding year 0000.
STRICT_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

CALENDAR_PARTS = {
    "month": F.month,
    "day": F.dayofmonth,
    "week": F.weekofyear,
    "hour": F.hour,
}


def parse_timestamp(text: ColumnOrName, strict: bool = True) -> Column:
    """Parse text as `timestamp_ntz`, returning null for invalid timestamps.

    Strict mode accepts only `yyyy-MM-dd HH:mm:ss`; otherwise any ISO-like format is accepted.
    """
    text = column(text)
    parsed = text.try_cast("timestamp_ntz")
    return F.when(text.rlike(STRICT_TIMESTAMP_PATTERN), parsed) if strict else parsed


def datetime_parts(timestamp: ColumnOrName, prefix: str) -> dict[str, Column]:
    """Extract month, day of month, ISO week and hour, keyed by `{prefix}_{part}`."""
    return {
        f"{prefix}_{part}": extract(column(timestamp))
        for part, extract in CALENDAR_PARTS.items()
    }
