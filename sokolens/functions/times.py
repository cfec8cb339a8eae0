"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_utc_ntz(instant: Column | str) -> Column:
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(instant).cast("date")


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp as ISO 8601, such as 2024-01-31T06:00:05.250000+00:00, omitting a zero fraction."""
    iso_text = F.replace(_to_utc_ntz(instant).cast("string"), F.lit(" "), F.lit("T"))
    padded = F.when(
        iso_text.contains("."), F.rpad(iso_text, len("2024-01-31T06:00:05.250000"), "0")
    )
    return F.concat(padded.otherwise(iso_text), F.lit("+00:00"))


def to_day(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, or return null if invalid. A plain cast would also accept `2024-06`."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")
