"""Date and wall-clock time helpers, independent of the Spark session time zone."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.settings import MARKET_CLOSE

DateLike = date | str

# Year, month and day separated by - or /, and a time of day; leading zeros are optional.
DATE_PATTERN = r"\d{4}[-/]\d{1,2}[-/]\d{1,2}"
TIME_PATTERN = r"[ T]\d{1,2}:\d{1,2}(?::\d{1,2})?"


def fully_matches(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Unlike with ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_date_string(text: Column) -> Column:
    """Check whether ``text`` has a date-only format. Long text is rejected without decoding it."""
    return (F.octet_length(text) <= len("2024-01-05")) & fully_matches(
        text, DATE_PATTERN
    )


def _cast_if_matches(text: Column, pattern: str, dtype: str) -> Column:
    # A plain cast would also accept "2024", time zone suffixes and the year 0.
    well_formed = fully_matches(text, f"(?!0000){pattern}")
    return F.when(well_formed, F.replace(text, F.lit("/"), F.lit("-")).try_cast(dtype))


def parse_date(text: Column) -> Column:
    """Parse a date like ``2024-01-05`` or ``2024/1/5``, returning null for anything else."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a date with an optional time of day as a timestamp, returning null if parsing fails.

    Other text falls back to the first of ``formats`` that matches it in full. These are Spark
    datetime patterns without a time zone, such as ``yyyy.MM.dd HH:mm``.
    """
    parsed = _cast_if_matches(
        text, f"{DATE_PATTERN}(?:{TIME_PATTERN})?", "timestamp_ntz"
    )
    return F.coalesce(
        parsed, *[_parse_with_format(text, pattern) for pattern in formats]
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    # The only parser that returns null for invalid input yields instants, so parse the text as UTC.
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    local_time = F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_ntz_literal("1970-01-01")
    )
    return F.when(F.year(local_time).between(1, 9999), local_time)


def session_date(
    published_at: Column | str, market_close: str = MARKET_CLOSE
) -> Column:
    """Return the first date news can be traded on: the next calendar day if after market close.

    The entire closing minute counts as the same day, so 15:31:00 rolls over but 15:30:59 does not.
    """
    hours, minutes = (int(part) for part in market_close.split(":"))
    if not (0 <= hours < 24 and 0 <= minutes < 60):
        raise ValueError(
            f"the market close must be a time of day, not {market_close!r}"
        )
    minutes_to_midnight = 24 * 60 - (hours * 60 + minutes + 1)
    return F.timestamp_add("MINUTE", F.lit(minutes_to_midnight), published_at).cast(
        "date"
    )


def in_date_range(
    day: Column, start: DateLike | None = None, end: DateLike | None = None
) -> Column:
    """Build a date filter with optional inclusive bounds that supports predicate pushdown."""
    condition = F.lit(True)
    if start is not None:
        condition &= day >= F.lit(as_date(start))
    if end is not None:
        condition &= day <= F.lit(as_date(end))
    return condition


def is_on_dates(column: str, dates: Collection[DateLike]) -> Column:
    """Check whether a date or timestamp column falls on one of ``dates``."""
    date_literals = ", ".join(f"DATE '{as_date(day)}'" for day in dates)
    return (
        F.expr(f"CAST({column} AS date) IN ({date_literals})")
        if dates
        else F.lit(False)
    )


def as_date(day: DateLike) -> date:
    """Convert a date, datetime or ISO string to a plain date."""
    return (
        date.fromisoformat(day)
        if isinstance(day, str)
        else date(day.year, day.month, day.day)
    )


def timestamp_ntz_literal(value: date | str) -> Column:
    """Create a timestamp literal without a time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")
