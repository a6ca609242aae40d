"""Date and ``timestamp_ntz`` expressions, all independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    find_in_set,
    lit,
    make_dt_interval,
    nullif,
    regexp_extract,
    rpad,
    split_part,
    substring,
    substring_index,
    when,
)

from ratebook.functions.text import ascii_upper

# English month names, as they appear in sheet titles.
MONTHS = (
    "JANUARY",
    "FEBRUARY",
    "MARCH",
    "APRIL",
    "MAY",
    "JUNE",
    "JULY",
    "AUGUST",
    "SEPTEMBER",
    "OCTOBER",
    "NOVEMBER",
    "DECEMBER",
)

_STAGED_TIME = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"


def time_literal(moment: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal, discarding any time zone."""
    return lit(moment.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def duration_literal(duration: timedelta) -> Column:
    return make_dt_interval(secs=lit(duration.total_seconds()))


def is_in_dates(date_col: str, dates: Collection[date]) -> Column:
    """Check whether ``date_col`` is in ``dates``, in a form that supports predicate pushdown."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"{date_col} IN ({literals})") if dates else lit(False)


def parse_time(text: Column) -> Column:
    """Read ``2022-04-01 00:00:00``, with up to six digits of fraction; null for anything else."""
    return when(text.rlike(_STAGED_TIME), text).try_cast("timestamp_ntz")


def format_time(moment: Column) -> Column:
    """Write a timestamp like ``2022-04-01 00:00:00.000000``.

    ``date_format`` passes through the session's zone and would move times that it skips.
    """
    text = moment.cast("string")
    fraction = rpad(split_part(text, lit("."), lit(2)), 6, "0")
    return concat(substring_index(text, ".", 1), lit("."), fraction)


def microseconds_between(start: Column, end: Column) -> Column:
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def ceil_to_day(moment: str) -> Column:
    """Round the named timestamp column up to a date. Midnight values keep their date."""
    return expr(f"date_add(date({moment}), int(date({moment}) < {moment}))")


def month_in_text(text: Column) -> Column:
    """Return the month number of the first whitespace-delimited full month name, or null."""
    pattern = (
        rf"(?i)(?<!\P{{IsWhite_Space}})(?:{'|'.join(MONTHS)})(?!\P{{IsWhite_Space}})"
    )
    return _position(regexp_extract(text, pattern, 0), list(MONTHS))


def parse_month_abbreviation(text: Column) -> Column:
    """Return the month number for a leading three-letter month abbreviation, or null."""
    return _position(substring(text, 1, 3), [month[:3] for month in MONTHS])


def _position(word: Column, names: list[str]) -> Column:
    return nullif(find_in_set(ascii_upper(word), lit(",".join(names))), lit(0))
