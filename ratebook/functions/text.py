"""Column expressions for parsing and normalizing names, codes and numbers."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

from ratebook.schemas import MAX_TEXT_LENGTH, RATE_TYPE

_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"

# Rates have 32 integer digits and 6 fractional digits, so an exponent that shifts every digit
# further than this always underflows to zero or overflows.
_MAX_DECIMAL_SHIFT = 38


def contains_ignore_case(text: Column, substring: str) -> Column:
    return text.rlike("(?i)" + re.escape(substring))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def extract_first_number(text: Column) -> Column:
    """Extract the first unsigned integer or decimal, or an empty string if there is none."""
    return regexp_extract(text, r"[0-9]+(?:\.[0-9]+)?", 0)


def extract_release_name(file_name: Column) -> Column:
    """Extract the release name: the part of the file name before the first dot."""
    return substring_index(file_name, ".", 1)


def series_of_release(release_name: Column | str) -> Column:
    """Extract the series after the release name's last dash, or an empty string if it has none."""
    series = substring_index(release_name, "-", -1)
    return when(contains(release_name, lit("-")), series).otherwise("")


def plain_code(code: Column) -> Column:
    """Normalize a code's padding, case and leading zeros, which often vary in data entry."""
    return regexp_replace(ascii_upper(trim(code)), "^0+", "")


def exceeds_max_length(text: Column | str) -> Column:
    """Check whether text exceeds the column length limit of the staging and history tables."""
    return length(text) > MAX_TEXT_LENGTH


def parse_rate(text: Column) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on invalid input or overflow.

    Surrounding spaces and scientific notation are allowed. A plain Spark cast would also accept
    other padding and non-ASCII digits, and would fail the job on an extreme exponent.
    """
    trimmed = trim(text)
    exponent = regexp_extract(trimmed, "[eE](.*)", 1).try_cast("double")
    max_exponent = length(trimmed) + _MAX_DECIMAL_SHIFT
    rounds_to_zero = trimmed.rlike("^[+-]?[0.]++[eE]") | (exponent < -max_exponent)
    scientific = when(rounds_to_zero, "0").when(exponent <= max_exponent, trimmed)
    return (
        when(trimmed.rlike(rf"^{_DIGITS}\z"), trimmed)
        .when(trimmed.rlike(rf"^{_DIGITS}[eE][+-]?[0-9]++\z"), scientific)
        .try_cast(RATE_TYPE)
    )
