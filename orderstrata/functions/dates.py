"""Date and time expressions that are independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    day,
    floor,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    regexp_replace,
    trim,
    when,
    year,
)

from orderstrata.functions.text import is_full_match

# The source system's date format, yyyy-MM-dd.
ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Maps each known source date format to a regex replacement that yields year-month-day order.
# Dot-separated dates are day-first, and slash-separated dates are month-first.
_KNOWN_DATE_FORMATS = {
    r"(\d{4})-(\d\d?)-(\d\d?)(?:[ T]\d\d:\d\d:\d\d)?": "$1-$2-$3",
    r"(\d{4})(\d\d)(\d\d)": "$1-$2-$3",
    r"(\d\d)\.(\d\d)\.(\d{4})": "$3-$2-$1",
    r"(\d\d)/(\d\d)/(\d{4})": "$3-$1-$2",
}


def parse_date_strict(text: Column) -> Column:
    """Parse ``text`` as an exact yyyy-MM-dd date, returning null if it is invalid."""
    return when(is_full_match(text, ISO_DATE), text.try_cast("date"))


def parse_date_lenient(text: Column) -> Column:
    """Trim ``text`` and parse it as a date in any known format, returning null if it is invalid."""
    trimmed = trim(text)
    candidates = (
        when(
            is_full_match(trimmed, pattern),
            regexp_replace(trimmed, pattern, replacement),
        )
        for pattern, replacement in _KNOWN_DATE_FORMATS.items()
    )
    return coalesce(*candidates).try_cast("date")


def hour_start(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ value to the hour.

    ``date_trunc`` would convert through the session time zone and shift hours in a DST gap.
    """
    parts = year(timestamp), month(timestamp), day(timestamp), hour(timestamp)
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds between two TIMESTAMP_NTZ values, rounded down."""
    return floor((end - start).cast("decimal(20,6)")).cast("long")
