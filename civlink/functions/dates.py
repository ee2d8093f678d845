"""Date parsing and date distances as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with a 4-digit year and 1- or 2-digit month and day. A time of day may
# follow, with fractions and a zone; anything else, surrounding white space included, is
# unreadable.
YMD_PATTERN = (
    r"^\d{4}-\d{1,2}-\d{1,2}"
    r"(?:[ T](?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d(?:\.\d+)?)?(?: ?(?:Z|UTC|[+-]\d{2}(?::?\d{2})?))?)?\z"
)

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(text: Column | str) -> Column:
    """Parse year-month-day text to that day's midnight in UTC; NULL when unreadable.

    A time after the date is ignored. Invalid calendar dates (month 13, 31 April) give
    NULL. The result does not depend on the session time zone.
    """
    t = _col(text)
    # The pattern leaves year, month and day before the first space or T.
    date = F.substring_index(F.substring_index(t, " ", 1), "T", 1).try_cast("date")
    return F.when(t.rlike(YMD_PATTERN), F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY))


def readable_ymd(text: Column | str) -> Column:
    """True when the text parses with parse_ymd, NULL when the text is NULL."""
    t = _col(text)
    return F.when(t.isNotNull(), parse_ymd(t).isNotNull())


def day_gap(a: Column | str, b: Column | str) -> Column:
    """Absolute distance between two timestamps in days (fractional)."""
    return F.abs(F.unix_seconds(_col(a)) - F.unix_seconds(_col(b))) / F.lit(
        float(SECONDS_PER_DAY)
    )
