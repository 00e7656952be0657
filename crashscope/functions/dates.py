"""Strict parsers for the date and time text of the crash logs.

The logs deliver dates as text in several layouts, with junk mixed in. Every parser here checks the
layout with a regular expression first and then converts with a ``try_`` function, so any other text
or an impossible date (``2019-02-30``) becomes NULL and never raises, whatever the session's ANSI
setting. Wall-clock text becomes ``TIMESTAMP_NTZ``: no time zone applies, so ``2022-03-13 02:30:00``
keeps hour 2 even where that moment falls in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashscope.functions._cols import col

# Full English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

_WALL_CLOCK = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"
_TWELVE_HOUR = r"^\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d (AM|PM)\z"
_MONTH_DAY_YEAR = r"^\d{1,2}/\d{1,2}/\d{4}\z"
_CLOCK = r"^\d{1,2}:[0-5]\d(:[0-5]\d)?\z"


def parse_wall_clock(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional fraction of a second, as TIMESTAMP_NTZ, else NULL."""
    c = col(text)
    return F.when(c.rlike(_WALL_CLOCK), c.try_cast("timestamp_ntz"))


def parse_wall_clock_seconds(text) -> Column:
    """Like :func:`parse_wall_clock`, with a fraction of a second dropped."""
    c = col(text)
    return F.when(c.rlike(_WALL_CLOCK), F.substring(c, 1, 19).try_cast("timestamp_ntz"))


def wall_clock_number(ts) -> Column:
    """Seconds of a wall-clock time since 1970 as an exact decimal, without time zones."""
    c = col(ts)
    days = F.date_diff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("decimal(18,6)")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.date_part(F.lit("SECOND"), c)


def parse_12h_timestamp(text) -> Column:
    """``MM/dd/yyyy hh:mm:ss AM|PM`` (12 AM is hour 0) as TIMESTAMP_NTZ, else NULL.

    The layout is fixed-width once the regular expression has accepted it, so the fields are cut by
    position instead of by a second regular expression.
    """
    c = col(text)

    # try_cast: the casts only see digits once the layout matched, and stay NULL-safe even if an
    # optimizer evaluates them before the layout check.
    def part(pos, length):
        return F.substring(c, pos, length).try_cast("int")

    hour = part(12, 2) % 12 + F.when(F.substring(c, 21, 2) == "PM", F.lit(12)).otherwise(F.lit(0))
    ts = F.try_make_timestamp_ntz(
        part(7, 4), part(1, 2), part(4, 2), hour, part(15, 2), part(18, 2).cast("decimal(8,6)")
    )
    return F.when(c.rlike(_TWELVE_HOUR), ts)


def parse_mdy_date(text) -> Column:
    """``M/d/yyyy`` with one- or two-digit month and day as DATE, else NULL."""
    c = col(text)
    return F.when(c.rlike(_MONTH_DAY_YEAR), F.try_to_date(c, "M/d/yyyy"))


def clock_hour(text) -> Column:
    """Hour (0-23) of ``H:mm`` or ``H:mm:ss`` text, else NULL (``25:10`` gives NULL)."""
    c = col(text)
    hour = F.substring_index(c, ":", 1).try_cast("int")
    return F.when(c.rlike(_CLOCK) & (hour <= 23), hour)


def clock_seconds(text) -> Column:
    """Seconds since midnight of ``H:mm`` or ``H:mm:ss`` text, else NULL."""
    parts = F.split(col(text), ":")
    return clock_hour(text) * 3600 + parts[1].try_cast("int") * 60 + F.coalesce(F.get(parts, 2).try_cast("int"), F.lit(0))


def year_text(text) -> Column:
    """Characters 7-10 of a date text, unparsed: the year of ``MM/dd/yyyy`` when well formed."""
    return F.substring(col(text), 7, 4)


def year_text_between(text, first: str, last: str) -> Column:
    """True when the year text lies between two years compared as strings; NULL text is never in."""
    y = year_text(text)
    return y.isNotNull() & (y >= F.lit(first)) & (y <= F.lit(last))


def _names(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def weekday_name(ts) -> Column:
    """Full English weekday name (``Monday`` ... ``Sunday``) of a date or wall-clock timestamp.

    Looked up from the calendar date, so no session time zone is involved.
    """
    return F.get(_names(WEEKDAY_NAMES), F.dayofweek(F.to_date(col(ts))) - 1)


def month_name(ts) -> Column:
    """Full English month name of a date or wall-clock timestamp."""
    return F.get(_names(MONTH_NAMES), F.month(col(ts)) - 1)


def month_name_of(month_number, unknown: str = "Unknown") -> Column:
    """Full English name of a month number 1-12; any other value gives ``unknown``."""
    return F.coalesce(F.get(_names(MONTH_NAMES), col(month_number) - 1), F.lit(unknown))
