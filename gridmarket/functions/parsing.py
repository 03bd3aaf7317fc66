"""Column functions that turn the text of raw market exports into typed values.

Exports write measures as ``18,643.00`` (comma thousands groups, dot decimals) and
timestamps as ``Oct 25, 2020 1:00 PM`` (local wall clock, no time zone). All
functions here are built-in Spark expressions, so they stay inside whole-stage
codegen and never raise on dirty input under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid measure after trimming: optional minus, digits (optionally in comma
# groups of three), optional dot fraction.
NUMBER_PATTERN = r"^-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?$"
# A date of three words with a clock time such as ``1:00 PM`` behind it.
CLOCK_PATTERN = r"^[^ ]* [^ ]* [^ ]* +\+?0*([1-9]|1[0-2]):([^ ]*:)?([0-5][0-9]|\+[0-9]) [AP]M$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text with leading and trailing blanks removed."""
    return F.trim(_col(c))


def is_padded(c: Column | str) -> Column:
    """True where the text carries leading or trailing blanks."""
    return _col(c) != trimmed(c)


def parse_number(c: Column | str) -> Column:
    """Measure text to double; null for missing, '-' or malformed text."""
    t = trimmed(c)
    return F.when(t.rlike(NUMBER_PATTERN), F.replace(t, F.lit(","), F.lit("")).cast("double"))


def parse_measure(c: Column | str) -> Column:
    """Measure text to double with every missing or malformed value read as 0."""
    return F.coalesce(parse_number(c), F.lit(0.0))


def parse_timestamp(c: Column | str) -> Column:
    """Export date text to timestamp_ntz; the time part is optional (midnight).

    The date goes through ``try_to_date`` and the clock time is added as an
    interval, so no time zone is ever involved (a wall-clock hour that does
    not exist in the session's zone is kept as written) and malformed text
    gives null instead of an error. Only plain string functions are used, since
    Catalyst may copy this expression into pushed-down filters. One pattern
    checks the clock time: every use of an intermediate text would compute it anew.
    """
    t = trimmed(c)
    date_part = F.substring_index(t, " ", 3)
    has_clock = t.rlike(CLOCK_PATTERN)
    h = F.substring_index(F.substring_index(t, " ", -2), ":", 1).try_cast("int")
    hour = F.when(has_clock, F.pmod(h, F.lit(12)) + F.when(t.endswith("PM"), 12).otherwise(0)).when(t == date_part, 0)
    minute = F.when(t == date_part, 0).otherwise(F.substring(t, -5, 2).try_cast("int"))
    return (F.try_to_date(date_part, "MMM d, yyyy").cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), hour, minute, F.lit(0)))


def is_leap_day_text(c: Column | str) -> Column:
    """True where an export date falls on 29 February (checked on the text, cheaply)."""
    return trimmed(c).startswith("Feb 29,")
