"""Event-time parsing that does not depend on the session time zone or ANSI mode.

Two written forms are accepted:

* ISO ``yyyy-MM-dd``, optionally followed by ``' '`` or ``'T'`` and
  ``HH:mm:ss`` with an optional fraction;
* month-first ``MM/dd/yyyy``, optionally followed by ``HH:mm`` or ``HH:mm:ss``.

The text is matched against a strict pattern, rebuilt as an ISO string and
``try_cast`` to ``timestamp_ntz``: impossible dates and times (``2024-02-30``,
hour 25) come back null, wall-clock times are kept as written, and nothing
raises whatever ``spark.sql.ansi.enabled`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?)?\z"
MONTH_FIRST_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})( (\d{2}):(\d{2})(:(\d{2}))?)?\z"


def parse_iso(text: Column) -> Column:
    """Parse the ISO form; null when the text is not in it or names no real time."""
    return F.when(text.rlike(ISO_PATTERN), text.try_cast("timestamp_ntz"))


def parse_month_first(text: Column) -> Column:
    """Parse ``MM/dd/yyyy[ HH:mm[:ss]]``; null when not in that form or impossible."""

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length)

    # The pattern fixes every place, and a time without seconds ends at the 16th character.
    seconds = F.when(F.length(text) == 16, F.lit(":00")).otherwise(F.lit(""))
    iso = F.concat(part(7, 4), F.lit("-"), part(1, 2), F.lit("-"), part(4, 2), part(11, 9), seconds)
    return F.when(text.rlike(MONTH_FIRST_PATTERN), iso.try_cast("timestamp_ntz"))


def parse_event_time(text: Column | str) -> Column:
    """Event time as ``timestamp_ntz``: ISO first, then month-first; else null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(parse_iso(text), parse_month_first(text))


def date_class(text: Column | str) -> Column:
    """Classify a date cell: ``'null'``, ``'iso'``, ``'month_first'`` or ``'unparseable'``."""
    text = F.col(text) if isinstance(text, str) else text
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(parse_iso(text).isNotNull(), F.lit("iso"))
        .when(parse_month_first(text).isNotNull(), F.lit("month_first"))
        .otherwise(F.lit("unparseable"))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` of two ``timestamp_ntz`` values.

    Computed on the wall clock, so no session time zone (and no daylight-saving
    gap) enters the difference.
    """
    return F.timestamp_diff("MICROSECOND", start, end)


def floor_hours(micros: Column) -> Column:
    """Whole hours in a microsecond span, rounded down."""
    return F.floor(micros / F.lit(3_600_000_000)).cast("bigint")


def floor_seconds(micros: Column) -> Column:
    """Whole seconds in a microsecond span, rounded down."""
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
