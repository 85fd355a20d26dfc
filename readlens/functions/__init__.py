"""Column expressions: everything here returns a ``Column`` and runs in the JVM."""

from readlens.functions.dates import date_class, parse_event_time
from readlens.functions.numbers import click_rate, count_if, round1
from readlens.functions.text import is_in, reader_nulls, scrub, ws_trim

__all__ = [
    "click_rate",
    "count_if",
    "date_class",
    "is_in",
    "parse_event_time",
    "reader_nulls",
    "round1",
    "scrub",
    "ws_trim",
]
