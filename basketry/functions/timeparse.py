"""Parsing and formatting of the datasets' zone-less ISO time text.

Times are stored as ``yyyy-MM-ddTHH:mm:ss`` text without a zone.  A value is
valid only when it has exactly that layout and names a real date-time; any
other text (free words, another layout, an impossible day or hour, an empty
string) parses to null instead of failing the job, whatever the session's
ANSI setting.  Results are ``TIMESTAMP_NTZ`` so the session time zone never
shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored with \z (end of input): "$" would also accept a trailing line break.
ISO_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso(c: Column | str) -> Column:
    """ISO text to ``TIMESTAMP_NTZ``, null when the text is not a valid time."""
    text = _col(c)
    return F.when(text.rlike(ISO_LAYOUT), text.try_cast("timestamp_ntz"))


def iso_text(ts: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` back to ``yyyy-MM-ddTHH:mm:ss`` text."""
    return F.date_format(_col(ts), ISO_FORMAT)


def month_text(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp; null with it."""
    return F.date_format(_col(ts), "yyyy-MM")


def add_seconds(ts: Column | str, seconds: Column | str) -> Column:
    """Timestamp plus a whole number of seconds."""
    return F.timestamp_add("SECOND", _col(seconds), _col(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))
