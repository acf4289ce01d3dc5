"""Parsing and normalising raw feed text with built-in, codegen-friendly expressions.

Every function returns a Column; nothing here runs Python per row. Parsing is
strict and never raises on bad input: a value that does not have the exact
expected form becomes NULL, which the data-quality rules then report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal 32-bit integer text: optional sign, digits (leading zeros allowed).
# \z anchors at the very end, so a trailing line break does not pass.
INT_TEXT = r"^[+-]?[0-9]+\z"

# Event time text: yyyy-MM-ddTHH:mm:ss followed by Z, +HH, -HH, +HHMM or -HHMM.
EVENT_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs and inner spaces stay, '' stays ''."""
    return F.trim(_col(c))


def trim_lower(c: str | Column) -> Column:
    """Trim spaces at both ends, then lower-case by Unicode rules."""
    return F.lower(F.trim(_col(c)))


def parse_int32(c: str | Column) -> Column:
    """Read trimmed text as a signed 32-bit decimal integer, else NULL.

    The shape check comes first so that forms a plain cast would accept
    ('12.0', tabs around digits) are rejected; try_cast then turns values
    beyond 32 bits into NULL instead of failing the job under ANSI mode.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def parse_event_ts(c: str | Column) -> Column:
    """Read yyyy-MM-ddTHH:mm:ss plus a zone (Z, +HH, +HHMM) as an instant, else NULL.

    Fractions, '+HH:MM', a missing zone, slashes and surrounding spaces are
    rejected by the shape check; impossible dates are rejected by the cast,
    which reads text of this form several times faster than a date pattern.
    """
    s = _col(c)
    return F.when(s.rlike(EVENT_TS_TEXT), s.try_cast("timestamp"))


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    seconds = F.unix_seconds(_col(c))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
