"""Typing of untrusted text fields from CSV lines and JSON messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.functions.measures import finite_or_null

#: ISO local date-time: ``T`` or a space, whole seconds, optional fraction of
#: one to six digits, no zone.
LOCAL_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# The text is pinned to UTC by appending a zone designator, so the parse does
# not depend on the session time zone.  Spark's strict resolver refuses
# impossible dates such as 30 February.
_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_timestamp(text: Column | str) -> Column:
    """Parse an ISO local date-time stated in UTC; null when it does not parse."""
    text = _col(text)
    iso = F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z"))
    parsed = F.try_to_timestamp(iso, F.lit(_UTC_FORMAT))
    return F.when(text.rlike(LOCAL_DATETIME_PATTERN), parsed)


#: A decimal number; casts alone would also take ``12d`` and ``0x1p3``.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def parse_number(text: Column | str) -> Column:
    """Decimal text to double, ignoring surrounding blanks; empty, ``n/a``, ``NaN`` or junk gives null."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(NUMBER_PATTERN), finite_or_null(trimmed.try_cast("double")))


def empty_to_null(text: Column | str) -> Column:
    """Empty text becomes null; other text is kept exactly."""
    text = _col(text)
    return F.when(text != F.lit(""), text)
