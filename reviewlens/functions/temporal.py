"""Parsing of the ISO 8601 instants found in review and timeline exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An instant: date, 'T', time, optional fraction of up to nine digits, then 'Z'
# or a +hh:mm offset.  Anything else (no offset, a space, impossible dates,
# empty text) is not an instant.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def parse_instant(c: str | Column) -> Column:
    """Parse ISO 8601 text to a timestamp; invalid or missing text gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(col, F.lit(ISO_INSTANT_FORMAT))
