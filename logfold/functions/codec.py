"""Encodings of published records: UTF-8 keys, 8-byte counts, instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_bytes(text: Column) -> Column:
    """Text as UTF-8 bytes."""
    return F.encode(text, "UTF-8")


def long_to_be8(n: Column) -> Column:
    """A bigint as exactly 8 bytes, signed big-endian (258 -> 00..01 02)."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def be8_to_long(b: Column) -> Column:
    """8 signed big-endian bytes back to a bigint; null unless exactly 8 bytes."""
    return F.when(F.octet_length(b) == F.lit(8), F.conv(F.hex(b), 16, -10).cast("bigint"))


def instant_text(ts: Column) -> Column:
    """A timestamp as ISO-8601 UTC text with milliseconds, a zero fraction left out.

    Needs the session time zone set to UTC (see ``prepare_session``).
    """
    text = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return F.regexp_replace(text, r"\.000Z$", "Z")
