"""Decoding and tokenizing of text records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token boundary: a maximal run of characters other than ASCII lower-case
# letters, digits and underscore (applied after lower-casing).
WORD_CUT = "[^a-z0-9_]+"
WORD_CHAR = "[a-z0-9_]"


def decode_utf8(col: Column) -> Column:
    """Bytes to text as UTF-8, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def lower_text(col: Column) -> Column:
    """Lower-cases by Unicode default rules, independent of any locale."""
    return F.lower(col)


def tokens(text: Column, cut: str = WORD_CUT, word_char: str = WORD_CHAR) -> Column:
    """Splits lower-cased text into its tokens, in line order.

    An empty line is one empty token. Otherwise the text is cut at each
    maximal run of ``cut``; a leading empty token is kept when the line
    starts with a cut, and trailing empty tokens are dropped, so a line
    with no word character at all gives no tokens. Null text gives null.
    """
    parts = F.split(text, cut, -1)
    kept = F.filter(parts, lambda w, i: (w != F.lit("")) | (i == F.lit(0)))
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == F.lit(""), F.array(F.lit("")))
        .when(text.rlike(word_char), kept)
        .otherwise(F.array().cast("array<string>"))
    )
