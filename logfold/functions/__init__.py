"""Column expressions used by the operators and jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.
"""

from logfold.functions.codec import (
    be8_to_long,
    instant_text,
    long_to_be8,
    utf8_bytes,
)
from logfold.functions.text import WORD_CUT, decode_utf8, lower_text, tokens
from logfold.functions.choice import parse_choice
from logfold.functions.txn import TIME_FORM, delivery_id, parse_txn

__all__ = [
    "TIME_FORM",
    "WORD_CUT",
    "be8_to_long",
    "decode_utf8",
    "delivery_id",
    "instant_text",
    "long_to_be8",
    "lower_text",
    "parse_choice",
    "parse_txn",
    "tokens",
    "utf8_bytes",
]
