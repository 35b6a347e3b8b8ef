"""Parsing of JSON transaction records ``{"name", "amount", "time"}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A strict UTC instant: date, 'T', time, an optional fraction of 1 to 9
# digits, then 'Z'.
TIME_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"
# JSON whitespace, then the opening brace of an object.
OBJECT_START = r"^[ \t\n\r]*\{"
# One object without an inner one and without text behind it, as most records are.
FLAT_OBJECT = r"^[ \t\n\r]*\{[^{}]*\}[ \t\n\r]*\z"
# A decimal number in a string, blanks around it allowed: sign, whole part,
# fraction and exponent.
NUMBER_FORM = r"^\s*([+-]?\d*)(\.\d*)?(?<=\d|\d\.)([eE][+-]?\d{1,3})?\s*\z"


def floor_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, rounded down (also before 1970)."""
    return F.unix_millis(ts)


def txn_json(value: Column) -> Column:
    """The payload as a variant: null unless the bytes are valid UTF-8
    holding exactly one JSON object without repeated names.

    The parser stops after the first complete value. Where more could
    follow, the text is therefore parsed as the only element of an array that
    a checksum of the text follows: if anything stands after the object, the
    checksum is not found there.
    """
    text = value.cast("string")
    mark = F.xxhash64(text)
    framed = F.try_parse_json(F.concat(F.lit("[["), text, F.lit("],"), mark.cast("string"), F.lit("]")))
    whole = lambda v: (F.try_variant_get(v, "$[1]", "bigint") == mark) & F.try_variant_get(v, "$[0][1]", "variant").isNull()
    found = F.get(F.transform(F.array(framed), lambda v: F.when(whole(v), F.try_variant_get(v, "$[0][0]", "variant"))), F.lit(0))
    parsed = F.when(text.rlike(FLAT_OBJECT), F.try_parse_json(text)).when(text.rlike(OBJECT_START), found)
    return F.when(F.is_valid_utf8(text), parsed)


def whole_number(text: Column) -> Column:
    """A number in a string, truncated toward zero; null if it is none.

    Without an exponent the digits before the point are taken as they are,
    so no digit is lost to rounding.
    """
    digits = F.regexp_extract(text, NUMBER_FORM, 1)
    plain = F.when(digits.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))
    scaled = F.trim(text).try_cast("double").try_cast("bigint")
    return F.when(text.rlike(NUMBER_FORM), F.when(F.regexp_extract(text, NUMBER_FORM, 3) == "", plain).otherwise(scaled))


def parse_txn(value: Column) -> dict[str, Column]:
    """Columns describing a transaction payload given as bytes.

    - ``json``: the parsed object as a variant, null unless the bytes are
      valid UTF-8 holding exactly one JSON object without repeated names.
    - ``amount``: an integer is itself; a decimal, or a string holding a
      number, truncates toward zero; true is 1 and false 0; JSON null and
      anything else are 0. Null when the field is missing or the object is
      not valid.
    - ``time``: the time string as a timestamp, null unless it has the
      exact form of ``TIME_FORM`` and names a real instant.
    - ``time_ms``: that time in epoch milliseconds, rounded down.
    - ``name``: the payload's name as text, null when missing or JSON null.
    - ``name_is_text``: whether name is a JSON string.
    - ``reason``: ``not_json``, ``no_amount`` or ``bad_time`` (first that
      applies), null for a usable record.
    """
    return txn_fields(txn_json(value), value)


def txn_fields(obj: Column, value: Column) -> dict[str, Column]:
    """The columns of ``parse_txn`` from a payload ``value`` already parsed as ``obj``."""
    raw_amount = F.try_variant_get(obj, "$.amount", "variant")
    amount = F.when(
        raw_amount.isNotNull(),
        F.coalesce(
            F.when(F.schema_of_variant(raw_amount) == "STRING", whole_number(raw_amount.try_cast("string"))).otherwise(
                F.coalesce(raw_amount.try_cast("bigint"), raw_amount.try_cast("double").try_cast("bigint"))
            ),
            F.lit(0).cast("bigint"),
        ),
    )
    time_text = F.try_variant_get(obj, "$.time", "string")
    time = F.when(time_text.rlike(TIME_FORM), time_text.try_cast("timestamp"))
    raw_name = F.try_variant_get(obj, "$.name", "variant")
    # A variant holds a number's value, not how it is written; that is read from the text.
    numbers = F.regexp_extract_all(value.cast("string"), F.lit(r'"name"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    written = F.get(F.filter(numbers, lambda x: x.try_cast("double") == raw_name.try_cast("double")), F.lit(0))
    name_kind = F.schema_of_variant(raw_name)
    name = F.try_variant_get(obj, "$.name", "string")
    reason = (
        F.when(obj.isNull(), F.lit("not_json"))
        .when(raw_amount.isNull(), F.lit("no_amount"))
        .when(time.isNull(), F.lit("bad_time"))
    )
    return {
        "json": obj,
        "amount": amount,
        "time": time,
        "time_ms": floor_millis(time),
        "name": F.when(name_kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), written).otherwise(name),
        "name_is_text": F.coalesce(name_kind == F.lit("STRING"), F.lit(False)),
        "reason": reason,
    }


def delivery_id(headers: Column, name: str = "delivery-id") -> Column:
    """UTF-8 text of the first header called ``name``; null when there is none."""
    first = F.try_element_at(F.filter(headers, lambda h: h["key"] == F.lit(name)), F.lit(1))
    return F.make_valid_utf8(first["value"].cast("string"))
