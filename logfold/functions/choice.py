"""Parsing of ``user,colour`` choice records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After splitting at every comma and dropping trailing empty fields, a
# value has at least two fields exactly when a non-comma character follows
# the first run of commas.
TWO_FIELDS = "^[^,]*,+[^,]"


def parse_choice(value: Column) -> dict[str, Column]:
    """Columns describing a decoded choice value.

    Returns ``has_comma``, ``valid``, ``user`` and ``colour`` (both
    lower-cased and untrimmed; later fields are ignored) and ``reason``:
    ``null_value`` for a null value, ``missing_field`` for a value with a
    comma but fewer than two fields, null otherwise. Values without a comma
    are neither valid nor bad: the job drops them.
    """
    has_comma = value.contains(",")
    valid = has_comma & value.rlike(TWO_FIELDS)
    user = F.lower(F.split_part(value, F.lit(","), F.lit(1)))
    colour = F.lower(F.split_part(value, F.lit(","), F.lit(2)))
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(has_comma & ~value.rlike(TWO_FIELDS), F.lit("missing_field"))
    )
    return {
        "has_comma": F.coalesce(has_comma, F.lit(False)),
        "valid": F.coalesce(valid, F.lit(False)),
        "user": user,
        "colour": colour,
        "reason": reason,
    }
