"""Strict parsing of export lines with the fixed five-integer interaction layout.

Fields are split on commas (exports use no quoting) and bound by position. A field is an
INT only when it is an optional sign followed by ASCII digits within 32-bit range; empty
fields, words, decimals, padded values and larger numbers become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_FIELDS = ["user_id", "book_id", "is_read", "rating", "is_reviewed"]
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def strict_int(text: Column) -> Column:
    """INT when ``text`` is an optional sign and ASCII digits within 32-bit range, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def trimmed(text: Column) -> Column:
    """``text`` without white space of any kind at its ends."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def split_fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def typed_fields(fields: Column) -> list[Column]:
    """The five typed fields of a split line; missing fields are NULL, extra fields are ignored."""
    return [strict_int(F.try_element_at(fields, F.lit(i + 1))).alias(name) for i, name in enumerate(FEED_FIELDS)]


def line_is_valid(fields: Column) -> Column:
    """Exactly five fields that all convert (call after :func:`typed_fields` columns exist)."""
    ok = F.size(fields) == 5
    for c in FEED_FIELDS:
        ok = ok & F.col(c).isNotNull()
    return ok
