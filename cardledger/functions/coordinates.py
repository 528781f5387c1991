"""Validity of latitude and longitude held as text.

A coordinate is valid when, trimmed of spaces, it is a plain decimal number
with an optional sign whose value lies within the limit, ends included.  The
range test works on the digits themselves, so no rounding through a float can
move a value across the limit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def is_valid_coordinate(text: str | Column, limit: int) -> Column:
    """True, False, or NULL for a NULL text (missing is not invalid)."""
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    integer_digits = F.regexp_extract(trimmed, r"^[+-]?0*([0-9]*)", 1)
    fraction_digits = F.regexp_extract(trimmed, r"\.([0-9]*)\z", 1)
    limit_text = str(limit)
    within = (F.length(integer_digits) < F.lit(len(limit_text))) | (
        (F.length(integer_digits) == F.lit(len(limit_text)))
        & (
            (integer_digits < F.lit(limit_text))
            | ((integer_digits == F.lit(limit_text)) & fraction_digits.rlike("^0*$"))
        )
    )
    return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(
        trimmed.rlike(_NUMBER) & within
    )
