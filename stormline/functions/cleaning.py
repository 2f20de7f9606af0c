"""Value cleaning: missing tokens, numeric coercion, NaN handling and month text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The same with an optional exponent, as spreadsheets store very small and large numbers.
STORED_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(c: Column) -> Column:
    """NaN doubles become NULL (Spark orders NaN above every number)."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def finite_or_null(c: Column) -> Column:
    """NULL for NaN and the infinities."""
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)


def coerce_number(c: Column) -> Column:
    """Export cell to double: thousands commas removed, then a decimal with or without exponent, else NULL."""
    text = F.trim(F.regexp_replace(c, ",", ""))
    return F.when(text.rlike(STORED_DECIMAL), text.try_cast("double"))


def normalize_month(c: Column) -> Column:
    """Month text normalized: trimmed, read as a decimal, truncated toward zero.

    '7.0' and '07' give '7'; -1, empty and unparseable text give NULL; NULL
    stays NULL. No range check.
    """
    text = F.trim(c)
    # double -> bigint truncates toward zero; the input is referenced twice only,
    # so the expression stays small wherever the optimizer inlines it.
    whole = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double")).try_cast("bigint")
    return F.nullif(whole, F.lit(-1)).cast("string")

