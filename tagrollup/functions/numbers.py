"""Strict checks and conversions for numeric text fields.

A field is accepted only when its whole text has the expected grammar and
the value fits its type; anything else (ISO dates, ``N/A``, ``96.0`` as a
count, decimal commas that shifted the fields) is rejected rather than
coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)$"

# Spellings of NaN and Infinity the grammar accepts.
SPECIAL_DECIMALS = ["NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity"]

# Epoch milliseconds of the years 1 to 9999, which timestamps can hold.
FIRST_EPOCH_MS, LAST_EPOCH_MS = -62_135_596_800_000, 253_402_300_799_999


def strict_long(text: Column) -> Column:
    """The 64-bit integer a text holds, or null when it breaks the grammar or overflows."""
    return F.when(F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False)), text.try_cast("bigint"))


def strict_epoch_ms(text: Column) -> Column:
    """Epoch milliseconds of an instant in the years 1 to 9999, else null."""
    value = strict_long(text)
    return F.when(value.between(FIRST_EPOCH_MS, LAST_EPOCH_MS), value)


def strict_int(text: Column) -> Column:
    """The 32-bit integer a text holds, or null when it breaks the grammar or overflows."""
    return F.when(F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False)), text.try_cast("int"))


def strict_double(text: Column) -> Column:
    """A decimal number with optional sign, point and exponent, or NaN or Infinity; else null.

    Java's parser, behind ``try_cast``, accepts exactly that grammar once the
    text holds only digits, points, signs and exponent letters; what else it
    would take (``1d``, hex, ``inf``) holds other characters.  So a
    character check plus the cast replaces a regular expression.
    """
    plain = F.translate(text, "0123456789.eE+-", "") == F.lit("")
    return F.when(F.coalesce(plain | text.isin(SPECIAL_DECIMALS), F.lit(False)), text.try_cast("double"))


def is_int_text(text: Column) -> Column:
    return strict_int(text).isNotNull()


def is_decimal_text(text: Column) -> Column:
    return strict_double(text).isNotNull()


def lenient_double(text: Column) -> Column:
    """A double from export text: numbers, NaN and Infinity read back, 'null' is null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def lenient_long(text: Column) -> Column:
    """A 64-bit integer from export text, null for anything else."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
