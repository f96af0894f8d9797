"""Cast source values to the warehouse column types.

These expressions never raise. A value that cannot be cast becomes null and is flagged, and each job decides whether
to reject the load, quarantine the row or drop it. The rules are the same with ANSI mode on or off.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from shelfmark.schema import PRICE_TYPE

# Accepted formats: ASCII digits only, with optional leading and trailing spaces.
DATE_PATTERN = r"\A *[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
PRICE_PATTERN = r"\A *[+-]?[0-9]+([.][0-9]+)? *\z"

# The smallest magnitude that overflows the price column after rounding to cents.
PRICE_LIMIT = 99_999_999.995

# At or above these magnitudes, several integers can map to the same floating-point value.
EXACT_INTEGER_LIMITS = {FloatType(): 2**24, DoubleType(): 2**53}


class CastResult(NamedTuple):
    """A value cast to its target type, and a flag indicating whether the cast failed."""

    value: Column
    invalid: Column


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date in the years 0001 to 9999, returning null if invalid."""
    trimmed = F.trim(text)
    return F.when(
        text.rlike(DATE_PATTERN) & ~trimmed.startswith("0000"), trimmed.try_cast("date")
    )


def parse_price(text: Column) -> Column:
    """Parse a plain decimal and round to cents, half away from zero. Return null if malformed or too large."""
    return F.when(text.rlike(PRICE_PATTERN), F.trim(text).try_cast(PRICE_TYPE))


def to_date(raw: Column, kind: DataType) -> CastResult:
    """Cast a column of any type to a date, truncating timestamps."""
    if isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        return CastResult(raw.cast("date"), F.lit(False))
    return _flag_cast_failures(raw, parse_date(raw.cast("string")))


def to_code(raw: Column, kind: DataType) -> CastResult:
    """Cast a column of any type to a string code, e.g. 2.0 to ``'2'``. Fractions and inexact numbers are invalid."""
    if kind in EXACT_INTEGER_LIMITS:
        integer_value = F.when(
            (F.abs(raw) < EXACT_INTEGER_LIMITS[kind]) & (raw == F.rint(raw)),
            raw.cast("bigint"),
        )
    elif isinstance(kind, DecimalType):
        integer_value = F.when(raw % 1 == 0, raw.cast("decimal(38,0)"))
    else:
        return CastResult(raw.cast("string"), F.lit(False))
    return _flag_cast_failures(raw, integer_value.cast("string"))


def to_price(raw: Column, kind: DataType) -> CastResult:
    """Cast a column of any type to a price. NaN, infinities and overflowing values are invalid."""
    if isinstance(kind, DoubleType):
        # Spark orders NaN above every number, so one comparison detects all three cases without the expensive cast.
        return CastResult(
            raw.try_cast(PRICE_TYPE), raw.isNotNull() & (F.abs(raw) >= PRICE_LIMIT)
        )
    if isinstance(kind, NumericType):
        return _flag_cast_failures(raw, raw.try_cast(PRICE_TYPE))
    return _flag_cast_failures(raw, parse_price(raw.cast("string")))


def _flag_cast_failures(raw: Column, value: Column) -> CastResult:
    return CastResult(value, raw.isNotNull() & value.isNull())
