"""Fix unambiguous formatting errors in source text. Other text is returned unchanged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_WIDTH_DIGITS = "０１２３４５６７８９"

DECIMAL_COMMA = r",([0-9]{1,2})\z"
SLASHED_DATE = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
WHOLE_NUMBER = r"\A[0-9]+([.]0+)?\z"


def repair_amount(text: Column) -> Column:
    """Replace a comma before one or two trailing digits with a decimal point.

    A comma before three digits is left as is because it could be a thousands separator.
    """
    return F.regexp_replace(_normalize_text(text), DECIMAL_COMMA, ".$1")


def repair_date(text: Column) -> Column:
    """Convert ``DD/MM/YYYY`` to ``YYYY-MM-DD`` unless it could be a different date in ``MM/DD/YYYY`` format."""
    cleaned = _normalize_text(text)
    day = F.substring(cleaned, 1, 2)
    month = F.substring(cleaned, 4, 2)
    return F.when(
        (day > "12") | (day == month),
        F.regexp_replace(cleaned, SLASHED_DATE, "$3-$2-$1"),
    ).otherwise(cleaned)


def normalize_code(code: Column) -> Column:
    """Normalize an integer code of any length to its canonical form, e.g. ``' 042.0'`` to ``'42'``."""
    cleaned = _normalize_text(code)
    digits = F.ltrim(F.substring_index(cleaned, ".", 1), F.lit("0"))
    return F.when(
        cleaned.rlike(WHOLE_NUMBER), F.when(digits == "", "0").otherwise(digits)
    ).otherwise(code)


def _normalize_text(text: Column) -> Column:
    return F.translate(F.trim(text), FULL_WIDTH_DIGITS, "0123456789")
