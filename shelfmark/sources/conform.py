"""Binding published columns to the price schema.

Publishers rename columns and change their types between months, but keep their order. So the four columns are
bound by position, and each is converted according to the type it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.convert import to_code, to_date, to_price
from shelfmark.functions.prices import has_null_key
from shelfmark.schema import RAW_TYPES


def conform(published: DataFrame, origin: Sequence[str] = ()) -> DataFrame:
    """Convert every row to ``date, premise_code, item_code, price``, keeping the ``origin`` columns as they are.

    A value that cannot be converted becomes null and sets ``bad_date``, ``bad_code`` or ``bad_price``. The values as
    published stay available as text in the ``raw_`` columns, which cost nothing unless they are selected.
    """
    fields = [field for field in published.schema if field.name not in origin]
    if len(fields) != len(RAW_TYPES):
        raise ValueError(
            f"expected four columns, found {[field.name for field in fields]}"
        )
    raw = [F.col("`" + field.name.replace("`", "``") + "`") for field in fields]
    converters = zip((to_date, to_code, to_code, to_price), raw, fields, strict=True)
    day, premise, item, price = (
        convert(column, field.dataType) for convert, column, field in converters
    )
    raw_date, raw_premise, raw_item, raw_price = (
        column.cast("string") for column in raw
    )
    return published.select(
        *origin,
        day.value.alias("date"),
        premise.value.alias("premise_code"),
        item.value.alias("item_code"),
        price.value.alias("price"),
        day.invalid.alias("bad_date"),
        price.invalid.alias("bad_price"),
        (premise.invalid | item.invalid).alias("bad_code"),
        raw_date.alias("raw_date"),
        F.when(premise.invalid, raw_premise)
        .otherwise(premise.value)
        .alias("raw_premise"),
        F.when(item.invalid, raw_item).otherwise(item.value).alias("raw_item"),
        raw_price.alias("raw_price"),
    )


def filter_complete_keys(rows: DataFrame) -> DataFrame:
    """The rows whose key is complete."""
    return rows.filter(~has_null_key())


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    """The conformed rows that the price table could take: a complete key, and a valid or null price."""
    return rows.filter(~has_null_key() & ~F.col("bad_price"))
