"""Predicates and aggregates over the columns of a price row."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.schema import KEY, TOTAL_TYPE

# One cent above the maximum price. Represents a missing price wherever null must be treated as a value.
NULL_PRICE_SENTINEL = 10**10


def has_null_key(key_columns: Sequence[str] = KEY) -> Column:
    """Check whether any key column is null."""
    return reduce(operator.or_, (F.col(column).isNull() for column in key_columns))


def to_null_safe_cents(price_column: str = "price") -> Column:
    """Convert a price to integer cents, replacing null with a sentinel distinct from every valid price."""
    return F.coalesce(
        (F.col(price_column) * 100).cast("bigint"), F.lit(NULL_PRICE_SENTINEL)
    )


def prices_differ(among: Column | None = None) -> Column:
    """Check whether a group, optionally filtered by ``among``, has multiple distinct prices. Null counts as a value.

    Comparing min and max needs only two values of aggregation state per group, regardless of cardinality.
    """
    cents = (
        to_null_safe_cents() if among is None else F.when(among, to_null_safe_cents())
    )
    return ~F.min(cents).eqNullSafe(F.max(cents))


def price_sum(price_column: Column | str = "price") -> Column:
    """Sum the non-null prices, returning 0 if there are none."""
    return F.coalesce(F.sum(price_column), F.lit(0)).cast(TOTAL_TYPE)


def sum_where(condition: Column, count_column: str) -> Column:
    """Sum a count column over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(count_column))), F.lit(0))
