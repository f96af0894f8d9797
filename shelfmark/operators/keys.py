"""Deduplication and primary key checks.

Every aggregation here partially aggregates a hot key's duplicates before the shuffle and keeps a fixed amount of
state per group. A key that makes up a third of a large file thus reaches its reducer as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.errors import VerificationFailed
from shelfmark.functions.periods import truncate_to_month
from shelfmark.functions.prices import (
    NULL_PRICE_SENTINEL,
    to_null_safe_cents,
    has_null_key,
    prices_differ,
)
from shelfmark.operators.grouping import aggregate
from shelfmark.operators.joins import skew_safe_join
from shelfmark.schema import JOIN_KEY, KEY

# Validation statuses for an incoming key. Only VALID keys can be inserted into a keyed table.
VALID = "valid"
NULL_KEY = "null_key"
INVALID_PRICE = "invalid_price"
CONFLICT = "conflict"

# Larger than the difference between any two prices in cents.
_FILE_STRIDE = 10 * NULL_PRICE_SENTINEL


def distinct_rows(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by key, price and the ``within`` columns, counting occurrences in ``copies``."""
    return aggregate(rows, [*within, *KEY, "price"], F.count("*").alias("copies"))


def filter_new_keys(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``stored``. Prices are ignored, and keys containing a null never match."""
    return rows.join(stored.select(*KEY), JOIN_KEY, "left_anti").select(rows.columns)


def flag_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Add an ``is_stored`` flag to each row. Keys in ``stored`` must be unique."""
    stored_keys = stored.select(*KEY, F.lit(True).alias("is_stored"))
    return rows.join(stored_keys, JOIN_KEY, "left").withColumn(
        "is_stored", F.col("is_stored").isNotNull()
    )


def new_rows(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct rows of a conformed feed whose key is not in ``stored``, excluding invalid prices.

    Most keys are usually stored already, so the anti join runs first and only its output is shuffled again.
    """
    candidates = feed.filter(~F.col("bad_price")).select(*KEY, "price")
    return (
        skew_safe_join(candidates, stored.select(*KEY), JOIN_KEY, "left_anti")
        .select(*KEY, "price")
        .distinct()
    )


def summarize_keys_per_file(
    rows: DataFrame, source_columns: Sequence[str] = ("file_month",)
) -> DataFrame:
    """Compute ``row_count``, ``invalid_rows`` and whether the valid prices conflict (``rivals``) per file and key.

    ``source_columns`` identify the file. Rows are partitioned by the key alone, which a window by key can reuse.
    """
    return aggregate(
        rows,
        [*source_columns, *KEY],
        F.count("*").alias("row_count"),
        F.count_if("bad_price").alias("invalid_rows"),
        prices_differ(among=~F.col("bad_price")).alias("rivals"),
        together=JOIN_KEY,
    )


def resolve_key_candidates(
    rows: DataFrame, rank: Column, source_columns: Sequence[str] = ("file_month",)
) -> DataFrame:
    """Return one row per key, taken from the file with the lowest ``rank`` that contains the key.

    The row has that file's ``source_columns``, ``price`` and ``verdict``; other files are ignored. A single
    aggregation thus finds what loading the files sequentially would insert or reject.

    Each file's prices are offset into a disjoint range, so the min and max over all rows of a key give the min and
    max within the selected file. Grouping by the key alone also leaves the result partitioned for a join with the
    price table, which avoids a second shuffle of the feed.
    """
    offset = F.col("band")
    cents = F.col("cents")
    min_offset = F.min("band")
    offset_rows = rows.withColumns(
        {"band": rank.cast("bigint") * _FILE_STRIDE, "cents": to_null_safe_cents()}
    )
    candidates = offset_rows.groupBy(JOIN_KEY).agg(
        *(F.min_by(column, offset).alias(column) for column in source_columns),
        F.min_by("price", offset + cents).alias("price"),
        (F.min(F.when(F.col("bad_price"), offset)) == min_offset).alias("invalid"),
        (
            F.min(cents + offset) - min_offset != F.max(cents - offset) + min_offset
        ).alias("rivals"),
    )
    return candidates.select(
        *source_columns,
        *KEY,
        "price",
        verdict(F.col("invalid"), F.col("rivals")).alias("verdict"),
    )


def first_offers(rows: DataFrame) -> DataFrame:
    """Return one row per key from its earliest monthly file (first write wins)."""
    return resolve_key_candidates(rows, F.unix_date("file_month"))


def last_offers(rows: DataFrame) -> DataFrame:
    """Return one row per key from its latest monthly file (last write wins)."""
    return resolve_key_candidates(rows, -F.unix_date("file_month"))


def verdict(invalid: Column, rivals: Column) -> Column:
    """Return the first reason a keyed table would reject the key, or ``valid``."""
    return (
        F.when(has_null_key(), NULL_KEY)
        .when(invalid, INVALID_PRICE)
        .when(rivals, CONFLICT)
        .otherwise(VALID)
    )


def key_violations(stored: DataFrame) -> DataFrame:
    """Return a price table's null or duplicate keys. The result is empty if and only if the primary key holds."""
    key_stats = (
        distinct_rows(stored)
        .groupBy(*KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("price_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    violation = (
        F.when(has_null_key(), NULL_KEY)
        .when(F.col("price_count") > 1, CONFLICT)
        .otherwise("repeat")
    )
    return key_stats.filter(has_null_key() | (F.col("row_count") > 1)).select(
        *KEY,
        violation.alias("violation"),
        "row_count",
        "price_count",
        "min_price",
        "max_price",
    )


def validate_primary_key(rows: DataFrame, key_columns: Sequence[str] = KEY) -> None:
    """Raise ``VerificationFailed`` if any key is null or duplicated."""
    violation = (
        rows.groupBy(*key_columns)
        .count()
        .filter(has_null_key(key_columns) | (F.col("count") > 1))
        .first()
    )
    if violation is not None:
        raise VerificationFailed(
            f"the primary key does not hold, for example in {violation.asDict()}"
        )


def collect_months() -> Column:
    """Return an aggregate that collects the distinct months of ``date``, formatted as warehouse partition names."""
    return F.collect_set(truncate_to_month("date")).cast("array<string>")


def get_affected_months(rows: DataFrame) -> list[str]:
    """Return the sorted months of ``date``. The date is part of the key, so no other partition can hold these keys."""
    return sorted(rows.agg(collect_months()).first()[0])
