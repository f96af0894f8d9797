"""Audits of the published feed files, independent of the stored data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.convert import (
    DATE_PATTERN,
    PRICE_PATTERN,
    parse_date,
    parse_price,
    to_price,
)
from shelfmark.functions.periods import year_month
from shelfmark.functions.prices import has_null_key, sum_where
from shelfmark.schema import KEY
from shelfmark.sources.feed import MonthlyFeed


def build_month_manifest(feed: MonthlyFeed, start: date, end: date) -> DataFrame:
    """List the files a backfill expects for a date range, whether each has rows, and the dates it contains."""
    file_stats = (
        feed.read(start, end)
        .groupBy("file_month", "date")
        .count()
        .groupBy("file_month")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("date").alias("date_count"),
            F.sort_array(F.collect_list("date")).cast("array<string>").alias("dates"),
        )
    )
    return (
        feed.expected_files(start, end)
        .join(file_stats, "file_month", "left")
        .select(
            year_month("file_month").alias("year_month"),
            "file_url",
            F.col("row_count").isNotNull().alias("found"),
            F.zeroifnull("row_count").alias("row_count"),
            F.zeroifnull("date_count").alias("date_count"),
            F.concat_ws(",", "dates").alias("dates"),
        )
    )


def profile_files(raw_feed: DataFrame) -> DataFrame:
    """Compute data quality metrics for each monthly file from its raw values, without rounding or casting them."""
    day, price = F.col("date"), F.col("price")
    is_invalid_price = to_price(price, raw_feed.schema["price"].dataType).invalid
    quality_checks = {
        "null_key_rows": has_null_key(),
        "null_price_rows": price.isNull(),
        "invalid_price_rows": is_invalid_price,
        "nonpositive_price_rows": ~is_invalid_price & (price <= 0),
        "earlier_rows": day < F.col("file_month"),
        "later_rows": day > F.last_day("file_month"),
    }
    return (
        raw_feed.groupBy("file_month", *KEY, "price")
        .count()
        .groupBy("file_month")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            *(
                sum_where(condition, "count").alias(name)
                for name, condition in quality_checks.items()
            ),
            F.count_distinct("premise_code").alias("premise_count"),
            F.count_distinct("item_code").alias("item_count"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )
    )


def find_cast_failures(
    text_feed: DataFrame, date_column: str = "day_text", price_column: str = "amount"
) -> DataFrame:
    """Find raw dates and prices in the text files that fail to cast, with the reason and row count for each."""
    raw = F.col("raw_value")
    is_date = F.col("column_name") == date_column
    cast_failed = F.when(is_date, parse_date(raw).isNull()).otherwise(
        parse_price(raw).isNull()
    )
    is_well_formed = F.when(is_date, raw.rlike(DATE_PATTERN)).otherwise(
        raw.rlike(PRICE_PATTERN)
    )
    return (
        text_feed.unpivot(
            "file_month", [date_column, price_column], "column_name", "raw_value"
        )
        .filter(raw.isNotNull() & cast_failed)
        .withColumn(
            "reason", F.when(is_well_formed, "out_of_range").otherwise("malformed")
        )
        .groupBy("file_month", "column_name", "raw_value", "reason")
        .agg(F.count("*").alias("row_count"))
    )
