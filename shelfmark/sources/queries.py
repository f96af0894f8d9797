"""Queries that read the monthly files of an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.periods import truncate_to_month, year_month
from shelfmark.replay import TODAY, ReplayEnvironment
from shelfmark.schema import DEFAULT_START, PRICES
from shelfmark.sources.conform import conform
from shelfmark.sources.export import FEED_TEXT, PRICE_FEED, Export
from shelfmark.sources.feed import ORIGIN_COLUMNS, find_files, read_files


def scan_drifting_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's typed and text files as one table, with each row's source file and a ``castable`` flag."""
    replay = ReplayEnvironment(spark, folder, PRICE_FEED, FEED_TEXT)
    castable = ~(F.col("bad_date") | F.col("bad_code") | F.col("bad_price"))
    df = read_files(spark, find_files(replay.feed.folder))
    return df.select("file_url", *PRICES.columns, castable.alias("castable"))


def scan_month_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conformed rows that a backfill through today reads, with their source file name and month."""
    return (
        ReplayEnvironment(spark, folder, PRICE_FEED)
        .feed.read(DEFAULT_START, TODAY)
        .select(*ORIGIN_COLUMNS, *PRICES.columns)
    )


def scan_missing_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the backfill months that have no file. ``stray_rows`` counts each month's rows found in other files."""
    feed = ReplayEnvironment(spark, folder, PRICE_FEED).feed
    monthly_counts_df = (
        feed.read().groupBy(truncate_to_month("date").alias("file_month")).count()
    )
    return (
        feed.expected_files(DEFAULT_START, TODAY)
        .filter(~F.col("present"))
        .join(monthly_counts_df, "file_month", "left")
        .select(
            year_month("file_month").alias("year_month"),
            "file_url",
            F.zeroifnull("count").alias("stray_rows"),
        )
    )


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Map text rows to the price schema by position, including their raw values and conversion error flags."""
    return conform(Export(spark, folder).read(FEED_TEXT), ["file_month"]).drop(
        "bad_code"
    )
