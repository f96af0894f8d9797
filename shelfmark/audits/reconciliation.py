"""Reconciliation checks between the conformed ``feed`` rows and the ``stored`` prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.periods import calendar_days, in_own_file
from shelfmark.functions.prices import to_null_safe_cents
from shelfmark.operators.grouping import aggregate
from shelfmark.operators.joins import skew_safe_join
from shelfmark.operators.keys import filter_new_keys
from shelfmark.operators.load_log import read_high_water_mark, count_rows_per_date
from shelfmark.operators.spans import merge_spans
from shelfmark.schema import DEFAULT_START, JOIN_KEY, KEY
from shelfmark.session import union_all
from shelfmark.sources.conform import filter_complete_keys, filter_valid_rows


def dropped_corrections(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Find feed prices that first-write-wins silently drops because their key is stored with a different price."""
    incoming = filter_valid_rows(feed).select(
        "file_month", *KEY, F.col("price").alias("feed_price")
    )
    feed_price = F.col("feed_price")
    stored_price = F.col("kept_price")
    return (
        skew_safe_join(
            incoming, stored.withColumnRenamed("price", "kept_price"), JOIN_KEY
        )
        .filter(~feed_price.eqNullSafe(stored_price))
        .distinct()
        .select(
            "file_month",
            *KEY,
            feed_price,
            stored_price,
            (feed_price - stored_price).alias("difference"),
        )
    )


def rows_missed_by_catch_up(
    feed: DataFrame, stored: DataFrame, mark: date
) -> DataFrame:
    """Find missing keys that need a backfill: dated before the high-water mark, or only in another month's file."""
    feed_keys = (
        filter_complete_keys(feed)
        .groupBy(*KEY)
        .agg(
            F.min("file_month").alias("first_file"),
            F.bool_or(in_own_file()).alias("in_own_file"),
        )
    )
    is_before_mark = F.col("date") < mark
    reason = F.when(is_before_mark, "before_mark").otherwise("wrong_file")
    missed_keys = feed_keys.filter(is_before_mark | ~F.col("in_own_file"))
    return filter_new_keys(missed_keys, stored).select(
        *KEY, reason.alias("reason"), "first_file"
    )


def reconcile(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the keys per date that are feed-only, store-only, or on both sides with matching or differing prices.

    A single aggregation by key over the union of both sides replaces a deduplication and a full outer join.
    """
    combined = union_all(
        [
            filter_valid_rows(feed).select(*KEY, to_null_safe_cents().alias("offered")),
            stored.select(*KEY, to_null_safe_cents().alias("kept")),
        ]
    )
    prices_by_key = aggregate(
        combined,
        KEY,
        F.min("offered").alias("lowest"),
        F.max("offered").alias("highest"),
        F.max("kept").alias("kept"),
    )
    prices_match = (F.col("lowest") == F.col("kept")) & (
        F.col("highest") == F.col("kept")
    )
    return prices_by_key.groupBy("date").agg(
        F.count_if(F.col("kept").isNull()).alias("feed_only"),
        F.count_if(F.col("lowest").isNull()).alias("store_only"),
        F.count_if(prices_match).alias("matching"),
        F.count_if(~prices_match).alias("differing"),
        (F.count_if(prices_match) == F.count("*")).alias("in_sync"),
    )


def coverage_gaps(
    feed: DataFrame, stored: DataFrame, log: DataFrame, start: date = DEFAULT_START
) -> DataFrame:
    """Find gaps in stored dates from ``start`` through the high-water mark, and count the feed keys in each gap."""
    missing_dates = calendar_days(
        log.sparkSession, start, read_high_water_mark(log, start)
    ).join(stored.select("date").distinct(), "date", "left_anti")
    # Broadcast the missing dates (at most one row per day) to filter the feed before it is shuffled.
    gap_keys = (
        filter_complete_keys(feed)
        .join(F.broadcast(missing_dates), "date", "left_semi")
        .select(*KEY)
        .distinct()
    )
    daily_spans = (
        missing_dates.join(
            count_rows_per_date(gap_keys, "recoverable_keys"), "date", "left"
        )
        .join(log, F.col("date") == F.col("processed_date"), "left")
        .select(
            F.col("date").alias("first_date"),
            F.col("date").alias("last_date"),
            F.zeroifnull("recoverable_keys").alias("recoverable_keys"),
            F.col("processed_date").isNotNull().cast("int").alias("logged_days"),
        )
    )
    return merge_spans(
        daily_spans, group=(), max_step=1, totals=["recoverable_keys", "logged_days"]
    ).select(
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1).alias("day_count"),
        "recoverable_keys",
        F.col("logged_days").cast("int"),
    )
