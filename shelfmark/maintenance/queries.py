"""Maintenance jobs replayed on an export. Each query runs the production job and reads its result back from storage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.audits.warehouse import diff_snapshots, summarise_changes_by_month
from shelfmark.functions.periods import truncate_to_month, year_month
from shelfmark.functions.prices import price_sum
from shelfmark.maintenance import corrections, csv_export, respelling
from shelfmark.maintenance.compaction import compact, get_monthly_file_stats
from shelfmark.maintenance.log import REPAIRED_LOG, apply_log_writes, repair_log
from shelfmark.maintenance.migration import MIGRATED_PRICES, add_primary_key
from shelfmark.maintenance.rewind import rewind
from shelfmark.maintenance.summary import (
    MONTHLY_SUMMARY,
    SUMMARY_GROUP,
    refresh_summary,
)
from shelfmark.operators.keys import VALID, first_offers, filter_new_keys
from shelfmark.operators.load_log import mark
from shelfmark.plans.lenient import load_leniently
from shelfmark.replay import NOW, ReplayEnvironment
from shelfmark.schema import LOAD_LOG, PRICES
from shelfmark.session import union_all
from shelfmark.sources.conform import filter_valid_rows
from shelfmark.sources.export import (
    FEED_TEXT,
    KEYLESS_PRICE,
    LOG_WRITES,
    PRICE_FEED,
    STORED_PRICE,
)

REWIND_TO = date(2022, 9, 15)


def upsert_load_log(spark: SparkSession, export_dir: str) -> DataFrame:
    """Upsert the log writes from multiple runs and return the resulting load log."""
    replay = ReplayEnvironment(spark, export_dir, LOAD_LOG)
    apply_log_writes(replay.export.read(LOG_WRITES), replay.warehouse)
    return replay.warehouse.read(LOAD_LOG)


def repair_load_log(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rebuild the load log from the price table and return it with the action taken for each date."""
    return repair_log(
        ReplayEnvironment(spark, export_dir, STORED_PRICE, LOAD_LOG).warehouse, NOW
    ).read(REPAIRED_LOG)


def merge_corrections(spark: SparkSession, export_dir: str) -> DataFrame:
    """Upsert the publisher's latest prices and return the price table with the action taken for each key."""
    replay = ReplayEnvironment(spark, export_dir, PRICE_FEED, STORED_PRICE)
    return corrections.merge_corrections(replay.feed, replay.warehouse)


def replace_months(spark: SparkSession, export_dir: str) -> DataFrame:
    """Overwrite monthly partitions with their latest file versions and return a change summary per month."""
    replay = ReplayEnvironment(spark, export_dir, STORED_PRICE)
    result = corrections.replace_months(replay.export.versions(), replay.warehouse)
    is_replaced = F.col("month").cast("string").isin(result.replaced)
    changes = summarise_changes_by_month(result.before, result.after)
    return changes.select(
        year_month("month").alias("year_month"),
        is_replaced.alias("replaced"),
        *changes.columns[1:],
    )


def price_change_feed(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the inserts, deletes and updates needed to sync a price table replica after months are overwritten."""
    replay = ReplayEnvironment(spark, export_dir, STORED_PRICE)
    result = corrections.replace_months(replay.export.versions(), replay.warehouse)
    return diff_snapshots(result.before, result.after)


def migrate_keyless_table(spark: SparkSession, export_dir: str) -> DataFrame:
    """Add the primary key to the keyless table and return the result with each key's original row count."""
    return add_primary_key(
        ReplayEnvironment(spark, export_dir, KEYLESS_PRICE).warehouse
    ).read(MIGRATED_PRICES)


def rewind_warehouse(spark: SparkSession, export_dir: str) -> DataFrame:
    """Roll back the prices and load log, and return monthly removed and remaining row counts with the new watermark."""
    warehouse = ReplayEnvironment(spark, export_dir, STORED_PRICE, LOAD_LOG).warehouse
    before = warehouse.snapshot()
    after = rewind(warehouse, REWIND_TO)
    combined_df = union_all(
        snapshot.read(table).withColumn("is_left", F.lit(snapshot is after))
        for snapshot in (before, after)
        for table in (PRICES, LOAD_LOG)
    )
    is_after = F.col("is_left")
    is_price = F.col("processed_date").isNull()
    return (
        combined_df.groupBy(
            truncate_to_month(F.coalesce("date", "processed_date")).alias("year_month")
        )
        .agg(
            (F.count_if(is_price & ~is_after) - F.count_if(is_price & is_after)).alias(
                "rows_removed"
            ),
            F.count_if(is_price & is_after).alias("rows_left"),
            price_sum(F.when(is_after, F.col("price"))).alias("price_sum"),
            (
                F.count_if(~is_price & ~is_after) - F.count_if(~is_price & is_after)
            ).alias("log_rows_removed"),
            F.count_if(~is_price & is_after).alias("log_rows_left"),
        )
        .withColumns(
            {
                "year_month": year_month("year_month"),
                "mark": after.read(LOAD_LOG).agg(mark()).scalar(),
            }
        )
    )


def unify_code_spellings(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the text files, normalize the codes and return the price table with the number of rows merged per key."""
    replay = ReplayEnvironment(spark, export_dir, FEED_TEXT, STORED_PRICE)
    load_leniently(replay.text_feed, replay.warehouse)
    merged_df = respelling.unify_code_spellings(replay.warehouse).read(MIGRATED_PRICES)
    return merged_df.select(
        *PRICES.columns, F.coalesce("copies", F.lit(1)).alias("spellings")
    )


def export_price_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Export the price table to monthly CSV files and return their manifest."""
    replay = ReplayEnvironment(spark, export_dir, STORED_PRICE)
    return csv_export.read_manifest(
        csv_export.export_price_files(replay.warehouse, replay.scratch / "csv")
    )


def refresh_monthly_summary(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load all valid new keys, refresh the summary and return it with the number of rows added per group."""
    replay = ReplayEnvironment(spark, export_dir, STORED_PRICE)
    before_df = refresh_summary(replay.warehouse).read(MONTHLY_SUMMARY)
    with replay.warehouse.draft("load") as txn:
        candidates = filter_new_keys(
            first_offers(filter_valid_rows(replay.export.feed())), txn.base.read(PRICES)
        )
        txn.append(PRICES, candidates.filter(F.col("verdict") == VALID))
        txn.commit()
    after_df = refresh_summary(replay.warehouse).read(MONTHLY_SUMMARY)
    previous_counts = before_df.select(
        *SUMMARY_GROUP, F.col("row_count").alias("rows_before")
    )
    return after_df.join(previous_counts, SUMMARY_GROUP, "left").select(
        year_month("month_start").alias("year_month"),
        *after_df.columns[1:],
        (F.col("row_count") - F.zeroifnull("rows_before")).alias("rows_added"),
    )
