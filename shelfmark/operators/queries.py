"""Read-only queries that run individual load steps against an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.periods import calendar_days
from shelfmark.operators import keys, load_log
from shelfmark.plans.catch_up import filter_catch_up_rows
from shelfmark.plans.preview import LoadPreview, preview_backfill, preview_catch_up
from shelfmark.replay import NOW, TODAY
from shelfmark.schema import PRICES
from shelfmark.sources.export import KEYLESS_PRICE, LOG_WRITES, Export


def distinct_feed_rows(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each file's distinct conformed rows with their occurrence counts, excluding invalid prices."""
    return keys.distinct_rows(
        Export(spark, export_dir).feed().filter(~F.col("bad_price")),
        within=["file_month"],
    )


def new_key_rows(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the distinct rows across the feed whose key is not stored yet."""
    export = Export(spark, export_dir)
    return keys.new_rows(export.feed(), export.prices())


def primary_key_violations(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the null or duplicate keys in the keyless table."""
    return keys.key_violations(Export(spark, export_dir).read(KEYLESS_PRICE))


def anti_join_new_keys(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return one row per new key, with its earliest file and the validation status that a load would assign."""
    export = Export(spark, export_dir)
    return keys.filter_new_keys(keys.first_offers(export.feed()), export.prices()).drop(
        "price"
    )


def filter_day(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the catch-up input: rows dated from the high-water mark through today, in their own month's file."""
    export = Export(spark, export_dir)
    return filter_catch_up_rows(
        export.feed(), load_log.read_high_water_mark(export.log()), TODAY
    ).select(PRICES.columns)


def distinct_dates(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the distinct dates in each file."""
    return load_log.get_file_dates(Export(spark, export_dir).feed())


def high_water_mark(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the high-water mark before and after the pending log writes are applied."""
    export = Export(spark, export_dir)
    combined_log = export.log().unionByName(
        export.read(LOG_WRITES), allowMissingColumns=True
    )
    return combined_log.agg(
        load_log.mark(
            F.when(F.col("write_id").isNull(), F.col("processed_date"))
        ).alias("mark"),
        load_log.mark().alias("mark_after_writes"),
    )


def count_loaded_per_file(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count the rows that a backfill through today would load per file, and flag whether it would be accepted."""
    preview = _preview_export_backfill(Export(spark, export_dir))
    files = preview.read.select("file_month").distinct()
    counts = files.join(
        load_log.count_rows_per_file(preview.inserted), "file_month", "left"
    ).fillna(0)
    return counts.withColumn("accepted", F.lit(preview.accepted))


def count_loaded_per_day(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count the rows that a catch-up would load per day, and flag whether it would be accepted."""
    export = Export(spark, export_dir)
    preview = _preview_export_catch_up(export)
    days = calendar_days(spark, load_log.read_high_water_mark(export.log()), TODAY)
    counts = days.join(
        load_log.count_rows_per_date(preview.inserted, "records_loaded"), "date", "left"
    ).fillna(0)
    return counts.withColumn("accepted", F.lit(preview.accepted))


def total_loaded(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count all rows that a backfill through today would load. The log repeats file counts, so it cannot be summed."""
    preview = _preview_export_backfill(Export(spark, export_dir))
    return preview.inserted.agg(
        F.count("*").alias("total_loaded"), F.lit(preview.accepted).alias("accepted")
    )


def build_log_rows(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the log entries that a backfill through today would write; empty if it would be rejected."""
    return _preview_export_backfill(Export(spark, export_dir)).logged


def filter_loggable(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the log entries that a catch-up would write, one per day with new rows; empty if it would be rejected."""
    return _preview_export_catch_up(Export(spark, export_dir)).logged


def _preview_export_backfill(export: Export) -> LoadPreview:
    return preview_backfill(export.feed(), export.prices(), NOW)


def _preview_export_catch_up(export: Export) -> LoadPreview:
    return preview_catch_up(
        export.feed(), export.prices(), NOW, load_log.read_high_water_mark(export.log())
    )
