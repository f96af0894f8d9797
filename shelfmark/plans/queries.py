"""Load jobs replayed on an export. Each query runs the real job on files and reads the result back from storage."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.audits.warehouse import (
    join_log_with_totals,
    join_prices_with_log,
    compute_version_totals,
)
from shelfmark.cli import parse_arguments, run_command
from shelfmark.errors import LoadRefused
from shelfmark.functions.periods import timestamp_ntz_literal, year_month
from shelfmark.functions.prices import price_sum
from shelfmark.operators.load_log import read_high_water_mark, count_rows_per_date
from shelfmark.plans import lenient
from shelfmark.plans.append import AppendRejectedError, append_file
from shelfmark.plans.backfill import backfill, stage_backfill
from shelfmark.plans.catch_up import catch_up, stage_catch_up
from shelfmark.plans.publishing import LOADED_PRICES, LoadResult, publish
from shelfmark.replay import NOW, TODAY, ReplayEnvironment
from shelfmark.schema import (
    DEFAULT_START,
    LOAD_LOG,
    PRICES,
    SERIES_KEY,
    TOTAL_TYPE,
    VERSION_COLUMNS,
)
from shelfmark.session import create_literal_df, run_concurrently, union_all
from shelfmark.sources.export import (
    FEED_TEXT,
    FEED_VERSIONS,
    KEYLESS_PRICE,
    PRICE_FEED,
    STORED_PRICE,
)
from shelfmark.sources.feed import MonthlyFeed
from shelfmark.sources.layout import write_monthly_files

T = TypeVar("T")

APPENDED_MONTH = date(2022, 2, 1)

logger = logging.getLogger(__name__)


def append_month_keyless(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the keyless table after appending one monthly file as is."""
    replay = ReplayEnvironment(
        spark, export_folder, PRICE_FEED, KEYLESS_PRICE, file_month=APPENDED_MONTH
    )
    _try_load(
        append_file, replay.feed.path_of(APPENDED_MONTH), replay.warehouse, keyed=False
    )
    return replay.warehouse.read(PRICES)


def backfill_prices(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return every price with its log entry after backfilling all months through today."""
    replay = ReplayEnvironment(spark, export_folder, PRICE_FEED, STORED_PRICE, LOAD_LOG)
    _try_load(backfill, replay.feed, replay.warehouse, now=NOW)
    return join_prices_with_log(replay.warehouse.snapshot())


def backfill_first_run(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return per-month load statistics for a backfill into an empty warehouse."""
    replay = ReplayEnvironment(spark, export_folder, PRICE_FEED)
    result = _try_load(backfill, replay.feed, replay.warehouse, now=NOW)
    snapshot = replay.warehouse.snapshot()
    prices_df = snapshot.read(LOADED_PRICES)
    totals_df = prices_df.groupBy("file_month").agg(
        F.count("*").alias("records_loaded"), price_sum().alias("price_sum")
    )
    log_counts_df = (
        snapshot.read(LOAD_LOG).groupBy("file_url").agg(F.count("*").alias("log_rows"))
    )
    return (
        replay.feed.expected_files(DEFAULT_START, TODAY)
        .join(totals_df, "file_month", "left")
        .join(log_counts_df, "file_url", "left")
        .select(
            year_month("file_month").alias("year_month"),
            F.col("present").alias("found"),
            F.zeroifnull("records_loaded").alias("records_loaded"),
            F.zeroifnull("price_sum").cast(TOTAL_TYPE).alias("price_sum"),
            F.zeroifnull("log_rows").alias("log_rows"),
            F.lit(isinstance(result, LoadResult)).alias("accepted"),
            prices_df.agg(F.count("*")).scalar().alias("total_loaded"),
        )
    )


def backfill_rerun(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the log with stored row counts per date after two backfills six months apart."""
    replay = ReplayEnvironment(spark, export_folder, PRICE_FEED, STORED_PRICE, LOAD_LOG)
    for now in (datetime(2022, 12, 20, 12), NOW):
        _try_load(backfill, replay.feed, replay.warehouse, now=now)
    return join_log_with_totals(replay.warehouse.snapshot()).drop("price_sum")


def backfill_from_mirrors(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the log after a backfill through January 2023 from the latest downloads, falling back to the archive."""
    replay = ReplayEnvironment(spark, export_folder, STORED_PRICE, LOAD_LOG)
    versions_df = replay.export.read(FEED_VERSIONS)
    latest_versions_df = versions_df.groupBy("file_month").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    recent_path = replay.scratch / "recent"
    archive_path = replay.scratch / "archive"
    dfs_by_path = {
        recent_path: versions_df.join(
            latest_versions_df, list(VERSION_COLUMNS), "left_semi"
        ).drop("fetched_at"),
        archive_path: replay.export.read(PRICE_FEED),
    }
    run_concurrently(
        spark,
        (
            partial(write_monthly_files, df, MonthlyFeed(spark, path))
            for path, df in dfs_by_path.items()
        ),
    )
    feed = MonthlyFeed(spark, recent_path, mirrors=[archive_path], full_addresses=True)
    _try_load(backfill, feed, replay.warehouse, end=date(2023, 1, 31), now=NOW)
    relative_url = F.replace("file_url", F.lit(f"{replay.scratch.address}/")).alias(
        "file_url"
    )
    log_df = join_log_with_totals(replay.warehouse.snapshot())
    return log_df.select(
        "processed_date", relative_url, "records_loaded", "stored_rows"
    )


def catch_up_prices(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return every price with its log entry after a catch-up from the high-water mark to today."""
    replay = ReplayEnvironment(spark, export_folder, PRICE_FEED, STORED_PRICE, LOAD_LOG)
    _try_load(catch_up, replay.feed, replay.warehouse, now=NOW)
    return join_prices_with_log(replay.warehouse.snapshot())


def catch_up_without_log(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the log with stored totals per date after a catch-up on a warehouse that had prices but no log."""
    replay = ReplayEnvironment(spark, export_folder, PRICE_FEED, STORED_PRICE)
    _try_load(catch_up, replay.feed, replay.warehouse, now=NOW)
    return join_log_with_totals(replay.warehouse.snapshot())


def catch_up_with_look_back(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the log with totals per date after a catch-up with a 21-day lookback window for late-arriving rows."""
    replay = ReplayEnvironment(spark, export_folder, PRICE_FEED, STORED_PRICE, LOAD_LOG)
    _try_load(catch_up, replay.feed, replay.warehouse, now=NOW, look_back_days=21)
    return join_log_with_totals(replay.warehouse.snapshot())


def overlapping_load_runs(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return each date's row counts, key count and log entry after a catch-up commits during a backfill.

    Both start from the same version. The backfill detects the concurrent commit, drops the keys the catch-up stored
    and publishes the rest, so each date's keys are unique and its row count is the sum of the three sources.
    """
    replay = ReplayEnvironment(spark, export_folder, PRICE_FEED, STORED_PRICE, LOAD_LOG)
    feed, warehouse = replay.feed, replay.warehouse
    sources = {"rows_before": warehouse.read(PRICES)}
    with warehouse.draft("backfill") as draft:
        backfill_task = partial(
            _try_load, stage_backfill, draft, feed, DEFAULT_START, TODAY, NOW
        )
        staged, catch_up_result = run_concurrently(
            spark,
            [backfill_task, partial(_try_load, catch_up, feed, warehouse, now=NOW)],
        )
        backfill_result = (
            staged if isinstance(staged, LoadRefused) else publish(draft, staged)
        )
    for name, result in (
        ("catch_up_rows", catch_up_result),
        ("backfill_rows", backfill_result),
    ):
        sources[name] = (
            result.inserted
            if isinstance(result, LoadResult)
            else warehouse.read(PRICES).limit(0)
        )
    snapshot = warehouse.snapshot()
    report_df = (
        snapshot.read(PRICES)
        .groupBy("date")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct(*SERIES_KEY).alias("stored_keys"),
        )
    )
    for name, source_df in sources.items():
        report_df = report_df.join(count_rows_per_date(source_df, name), "date", "left")
    log_df = snapshot.read(LOAD_LOG).withColumnRenamed("processed_date", "date")
    return report_df.join(log_df, "date", "full").fillna(
        0, ["stored_rows", "stored_keys", *sources]
    )


def load_with_quarantine(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the outcome of every row in a lenient load of the text files."""
    replay = ReplayEnvironment(spark, export_folder, FEED_TEXT, STORED_PRICE)
    return lenient.load_leniently(replay.text_feed, replay.warehouse)


def release_quarantine(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return the prices after a lenient load and a quarantine release, tagged with the step that added each row."""
    replay = ReplayEnvironment(spark, export_folder, FEED_TEXT, STORED_PRICE)
    warehouse = replay.warehouse
    initial_snapshot = warehouse.snapshot()
    lenient.load_leniently(replay.text_feed, warehouse)
    loaded_snapshot = warehouse.snapshot()
    lenient.release_quarantine(warehouse)
    folders_by_origin = {
        "stored": initial_snapshot.folders(PRICES),
        "loaded": loaded_snapshot.folders_beyond(initial_snapshot, PRICES),
        "released": warehouse.snapshot().folders_beyond(loaded_snapshot, PRICES),
    }
    return warehouse.read_routes(PRICES, folders_by_origin, "origin")


def _try_load(load: Callable[..., T], *args, **kwargs) -> T | LoadRefused:
    """Run a load, logging and returning any ``LoadRefused`` error so the replay continues as a scheduler would."""
    try:
        return load(*args, **kwargs)
    except LoadRefused as error:
        logger.warning("%s", error)
        return error
