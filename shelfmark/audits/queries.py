"""Entry points that run the audits on an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.audits import (
    before_load,
    feed_files,
    reconciliation,
    stored_prices,
    versions,
)
from shelfmark.operators.load_log import read_high_water_mark
from shelfmark.replay import TODAY, ReplayEnvironment
from shelfmark.schema import DEFAULT_START
from shelfmark.sources.export import FEED_TEXT, PRICE_FEED, Export


def month_manifest(spark: SparkSession, export_dir: str) -> DataFrame:
    """List the monthly files a backfill expects, whether each exists, and the dates it contains."""
    return feed_files.build_month_manifest(
        ReplayEnvironment(spark, export_dir, PRICE_FEED).feed, DEFAULT_START, TODAY
    )


def feed_file_profile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute data quality metrics for each monthly file."""
    return feed_files.profile_files(Export(spark, export_dir).read(PRICE_FEED))


def cast_failure_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find raw values in the text files that cannot be cast to their column's type."""
    return feed_files.find_cast_failures(Export(spark, export_dir).read(FEED_TEXT))


def backfill_blockers(spark: SparkSession, export_dir: str) -> DataFrame:
    """List every key that would cause a full backfill to fail."""
    export = Export(spark, export_dir)
    return before_load.backfill_blockers(export.feed(), export.prices())


def feed_row_fates(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count each file's rows by load outcome: either new or the reason they would be skipped."""
    export = Export(spark, export_dir)
    return before_load.row_fates(export.feed(), export.prices())


def catch_up_plan(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the catch-up load and report the result for each day."""
    export = Export(spark, export_dir)
    return before_load.catch_up_plan(
        export.feed(), export.prices(), read_high_water_mark(export.log()), TODAY
    )


def incoming_price_jumps(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find new prices that are at least three times, or at most a third of, the last stored price of their series."""
    export = Export(spark, export_dir)
    return before_load.incoming_price_jumps(export.feed(), export.prices())


def dropped_corrections(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find feed prices that loads drop because their key is already stored with a different price."""
    export = Export(spark, export_dir)
    return reconciliation.dropped_corrections(export.feed(), export.prices())


def rows_missed_by_catch_up(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find feed keys that a catch-up will never load."""
    export = Export(spark, export_dir)
    return reconciliation.rows_missed_by_catch_up(
        export.feed(), export.prices(), read_high_water_mark(export.log())
    )


def reconcile_feed_with_store(spark: SparkSession, export_dir: str) -> DataFrame:
    """Reconcile the feed with the price table by date, in both directions."""
    export = Export(spark, export_dir)
    return reconciliation.reconcile(export.feed(), export.prices())


def coverage_gaps(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find date ranges up to the high-water mark with no stored prices, and count keys recoverable from the feed."""
    export = Export(spark, export_dir)
    return reconciliation.coverage_gaps(export.feed(), export.prices(), export.log())


def audit_load_log(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compare the load log with the price table's row count for each date."""
    export = Export(spark, export_dir)
    return stored_prices.audit_log(export.prices(), export.log())


def daily_volume_alerts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count stored rows per day and flag large deviations from the baseline for that weekday."""
    return stored_prices.daily_volume_alerts(Export(spark, export_dir).prices())


def premise_freshness(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report each premise's lag behind the high-water mark and its longest reporting gap."""
    export = Export(spark, export_dir)
    return stored_prices.premise_freshness(
        export.prices(), read_high_water_mark(export.log())
    )


def price_outliers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find stored prices that are outliers for their item and month."""
    return stored_prices.price_outliers(Export(spark, export_dir).prices())


def feed_version_changes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count the changes between each downloaded version of a file and the previous one."""
    return versions.count_version_changes(Export(spark, export_dir).versions())


def price_revision_history(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write each price's validity intervals across file versions to a table and read it back."""
    replay = ReplayEnvironment(spark, export_dir)
    return versions.store_revision_history(
        replay.export.versions(), replay.warehouse
    ).read(versions.REVISION_HISTORY)


def late_arrival_profile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Profile how many days late keys arrive, to size the lookback window a catch-up would need."""
    return versions.profile_late_arrivals(Export(spark, export_dir).versions())
