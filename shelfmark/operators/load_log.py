"""The load log: one row per data date, serving as both the audit trail and the catch-up checkpoint.

Counts are 64-bit here, but the stored ``records_loaded`` column is 32-bit. :func:`write_log` stores a count that
would overflow in ``large_count`` instead, and :func:`read_log` restores it from there.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.periods import file_name, timestamp_ntz_literal
from shelfmark.schema import DEFAULT_START, LOAD_LOG, Table
from shelfmark.storage.warehouse import Draft, Snapshot

MAX_LOGGED_COUNT = 2**31 - 1

# Maps a date column to the URL of the corresponding monthly file.
FileUrlBuilder = Callable[[str], Column]


def read_log(snapshot: Snapshot) -> DataFrame:
    """Read the load log, restoring the full ``records_loaded`` counts as ``bigint``."""
    stored_log = snapshot.read(LOAD_LOG.including("large_count"))
    return stored_log.withColumn(
        "records_loaded", F.coalesce("large_count", "records_loaded")
    ).drop("large_count")


def write_log(draft: Draft, log: DataFrame, table: Table = LOAD_LOG) -> None:
    """Overwrite the load log, storing counts that overflow 32 bits in ``large_count``."""
    count = F.col("records_loaded")
    overflows = count > MAX_LOGGED_COUNT
    encoded_log = log.withColumns(
        {
            "records_loaded": F.when(~overflows, count),
            "large_count": F.when(overflows, count),
        }
    )
    draft.replace(table.including("large_count"), encoded_log)


def add_to_log(draft: Draft, entries: DataFrame) -> None:
    """Upsert one entry per date into the stored log; see :func:`upsert_log`."""
    write_log(draft, upsert_log(read_log(draft.base), entries))


def mark(
    date_column: Column | str = "processed_date", default: date = DEFAULT_START
) -> Column:
    """Return an aggregate for the high-water mark: the latest logged date, or ``default`` if there is none."""
    return F.coalesce(F.max(date_column), F.lit(default))


def read_high_water_mark(log: DataFrame, default: date = DEFAULT_START) -> date:
    """Collect the high-water mark for predicate pushdown. An unreadable log raises rather than counting as empty."""
    return (
        log.coalesce(1).agg(F.least(mark(default=default), F.lit(date.max))).first()[0]
    )


def get_file_dates(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null dates in each file, including dates with no new rows."""
    return (
        rows.filter(F.col("date").isNotNull()).select("file_month", "date").distinct()
    )


def count_rows_per_date(
    prices: DataFrame, count_column: str = "stored_rows"
) -> DataFrame:
    """Count the rows per ``date`` into ``count_column``."""
    return prices.groupBy("date").agg(F.count("*").alias(count_column))


def count_rows_per_file(
    rows: DataFrame, count_column: str = "records_loaded"
) -> DataFrame:
    """Count the rows per ``file_month`` into ``count_column``."""
    return rows.groupBy("file_month").agg(F.count("*").alias(count_column))


def build_catch_up_log(
    inserted: DataFrame, now: datetime, url_builder: FileUrlBuilder = file_name
) -> DataFrame:
    """Build catch-up log entries: one per date with inserted rows, with that date's row count and monthly file."""
    return _to_log_rows(
        count_rows_per_date(inserted, "records_loaded"), now, url_builder("date")
    )


def build_backfill_log(
    file_dates: DataFrame,
    inserted: DataFrame,
    now: datetime,
    url_builder: FileUrlBuilder = file_name,
) -> DataFrame:
    """Build backfill log entries: one per date in any file, with the total number of rows inserted from that file.

    Files are applied oldest first, so a date in several files gets the first file's URL and the last file's count.
    """
    counts_per_date = (
        file_dates.join(count_rows_per_file(inserted), "file_month", "left")
        .groupBy("date")
        .agg(
            F.min("file_month").alias("first_file"),
            F.max_by(F.zeroifnull("records_loaded"), "file_month").alias(
                "records_loaded"
            ),
        )
    )
    return _to_log_rows(counts_per_date, now, url_builder("first_file"))


def compact_log_writes(writes: DataFrame) -> DataFrame:
    """Compact log writes to one per date, equivalent to applying them all in ``write_id`` order."""
    return writes.groupBy("processed_date").agg(
        F.max_by("processed_at", "write_id").alias("processed_at"),
        F.min_by("file_url", "write_id").alias("file_url"),
        F.max_by("records_loaded", "write_id").alias("records_loaded"),
    )


def upsert_log(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert one entry per date, updating the timestamp and count but keeping the logged ``file_url``, even if null."""
    entry = F.struct("processed_at", "file_url", "records_loaded")
    existing = log.select("processed_date", entry.alias("old"))
    updates = entries.select("processed_date", entry.alias("new"))
    earliest = F.coalesce("old", "new")
    latest = F.coalesce("new", "old")
    return existing.join(updates, "processed_date", "full").select(
        "processed_date",
        latest["processed_at"].alias("processed_at"),
        earliest["file_url"].alias("file_url"),
        latest["records_loaded"].alias("records_loaded"),
    )


def _to_log_rows(counts: DataFrame, now: datetime, file_url: Column) -> DataFrame:
    return counts.select(
        F.col("date").alias("processed_date"),
        timestamp_ntz_literal(now).alias("processed_at"),
        file_url.alias("file_url"),
        "records_loaded",
    )
