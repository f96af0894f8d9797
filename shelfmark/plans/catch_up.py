"""Catch-up: load incrementally from the high-water mark."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.periods import in_own_file, resolve_run_time
from shelfmark.operators.load_log import read_high_water_mark
from shelfmark.plans.publishing import LoadResult, StagedLoad, run_load, stage_new_keys
from shelfmark.schema import DEFAULT_START, LOAD_LOG, PRICES
from shelfmark.sources.feed import MonthlyFeed, read_files
from shelfmark.storage.warehouse import Draft, Warehouse


def catch_up(
    feed: MonthlyFeed,
    warehouse: Warehouse,
    default_start: date = DEFAULT_START,
    now: datetime | None = None,
    look_back_days: int = 0,
) -> LoadResult:
    """Load new keys dated from the high-water mark through today, and log each day with inserted rows.

    The high-water mark is the latest logged date, or ``default_start`` if the log is empty. That date is reprocessed
    because it may have been only partially loaded. Only the files and month partitions in the range are read, so the
    cost scales with the backlog rather than the warehouse size. Late-arriving rows dated before the high-water mark
    are missed unless ``look_back_days`` covers them.

    Raises :class:`~shelfmark.errors.LoadRefused` for the same reasons as a backfill, leaving the warehouse unchanged.
    """
    now = resolve_run_time(now)
    return run_load(
        warehouse,
        "catch_up",
        lambda draft: stage_catch_up(draft, feed, default_start, now, look_back_days),
    )


def stage_catch_up(
    draft: Draft,
    feed: MonthlyFeed,
    default_start: date,
    now: datetime,
    look_back_days: int = 0,
) -> StagedLoad:
    """Validate and stage a catch-up's new rows, using a single plan for all days."""
    if look_back_days < 0:
        raise ValueError("a catch-up cannot start after the mark")
    look_back = timedelta(days=look_back_days)
    start = (
        read_high_water_mark(draft.base.read(LOAD_LOG), default_start + look_back)
        - look_back
    )
    today = now.date()
    files = feed.files(start, today) if start <= today else []
    months = [str(file.month) for file in files]
    rows = filter_catch_up_rows(read_files(feed.spark, files), start, today)
    stored = draft.base.read(PRICES, months).filter(F.col("date").between(start, today))
    return stage_new_keys(draft, feed, files, rows, stored, months, now)


def filter_catch_up_rows(rows: DataFrame, start: date, end: date) -> DataFrame:
    """Return the rows dated from ``start`` to ``end`` (inclusive) whose date falls in their file's month.

    Null dates are excluded. An unparseable date might be in range, so its row is kept and fails the run's validation.
    """
    return rows.filter(
        (F.col("date").between(start, end) & in_own_file()) | F.col("bad_date")
    )
