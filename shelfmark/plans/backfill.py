"""Backfill: load every monthly file in a range."""

from __future__ import annotations

from datetime import date, datetime

from shelfmark.functions.periods import resolve_run_time
from shelfmark.operators.keys import get_affected_months
from shelfmark.operators.load_log import get_file_dates
from shelfmark.plans.publishing import (
    BACKFILLED_DATES,
    LoadResult,
    StagedLoad,
    run_load,
    stage_new_keys,
)
from shelfmark.schema import DEFAULT_START, PRICES
from shelfmark.sources.feed import MonthlyFeed, read_files
from shelfmark.storage.warehouse import Draft, Warehouse


def backfill(
    feed: MonthlyFeed,
    warehouse: Warehouse,
    start: date = DEFAULT_START,
    end: date | None = None,
    now: datetime | None = None,
) -> LoadResult:
    """Load the files from the month of ``start`` through ``end`` (by default today), skipping missing months.

    First write wins: a stored key keeps its price, and a key in several files takes the oldest file's price.
    Rows are loaded regardless of date, so this recovers the late-arriving and misfiled rows that a catch-up misses.
    Every date in a file is logged with the total number of rows inserted from that file.

    Raises :class:`~shelfmark.errors.LoadRefused`, and changes nothing, if a row to insert has a null in its key
    or an invalid price, or if a new key has conflicting prices in its file.
    """
    now = resolve_run_time(now)
    return run_load(
        warehouse,
        "backfill",
        lambda draft: stage_backfill(draft, feed, start, end or now.date(), now),
    )


def stage_backfill(
    draft: Draft, feed: MonthlyFeed, start: date, end: date, now: datetime
) -> StagedLoad:
    """Validate and stage a backfill's new rows, using a single plan for all months."""
    files = feed.files(start, end)
    rows = read_files(feed.spark, files)
    # This pass reads only the date column. It is used for the log and to find partitions that may hold matching keys.
    staged_dates = draft.stage(BACKFILLED_DATES, get_file_dates(rows))
    months = get_affected_months(
        draft.warehouse.read_folders(BACKFILLED_DATES, staged_dates)
    )
    return stage_new_keys(
        draft,
        feed,
        files,
        rows,
        draft.base.read(PRICES, months),
        months,
        now,
        staged_dates,
    )
