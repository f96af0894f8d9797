"""Dry runs that apply a load's rules to preview its inserts and log entries without changing the warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.keys import VALID, first_offers, filter_new_keys
from shelfmark.operators.load_log import (
    get_file_dates,
    build_catch_up_log,
    build_backfill_log,
)
from shelfmark.plans.catch_up import filter_catch_up_rows
from shelfmark.schema import DEFAULT_START
from shelfmark.storage.scratch import materialize


@dataclass(frozen=True)
class LoadPreview:
    """Dry-run result: the rows ``read``, the file and date of each row ``inserted``, and the entries ``logged``.

    If ``accepted`` is false, ``inserted`` and ``logged`` are empty.
    """

    accepted: bool
    read: DataFrame
    inserted: DataFrame
    logged: DataFrame


def preview_backfill(
    feed: DataFrame, stored: DataFrame, now: datetime, start: date = DEFAULT_START
) -> LoadPreview:
    """Preview a backfill of the conformed ``feed`` rows from the month of ``start`` through today."""
    rows = feed.filter(F.col("file_month").between(start.replace(day=1), now.date()))
    accepted, inserted = _validate_new_keys(rows, stored)
    return LoadPreview(
        accepted,
        rows,
        inserted,
        build_backfill_log(get_file_dates(rows), inserted, now).filter(F.lit(accepted)),
    )


def preview_catch_up(
    feed: DataFrame, stored: DataFrame, now: datetime, high_water_mark: date
) -> LoadPreview:
    """Preview a catch-up of the conformed ``feed`` rows from the high-water mark through today."""
    rows = filter_catch_up_rows(feed, high_water_mark, now.date())
    accepted, inserted = _validate_new_keys(
        rows, stored.filter(F.col("date").between(high_water_mark, now.date()))
    )
    return LoadPreview(accepted, rows, inserted, build_catch_up_log(inserted, now))


def _validate_new_keys(rows: DataFrame, stored: DataFrame) -> tuple[bool, DataFrame]:
    candidates = materialize(
        filter_new_keys(first_offers(rows), stored).select(
            "file_month", "date", "verdict"
        )
    )
    accepted = candidates.filter(F.col("verdict") != VALID).isEmpty()
    return accepted, candidates.filter(F.lit(accepted)).drop("verdict")
