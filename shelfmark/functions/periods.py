"""Helpers for date ranges, monthly file names and run timestamps."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.schema import DEFAULT_PREFIX


def truncate_to_month(day: Column | str = "date") -> Column:
    """Truncate a date to the first of its month. Group by this and format afterwards; it is much cheaper per row."""
    return F.trunc(day, "month")


def year_month(day: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.date_format(day, "yyyy-MM")


def file_name(day: Column | str, prefix: str = DEFAULT_PREFIX) -> Column:
    """Return the monthly file name for a date."""
    return F.concat(F.lit(f"{prefix}_"), year_month(day), F.lit(".parquet"))


def in_own_file() -> Column:
    """Check whether a row's ``date`` falls within its ``file_month``."""
    return truncate_to_month("date") == F.col("file_month")


def day_series(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` through ``end``, or null if the range is reversed."""
    return F.when(start <= end, F.sequence(start, end))


def month_series(start: Column, end: Column) -> Column:
    """Return an array of month start dates from the month of ``start`` through ``end``, or null if there are none."""
    start_month = truncate_to_month(start)
    return F.when(
        start_month <= end, F.sequence(start_month, end, F.expr("INTERVAL 1 MONTH"))
    )


def calendar_days(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per ``date`` in an inclusive range."""
    return _single_row_df(spark).select(
        F.explode(day_series(F.lit(start), F.lit(end))).alias("date")
    )


def calendar_months(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per ``file_month`` in an inclusive range."""
    return _single_row_df(spark).select(
        F.explode(month_series(F.lit(start), F.lit(end))).alias("file_month")
    )


def resolve_run_time(now: datetime | None = None) -> datetime:
    """Return ``now`` or the current time. Resolved once per run so the run date does not change at midnight."""
    return datetime.now() if now is None else now


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session and system time zones."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def _single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)
