"""Write exported rows in the publisher's file layout.

Each file is a folder of part files written in parallel, so no month is bottlenecked on a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame

from shelfmark.schema import VERSION_COLUMNS
from shelfmark.sources.feed import MonthlyFeed
from shelfmark.storage.paths import Location, OwnedFolder


@dataclass(frozen=True)
class Download:
    """One download's folder and its files by month."""

    fetched_at: datetime
    folder: Location
    files: dict[date, Location]


def write_monthly_files(rows: DataFrame, feed: MonthlyFeed) -> None:
    """Write one file per ``file_month`` with the remaining columns. Existing files are never overwritten."""
    with OwnedFolder(feed.folder, "_writing") as temp_folder:
        staging_folder = temp_folder / "files"
        rows.hint("rebalance", "file_month").write.partitionBy("file_month").parquet(
            str(staging_folder)
        )
        _rename_month_files(staging_folder, feed)


def write_downloads(versions_df: DataFrame, target: Location) -> list[Download]:
    """Write a folder per ``fetched_at`` with one feed file per ``file_month``, and return them oldest first."""
    versions_df.hint("rebalance", *VERSION_COLUMNS).write.partitionBy(
        *VERSION_COLUMNS
    ).parquet(str(target))
    downloads = []
    for partition_value, partition_folder in target.partitions("fetched_at").items():
        fetched_at = datetime.fromisoformat(unquote(partition_value))
        feed = MonthlyFeed(
            target.spark, target / f"{fetched_at.year:04d}{fetched_at:%m%dT%H%M%S.%f}"
        )
        feed.folder.make_folder()
        downloads.append(
            Download(
                fetched_at, feed.folder, _rename_month_files(partition_folder, feed)
            )
        )
    return sorted(downloads, key=lambda download: download.fetched_at)


def _rename_month_files(
    staging_folder: Location, feed: MonthlyFeed
) -> dict[date, Location]:
    files = {
        date.fromisoformat(month): file
        for month, file in staging_folder.partitions("file_month").items()
    }
    for month, file in files.items():
        file.rename_to(feed.path_of(month))
    return {month: feed.path_of(month) for month in files}
