"""Replay jobs on an export, using an isolated copy of the feed folder and the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.maintenance.importing import import_tables
from shelfmark.schema import LOAD_LOG, Table
from shelfmark.session import run_concurrently
from shelfmark.sources.export import (
    FEED_TEXT,
    FEED_VERSIONS,
    KEYLESS_PRICE,
    PRICE_FEED,
    STORED_PRICE,
    Export,
)
from shelfmark.sources.feed import MonthlyFeed
from shelfmark.sources.layout import Download, write_downloads, write_monthly_files
from shelfmark.storage.paths import Location
from shelfmark.storage.scratch import scratch_folder
from shelfmark.storage.warehouse import Warehouse
from shelfmark.streaming.landing import LandingZone

# Replays use a fixed clock so that results do not depend on the current date.
NOW = datetime(2023, 6, 20, 12)
TODAY = NOW.date()


class ReplayEnvironment:
    """A scratch environment with the given export ``tables`` materialized as monthly files and a warehouse.

    No rows are added or modified. For single-file jobs, ``file_month`` selects the file to write.
    """

    def __init__(
        self,
        spark: SparkSession,
        export_folder: str,
        *tables: Table,
        file_month: date | None = None,
    ):
        self.export = Export(spark, export_folder)
        self.scratch = scratch_folder(spark, "replay")
        self.feed = MonthlyFeed(spark, self.scratch / "files")
        self.text_feed = MonthlyFeed(spark, self.feed.folder, prefix="text")
        self.warehouse = Warehouse(spark, self.scratch / "warehouse")
        self.landing = LandingZone(
            spark, self.scratch / "landing", self.scratch / "checkpoints"
        )
        self._published_from: dict[date, Location] = {}
        table_feeds = ((PRICE_FEED, self.feed), (FEED_TEXT, self.text_feed))
        tasks = [
            partial(self._write_files, table, feed, file_month)
            for table, feed in table_feeds
            if table in tables
        ]
        run_concurrently(spark, [*tasks, partial(self._fill_warehouse, tables)])

    def downloads(self) -> list[Download]:
        """Write the export's downloads to scratch storage, outside the landing zone."""
        return write_downloads(
            self.export.read(FEED_VERSIONS), self.scratch / "downloads"
        )

    def republish(self, download: Download) -> None:
        """Move a download's files to their monthly feed paths, and superseded files back to their download paths."""
        self.feed.folder.make_folder()
        for month, file in download.files.items():
            if month in self._published_from:
                self.feed.path_of(month).rename_to(self._published_from[month])
            file.rename_to(self.feed.path_of(month))
            self._published_from[month] = file

    def land_with_restart(
        self, paths: Sequence[Location], start_query: Callable[[], StreamingQuery]
    ) -> None:
        """Move files to the landing zone in two batches, restarting the streams from their checkpoint in between."""
        self.landing.folder.make_folder()
        midpoint = (len(paths) + 1) // 2
        for batch in (paths[:midpoint], paths[midpoint:]):
            for path in batch:
                path.rename_to(self.landing.folder / path.name)
            start_query().awaitTermination()

    def _write_files(
        self, table: Table, feed: MonthlyFeed, file_month: date | None
    ) -> None:
        df = self.export.read(table)
        write_monthly_files(
            df.filter(F.col("file_month") == file_month) if file_month else df, feed
        )

    def _fill_warehouse(self, tables: Sequence[Table]) -> None:
        prices_df = next(
            (
                self.export.read(table)
                for table in (STORED_PRICE, KEYLESS_PRICE)
                if table in tables
            ),
            None,
        )
        log_df = self.export.log() if LOAD_LOG in tables else None
        if prices_df is not None or log_df is not None:
            import_tables(
                self.warehouse,
                prices_df,
                log_df,
                keyed=KEYLESS_PRICE not in tables,
                verify=False,
            )
