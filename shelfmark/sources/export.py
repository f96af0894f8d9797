"""Read an export: a folder with one Parquet table each for the feed files, the stored prices and the load log.

Reports read an export directly. Loads are replayed against it through :mod:`shelfmark.replay`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmark.schema import (
    DOWNLOADED_FILE,
    LOAD_LOG,
    PRICES,
    TEXT_FILE,
    TYPED_FILE,
    VERSION_COLUMNS,
    Table,
)
from shelfmark.sources.conform import conform

PRICE_FEED = Table("price_feed", {"file_month": "date", **TYPED_FILE.types})
FEED_VERSIONS = Table("feed_versions", DOWNLOADED_FILE.types)
FEED_TEXT = Table("feed_text", {"file_month": "date", **TEXT_FILE.types})
STORED_PRICE = Table("stored_price", PRICES.types)
KEYLESS_PRICE = Table("keyless_price", PRICES.types)
LOG_WRITES = Table("log_writes", {"write_id": "bigint", **LOAD_LOG.types})


@dataclass(frozen=True)
class Export:
    """Reader for the tables in one export folder."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        """Read a table exactly as it was exported."""
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    def feed(self) -> DataFrame:
        """Return the conformed rows of all monthly files, with their ``file_month``."""
        return conform(self.read(PRICE_FEED), ["file_month"])

    def versions(self) -> DataFrame:
        """Return the conformed rows of all downloads, with their ``fetched_at`` and ``file_month``."""
        return conform(self.read(FEED_VERSIONS), VERSION_COLUMNS)

    def prices(self) -> DataFrame:
        """Read the keyed price table."""
        return self.read(STORED_PRICE)

    def log(self) -> DataFrame:
        """Read the price table's load log."""
        return self.read(LOAD_LOG)
