"""A materialized summary per month and item, refreshed incrementally without a full scan of the price table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.periods import truncate_to_month
from shelfmark.functions.prices import price_sum
from shelfmark.schema import PRICE_TYPE, PRICES, TOTAL_TYPE, Table
from shelfmark.storage.warehouse import Snapshot, Warehouse, retry_on_conflict

MONTHLY_SUMMARY = Table(
    "monthly_summary",
    {
        "month_start": "date",
        "item_code": "string",
        "row_count": "bigint",
        "priced_rows": "bigint",
        "price_sum": TOTAL_TYPE,
        "min_price": PRICE_TYPE,
        "max_price": PRICE_TYPE,
    },
    dated_by="month_start",
)
SUMMARY_GROUP = ["month_start", "item_code"]

# Warehouse property that records the snapshot version the summary was computed from.
SUMMARY_VERSION_KEY = "monthly_summary_version"


def summarise(prices: DataFrame) -> DataFrame:
    """Compute row counts and the sum, minimum and maximum price per month and item."""
    return prices.groupBy(
        truncate_to_month("date").alias("month_start"), "item_code"
    ).agg(
        F.count("*").alias("row_count"),
        F.count("price").alias("priced_rows"),
        price_sum().alias("price_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


@retry_on_conflict
def refresh_summary(warehouse: Warehouse) -> Snapshot:
    """Create the summary, or incrementally apply all changes since the last refresh.

    Appended rows are read once and merged into the existing aggregates. Only months with deleted or updated rows
    are fully recomputed, and unchanged months are skipped. Nothing is written if there are no changes.
    """
    with warehouse.draft("refresh_summary") as txn:
        current = txn.base
        previous = warehouse.snapshot(txn.notes.get(SUMMARY_VERSION_KEY, 0))
        rewritten_months = set(previous.folders_beyond(current, PRICES))
        pending_dirs = current.folders_beyond(previous, PRICES) | current.folders(
            PRICES, rewritten_months
        )
        if current.has(MONTHLY_SUMMARY) and not rewritten_months and not pending_dirs:
            return current
        reusable_summary = current.read(
            MONTHLY_SUMMARY, set(pending_dirs) - rewritten_months
        )
        partial_summaries = reusable_summary.unionByName(
            summarise(warehouse.read_folders(PRICES, pending_dirs))
        )
        txn.replace(
            MONTHLY_SUMMARY,
            _merge_summaries(partial_summaries),
            rewritten_months | set(pending_dirs),
        )
        txn.notes[SUMMARY_VERSION_KEY] = current.version
        return txn.publish()


def _merge_summaries(partial_summaries: DataFrame) -> DataFrame:
    return partial_summaries.groupBy(SUMMARY_GROUP).agg(
        *(
            F.sum(column).alias(column)
            for column in ("row_count", "priced_rows", "price_sum")
        ),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
