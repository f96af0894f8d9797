"""Apply the corrections and deletions that first-write-wins loads ignore."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.periods import in_own_file
from shelfmark.operators.keys import (
    CONFLICT,
    VALID,
    first_offers,
    last_offers,
    get_affected_months,
    filter_new_keys,
)
from shelfmark.plans.publishing import LOADED_PRICES
from shelfmark.schema import (
    JOIN_KEY,
    KEY,
    KEY_TYPES,
    PRICES,
    VERSION_COLUMNS,
    PRICES_WITH_OPTIONAL_COLUMNS,
    Table,
)
from shelfmark.sources.conform import filter_valid_rows
from shelfmark.sources.feed import MonthlyFeed
from shelfmark.storage.warehouse import Snapshot, Warehouse, retry_on_conflict

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# Keys quarantined by the latest merge of their month, each with the file that contains the conflicting prices.
MERGE_QUARANTINE = Table(
    "merge_quarantine", {"file_month": "date", **KEY_TYPES}, dated_by="date"
)


@dataclass(frozen=True)
class ReplacementResult:
    """Snapshots before and after a replacement, the replaced months, and the rejection reasons for the others."""

    before: Snapshot
    after: Snapshot
    replaced: list[str]
    refused: dict[str, list[str]]


@retry_on_conflict
def merge_corrections(
    feed: MonthlyFeed,
    warehouse: Warehouse,
    start: date = date.min,
    end: date = date.max,
) -> DataFrame:
    """Upsert the feed into the keyed table, taking each key's price from the latest file that contains it.

    Rows with a null key column or an invalid price are ignored, and nothing is deleted. A key with conflicting prices
    in its latest file is quarantined and left unchanged. Only months with an updated price are rewritten.

    Returns the merged table with the ``action`` taken for each key.
    """
    feed_rows = feed.read(start, end)
    months = get_affected_months(feed_rows)
    with warehouse.draft("merge_corrections") as draft:
        changes = _find_merge_changes(
            last_offers(filter_valid_rows(feed_rows)), draft.consult(PRICES, months)
        )
        folders_by_action = draft.stage_routed(LOADED_PRICES, changes, "action")
        upsert_folders = {
            action: folders_by_action.get(action, {}) for action in (INSERTED, UPDATED)
        }
        if updated := upsert_folders[UPDATED]:
            unchanged_rows = filter_new_keys(
                draft.base.read(PRICES_WITH_OPTIONAL_COLUMNS, updated),
                warehouse.read_folders(PRICES, updated),
            )
            draft.replace(PRICES_WITH_OPTIONAL_COLUMNS, unchanged_rows, months=updated)
        unchanged_folders = draft.folders(PRICES)
        for folders in upsert_folders.values():
            draft.attach(PRICES, folders)
        draft.swap(MERGE_QUARANTINE, folders_by_action.get(CONFLICT, {}), months)
        draft.publish()
    return warehouse.read_routes(
        PRICES, {KEPT: unchanged_folders, **upsert_folders}, "action"
    )


@retry_on_conflict
def replace_months(versions: DataFrame, warehouse: Warehouse) -> ReplacementResult:
    """Overwrite each month partition with the latest download of its monthly file.

    Rows dated outside the file's month are ignored. A month is left unchanged if its latest version has no remaining
    rows, violates the primary key, or has an invalid price. This does not block the other months.
    """
    latest_versions = versions.groupBy("file_month").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    # One row per calendar month is small enough to broadcast, which drops older versions before any shuffle.
    latest_rows = versions.filter(in_own_file()).join(
        F.broadcast(latest_versions), list(VERSION_COLUMNS), "left_semi"
    )
    with warehouse.draft("replace_months") as draft:
        folders_by_status = draft.stage_routed(
            PRICES, first_offers(latest_rows), "verdict"
        )
        valid_folders = folders_by_status.pop(VALID, {})
        rejected = {
            month: [
                reason
                for reason in folders_by_status
                if month in folders_by_status[reason]
            ]
            for month in set().union(*folders_by_status.values())
        }
        accepted = {
            month: folders
            for month, folders in valid_folders.items()
            if month not in rejected
        }
        draft.swap(PRICES, accepted, months=accepted)
        return ReplacementResult(
            draft.base,
            draft.publish() if accepted else draft.base,
            sorted(accepted),
            rejected,
        )


def _find_merge_changes(source: DataFrame, target: DataFrame) -> DataFrame:
    """Label source rows with their merge ``action``, dropping valid rows that match the stored price."""
    existing_prices = target.select(
        *KEY, F.col("price").alias("kept_price"), F.lit(True).alias("is_stored")
    )
    action = (
        F.when(F.col("verdict") != VALID, CONFLICT)
        .when(F.col("is_stored").isNull(), INSERTED)
        .when(~F.col("price").eqNullSafe(F.col("kept_price")), UPDATED)
    )
    return (
        source.join(existing_prices, JOIN_KEY, "left")
        .withColumn("action", action)
        .filter(F.col("action").isNotNull())
    )
