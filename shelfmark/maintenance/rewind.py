"""Roll back loads to a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from shelfmark.operators.keys import get_affected_months
from shelfmark.operators.load_log import read_log, write_log
from shelfmark.schema import LANDED_FILES, PRICES, PRICES_WITH_OPTIONAL_COLUMNS
from shelfmark.storage.warehouse import Snapshot, Warehouse, retry_on_conflict


@retry_on_conflict
def rewind(warehouse: Warehouse, cut_off: date) -> Snapshot:
    """Delete price and load log rows dated after ``cut_off``, so that the next catch-up load resumes from there.

    This undoes bad loads and resets a watermark that a mistyped year has moved into the future. Later monthly
    partitions are dropped, the cutoff month is rewritten, and earlier months are not read. Streamed files with data
    after the cutoff are removed from ``LANDED_FILES``, so that they are reloaded if delivered again.
    """
    cutoff_month = cut_off.replace(day=1).isoformat()
    with warehouse.draft("rewind") as txn:
        candidates = txn.base.read(PRICES, txn.base.months_from(PRICES, cutoff_month))
        affected_months = get_affected_months(
            candidates.filter(F.col("date") > cut_off)
        )
        retained_df = txn.base.read(
            PRICES_WITH_OPTIONAL_COLUMNS, {cutoff_month} & set(affected_months)
        ).filter(F.col("date") <= cut_off)
        txn.replace(PRICES_WITH_OPTIONAL_COLUMNS, retained_df, affected_months)
        write_log(txn, read_log(txn.base).filter(F.col("processed_date") <= cut_off))
        if txn.base.has(LANDED_FILES):
            is_unaffected = F.col("last_date").isNull() | (
                F.col("last_date") <= cut_off
            )
            txn.replace(LANDED_FILES, txn.base.read(LANDED_FILES).filter(is_unaffected))
        # Check the whole table for conflicts: a concurrent run could add rows to any later month, even a new one.
        txn.rely_on(PRICES)
        return txn.publish()
