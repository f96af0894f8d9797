"""Jobs that update the load log without modifying the price table."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.periods import (
    file_name,
    resolve_run_time,
    timestamp_ntz_literal,
)
from shelfmark.operators.load_log import (
    add_to_log,
    compact_log_writes,
    read_log,
    count_rows_per_date,
    write_log,
)
from shelfmark.schema import DEFAULT_PREFIX, LOAD_LOG, PRICES
from shelfmark.storage.warehouse import Snapshot, Warehouse, retry_on_conflict

REPAIRED_LOG = LOAD_LOG.including("action")

logger = logging.getLogger(__name__)


@retry_on_conflict
def apply_log_writes(writes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply log writes in ``write_id`` order and return the rows rejected for having a null date."""
    has_date = F.col("processed_date").isNotNull()
    with warehouse.draft("apply_log_writes") as draft:
        add_to_log(draft, compact_log_writes(writes.filter(has_date)))
        draft.publish()
    rejected = writes.filter(~has_date)
    if rejected_count := rejected.count():
        logger.warning(
            "%d log writes were rejected because they have no date", rejected_count
        )
    return rejected


@retry_on_conflict
def repair_log(
    warehouse: Warehouse, now: datetime | None = None, prefix: str = DEFAULT_PREFIX
) -> Snapshot:
    """Rebuild the load log with one row per date in the price table and that date's actual row count.

    The log also records the ``action`` taken for each date until the next load rewrites it; see ``REPAIRED_LOG``.
    """
    is_unlogged = F.col("processed_date").isNull()
    actual_count = F.col("stored_rows")
    count_matches = ~is_unlogged & F.col("records_loaded").eqNullSafe(actual_count)
    with warehouse.draft("repair_log") as draft:
        repaired = (
            count_rows_per_date(draft.consult(PRICES).filter(F.col("date").isNotNull()))
            .join(
                read_log(draft.base), F.col("date") == F.col("processed_date"), "left"
            )
            .select(
                F.col("date").alias("processed_date"),
                F.when(count_matches, F.col("processed_at"))
                .otherwise(timestamp_ntz_literal(resolve_run_time(now)))
                .alias("processed_at"),
                F.when(is_unlogged, file_name("date", prefix))
                .otherwise(F.col("file_url"))
                .alias("file_url"),
                actual_count.alias("records_loaded"),
                F.when(is_unlogged, "added")
                .when(count_matches, "kept")
                .otherwise("corrected")
                .alias("action"),
            )
        )
        write_log(draft, repaired, REPAIRED_LOG)
        return draft.publish()
