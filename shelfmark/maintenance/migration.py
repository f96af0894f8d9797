"""Add the primary key to a price table that was loaded by plain appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.prices import has_null_key, prices_differ
from shelfmark.operators.joins import skew_safe_join
from shelfmark.operators.keys import (
    CONFLICT,
    NULL_KEY,
    VALID,
    verdict,
    validate_primary_key,
)
from shelfmark.schema import KEY, KEYED_PROPERTY, PRICES, Table
from shelfmark.storage.warehouse import Snapshot, Warehouse, retry_on_conflict

MIGRATED_PRICES = PRICES.including("copies")
MIGRATION_QUARANTINE = Table(
    "migration_quarantine", {**PRICES.types, "reason": "string"}, dated_by="date"
)


@retry_on_conflict
def add_primary_key(warehouse: Warehouse) -> Snapshot:
    """Deduplicate prices by key, record each key's row count in ``copies``, and enforce the key on later writes.

    Rows with a null key column are quarantined with a reason. So are all rows of a key with conflicting prices, since
    the correct price cannot be determined. The new table is read back and validated before it is published.
    """
    with warehouse.draft("add_primary_key") as draft:
        prices = draft.base.read(PRICES)
        deduplicated = prices.groupBy(*KEY).agg(
            F.min("price").alias("price"),
            F.count("*").alias("copies"),
            verdict(invalid=F.lit(False), rivals=prices_differ()).alias("verdict"),
        )
        folders_by_status = draft.stage_routed(MIGRATED_PRICES, deduplicated, "verdict")
        draft.swap(PRICES, folders_by_status.get(VALID, {}))
        draft.append(
            MIGRATION_QUARANTINE,
            _find_rows_to_quarantine(
                prices,
                warehouse.read_folders(PRICES, folders_by_status.get(CONFLICT, {})),
            ),
        )
        validate_primary_key(draft.read(PRICES))
        draft.notes[KEYED_PROPERTY] = True
        return draft.publish()


def _find_rows_to_quarantine(prices: DataFrame, conflicts: DataFrame) -> DataFrame:
    return (
        skew_safe_join(
            prices, conflicts.select(*KEY, F.lit(CONFLICT).alias("reason")), KEY, "left"
        )
        .withColumn(
            "reason", F.when(has_null_key(), NULL_KEY).otherwise(F.col("reason"))
        )
        .filter(F.col("reason").isNotNull())
    )
