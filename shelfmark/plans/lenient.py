"""Lenient load: load valid rows and quarantine invalid ones instead of rejecting the run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.prices import has_null_key, prices_differ
from shelfmark.functions.spelling import repair_amount, repair_date
from shelfmark.operators.joins import skew_safe_join
from shelfmark.operators.keys import (
    CONFLICT,
    NULL_KEY,
    get_affected_months,
    filter_new_keys,
)
from shelfmark.plans.publishing import LOADED_PRICES
from shelfmark.schema import JOIN_KEY, KEY, KEY_TYPES, PRICES, RAW_TYPES, Table
from shelfmark.sources.conform import conform
from shelfmark.sources.feed import ORIGIN_COLUMNS, MonthlyFeed, read_files
from shelfmark.storage.scratch import Scratch, materialize
from shelfmark.storage.warehouse import Warehouse, retry_on_conflict

BAD_VALUE = "bad_value"
BAD_CODE = "bad_code"
KNOWN = "known"
LOADED = "loaded"

QUARANTINE = Table(
    "quarantine",
    {
        "file_url": "string",
        "file_month": "date",
        **RAW_TYPES,
        "reason": "string",
        "row_count": "bigint",
    },
    dated_by="file_month",
    optional={"released": "boolean"},
)
REVIEWED_QUARANTINE = QUARANTINE.including("released")
LAST_CONFLICTS = Table(
    "last_load_conflicts", {"file_month": "date", **KEY_TYPES}, dated_by="date"
)

_FILE_KEY = ["file_month", *KEY]


@retry_on_conflict
def load_leniently(
    feed: MonthlyFeed,
    warehouse: Warehouse,
    start: date = date.min,
    end: date = date.max,
) -> DataFrame:
    """Load each new key from the oldest file with a single valid price for it, and quarantine invalid rows.

    Rows with an unparseable value, a null in the key or a conflicting price are quarantined with their raw values,
    source file, reason and occurrence count. The load is idempotent: a rerun adds nothing to either table.

    Returns each file's distinct conformed rows with their ``outcome`` and ``row_count``. The files are parsed once and
    materialized in scratch space, so the result remains valid if the publisher rewrites them.
    """
    files = feed.files(start, end)
    rows = materialize(read_files(feed.spark, files)).withColumn(
        "flaw", _row_error_reason()
    )
    with warehouse.draft("lenient_load") as draft:
        stored = draft.consult(PRICES, get_affected_months(rows))
        staged_by_decision = draft.stage_routed(
            LOADED_PRICES, _resolve_new_keys(rows, stored), "decision"
        )
        draft.attach(PRICES, staged_by_decision.get(LOADED, {}))
        draft.swap(LAST_CONFLICTS, staged_by_decision.get(CONFLICT, {}))
        quarantined = draft.consult(QUARANTINE, [file.month for file in files])
        draft.append(
            QUARANTINE,
            _exclude_quarantined(
                _get_invalid_rows(rows, draft.read(LAST_CONFLICTS)), quarantined
            ),
        )
        draft.publish()
    return _classify_row_outcomes(
        rows, warehouse.read_routes(LOADED_PRICES, staged_by_decision, "decision")
    )


@retry_on_conflict
def release_quarantine(warehouse: Warehouse) -> DataFrame:
    """Repair unambiguous dates and amounts in the quarantine, then load and return the rows that are now valid.

    All quarantined rows are revalidated with the rules of :func:`load_leniently`, so stored prices never change, and a
    repaired row with a conflicting price stays quarantined. Loaded rows are marked as ``released`` in the same commit,
    and all rows keep their raw values and reason. The operation is idempotent.
    """
    with warehouse.draft("release_quarantine") as draft, Scratch(
        warehouse.spark, "release"
    ) as scratch:
        quarantined = draft.base.read(REVIEWED_QUARANTINE).select(
            "*", F.struct(*REVIEWED_QUARANTINE.columns).alias("held")
        )
        quarantined = quarantined.withColumns(
            {
                "raw_date": repair_date(quarantined.raw_date),
                "raw_price": repair_amount(quarantined.raw_price),
            }
        )
        rows = scratch.table(
            conform(
                quarantined.select("file_month", "held", *RAW_TYPES),
                ["file_month", "held"],
            )
        )
        rows = rows.withColumn("bad_code", F.col("held.reason") == BAD_CODE).withColumn(
            "flaw", _row_error_reason()
        )
        decisions = _resolve_new_keys(
            rows, draft.consult(PRICES, get_affected_months(rows))
        )
        staged_folders = draft.stage(
            LOADED_PRICES, decisions.filter(F.col("decision") == LOADED)
        )
        released = warehouse.read_folders(LOADED_PRICES, staged_folders)
        if staged_folders:
            file_months = get_affected_months(
                released.select(F.col("file_month").alias("date"))
            )
            loaded_keys = released.select(*_FILE_KEY, F.lit(True).alias("loaded"))
            flagged_rows = skew_safe_join(
                rows.filter(F.col("file_month").isin(file_months)),
                loaded_keys,
                _FILE_KEY,
                "left",
            )
            is_released = F.coalesce(
                "held.released", F.when(F.col("flaw").isNull(), F.col("loaded"))
            )
            flagged_rows = flagged_rows.select(
                F.col("held").withField("released", is_released).alias("held")
            )
            draft.replace(
                REVIEWED_QUARANTINE, flagged_rows.select("held.*"), file_months
            )
            draft.attach(PRICES, staged_folders)
            draft.publish()
        return released


def _row_error_reason() -> Column:
    """Return the first row-level validation error, or null if there is none."""
    is_unparseable = F.col("bad_date") | F.col("bad_price")
    return (
        F.when(F.col("bad_code"), BAD_CODE)
        .when(is_unparseable, BAD_VALUE)
        .when(has_null_key(), NULL_KEY)
    )


def _resolve_new_keys(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Mark each new key as ``conflict`` in every file until the first conflict-free one, where it is ``loaded``."""
    valid_rows = rows.filter(F.col("flaw").isNull())
    candidates = valid_rows.groupBy(*_FILE_KEY).agg(
        F.min("price").alias("price"), prices_differ().alias("rivals")
    )
    first_valid_month = F.min(F.when(~F.col("rivals"), F.col("file_month"))).over(
        Window.partitionBy(JOIN_KEY)
    )
    return (
        filter_new_keys(candidates, stored)
        .withColumn("loaded_from", first_valid_month)
        .filter(
            F.col("loaded_from").isNull()
            | (F.col("file_month") <= F.col("loaded_from"))
        )
        .withColumn("decision", F.when(F.col("rivals"), CONFLICT).otherwise(LOADED))
    )


def _get_invalid_rows(rows: DataFrame, conflicts: DataFrame) -> DataFrame:
    return (
        rows.join(conflicts.withColumn("conflict", F.lit(CONFLICT)), _FILE_KEY, "left")
        .withColumn("reason", F.coalesce("flaw", "conflict"))
        .filter(F.col("reason").isNotNull())
        .groupBy(*ORIGIN_COLUMNS, *RAW_TYPES, "reason")
        .agg(F.count("*").alias("row_count"))
    )


def _exclude_quarantined(invalid_rows: DataFrame, quarantined: DataFrame) -> DataFrame:
    join_conditions = [
        invalid_rows[column].eqNullSafe(quarantined[column])
        for column in ("file_url", *RAW_TYPES)
    ]
    return invalid_rows.join(quarantined, join_conditions, "left_anti")


def _classify_row_outcomes(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*_FILE_KEY, "price", "flaw")
        .agg(F.count("*").alias("row_count"))
        .join(decisions.select(*_FILE_KEY, "decision"), _FILE_KEY, "left")
        .select(
            *_FILE_KEY,
            "price",
            F.coalesce("flaw", "decision", F.lit(KNOWN)).alias("outcome"),
            "row_count",
        )
    )
