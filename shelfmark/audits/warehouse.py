"""Audit views over published warehouse snapshots, read back from storage."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.periods import truncate_to_month
from shelfmark.functions.prices import price_sum
from shelfmark.schema import (
    JOIN_KEY,
    KEY,
    LOAD_LOG,
    PRICE_TYPE,
    PRICES,
    TOTAL_TYPE,
    Table,
)
from shelfmark.session import create_literal_df, union_all
from shelfmark.storage.warehouse import WHOLE_TABLE, Snapshot, Warehouse

_TOTALS_INPUT_SCHEMA = (
    f"version int, table_rows bigint, price {PRICE_TYPE}, log_rows bigint, mark date"
)


def join_prices_with_log(snapshot: Snapshot) -> DataFrame:
    """Left join prices to the load log to show when and from where each date was loaded."""
    log = snapshot.read(LOAD_LOG).withColumnRenamed("processed_date", "date")
    return snapshot.read(PRICES).join(log, "date", "left")


def join_log_with_totals(snapshot: Snapshot) -> DataFrame:
    """Enrich each log row with the price table's actual ``stored_rows`` and ``price_sum`` for that date."""
    totals = (
        snapshot.read(PRICES)
        .groupBy(F.col("date").alias("processed_date"))
        .agg(F.count("*").alias("stored_rows"), price_sum().alias("price_sum"))
    )
    return (
        snapshot.read(LOAD_LOG)
        .join(totals, "processed_date", "left")
        .withColumn("stored_rows", F.zeroifnull("stored_rows"))
        .withColumn("price_sum", F.zeroifnull("price_sum").cast(TOTAL_TYPE))
    )


def compute_version_totals(warehouse: Warehouse, versions: Iterable[int]) -> DataFrame:
    """Compute ``table_rows``, ``price_sum``, ``log_rows`` and the watermark (``mark``) for each ``version``.

    The watermark is null if nothing is logged. Folders shared by the same versions are aggregated together, so no
    row is read twice.
    """
    snapshots = [warehouse.snapshot(version) for version in sorted(set(versions))]
    table_aggregates = (
        (PRICES, (F.count("*").alias("table_rows"), F.sum("price").alias("price"))),
        (
            LOAD_LOG,
            (
                F.count("processed_date").alias("log_rows"),
                F.max("processed_date").alias("mark"),
            ),
        ),
    )
    subtotals = [
        create_literal_df(
            warehouse.spark,
            [(snapshot.version, 0, None, 0, None) for snapshot in snapshots],
            _TOTALS_INPUT_SCHEMA,
        )
    ]
    for table, aggregates in table_aggregates:
        for folder_versions, folders in _group_folders_by_versions(
            snapshots, table
        ).items():
            totals = warehouse.read_folders(table, {WHOLE_TABLE: folders}).agg(
                *aggregates
            )
            subtotals.append(
                totals.withColumn("version", F.explode(F.lit(list(folder_versions))))
            )
    return (
        union_all(subtotals)
        .groupBy("version")
        .agg(
            F.sum("table_rows").alias("table_rows"),
            price_sum().alias("price_sum"),
            F.sum("log_rows").alias("log_rows"),
            F.max("mark").alias("mark"),
        )
    )


def diff_snapshots(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the keys added, removed or changed between two snapshots of the keyed table, with old and new prices.

    Only folders unique to either snapshot are read, so the cost for an incremental consumer scales with the changed
    data. Compaction produces an empty diff.
    """
    old_prices, new_prices = (
        snapshot.warehouse.read_folders(
            PRICES, snapshot.folders_beyond(other, PRICES)
        ).select(
            *KEY, F.col("price").alias(f"{side}_price"), F.lit(True).alias(f"in_{side}")
        )
        for side, snapshot, other in (("old", before, after), ("new", after, before))
    )
    change_type = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(~F.col("old_price").eqNullSafe(F.col("new_price")), "changed")
    )
    return (
        old_prices.join(new_prices, JOIN_KEY, "full")
        .select(*KEY, change_type.alias("change"), "old_price", "new_price")
        .filter(F.col("change").isNotNull())
    )


def summarise_changes_by_month(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return before and after row counts, change counts and the final ``price_sum`` per month in either snapshot."""
    added, removed, changed = (
        F.count_if(F.col("change") == change)
        for change in ("added", "removed", "changed")
    )
    rows_after = F.count_if(F.col("change").isNull())
    return (
        union_all([after.read(PRICES), diff_snapshots(before, after)])
        .groupBy(truncate_to_month("date").alias("month"))
        .agg(
            (rows_after - added + removed).alias("rows_before"),
            rows_after.alias("rows_after"),
            added.alias("added"),
            removed.alias("removed"),
            changed.alias("changed"),
            price_sum().alias("price_sum"),
        )
    )


def _group_folders_by_versions(
    snapshots: Iterable[Snapshot], table: Table
) -> dict[tuple[int, ...], list[str]]:
    """Group a table's folders by the versions that reference them."""
    versions_by_folder = defaultdict(tuple)
    folders_by_versions = defaultdict(list)
    for snapshot in snapshots:
        for folder in chain.from_iterable(snapshot.folders(table).values()):
            versions_by_folder[folder] += (snapshot.version,)
    for folder, versions in versions_by_folder.items():
        folders_by_versions[versions].append(folder)
    return folders_by_versions
