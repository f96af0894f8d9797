"""Compact the small files produced by daily loads."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.errors import VerificationFailed, WriteConflict
from shelfmark.functions.periods import truncate_to_month
from shelfmark.schema import KEY, PRICES, PRICES_WITH_OPTIONAL_COLUMNS
from shelfmark.storage.warehouse import (
    MONTH,
    Draft,
    Folders,
    Snapshot,
    Warehouse,
    retry_on_conflict,
)

DEFAULT_TARGET_BYTES = 256 * 1024 * 1024


def get_monthly_file_stats(snapshot: Snapshot) -> DataFrame:
    """Return the count of data ``files`` and total ``bytes`` per ``month`` of the price table. No file is opened."""
    warehouse = snapshot.warehouse
    paths = warehouse.paths_of(snapshot.folders(PRICES))
    listing = warehouse.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    month = F.regexp_extract("path", f".*/{MONTH}=([^/]+)/", 1).try_cast("date")
    return listing.groupBy(month.alias("month")).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


@retry_on_conflict
def compact(warehouse: Warehouse, target_bytes: int = DEFAULT_TARGET_BYTES) -> Snapshot:
    """Rewrite each month partition that has too many files for its size into files of about ``target_bytes``.

    The new files are sorted by date to preserve data skipping. They replace the old files only after the row counts
    and checksums are verified to match. Loads may publish concurrently. A load that is still running when a partition
    it has read is swapped is retried.
    """
    with warehouse.draft("compact") as draft:
        file_stats = get_monthly_file_stats(draft.base).withColumn(
            "wanted", F.ceil(F.col("bytes") / target_bytes)
        )
        fragmented = file_stats.filter(
            F.col("month").isNotNull() & (F.col("files") > F.col("wanted"))
        )
        files_per_month = dict(
            fragmented.select(F.col("month").cast("string"), "wanted").collect()
        )
        if not files_per_month:
            return draft.base
        old_rows = draft.base.read(PRICES_WITH_OPTIONAL_COLUMNS, files_per_month)
        output_path = draft.new_path(PRICES)
        (
            old_rows.repartitionById(
                sum(files_per_month.values()), _output_partition_id(files_per_month)
            )
            .select(
                *PRICES_WITH_OPTIONAL_COLUMNS.columns,
                truncate_to_month("date").alias(MONTH),
            )
            .sortWithinPartitions(MONTH, "date")
            .write.partitionBy(MONTH)
            .parquet(str(output_path))
        )
        compacted_folders = draft.months_in(output_path)
        verify_same_rows(
            old_rows,
            warehouse.read_folders(PRICES_WITH_OPTIONAL_COLUMNS, compacted_folders),
        )
        return _publish(draft, compacted_folders)


def verify_same_rows(expected: DataFrame, actual: DataFrame) -> None:
    """Raise if two price tables differ in row count or in the sum of their row hashes. No data rows are shuffled."""
    signed = expected.withColumn("sign", F.lit(1)).unionByName(
        actual.withColumn("sign", F.lit(-1))
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*PRICES.columns, *map(F.isnull, PRICES.columns)).cast(
        "decimal(19,0)"
    )
    if any(signed.agg(F.sum("sign"), F.sum(row_hash * F.col("sign"))).first()):
        raise VerificationFailed(
            "the rewritten files do not hold the same rows as the old ones"
        )


def _publish(draft: Draft, compacted_folders: Folders) -> Snapshot:
    """Publish the compacted files on top of the latest snapshot, preserving data appended by concurrent loads."""
    base_snapshot = draft.base
    latest_snapshot = draft.warehouse.snapshot()
    if base_snapshot.folders_beyond(latest_snapshot, PRICES, months=compacted_folders):
        raise WriteConflict("a month was rewritten while it was being compacted")
    draft.start_from(latest_snapshot)
    draft.swap(PRICES, compacted_folders, months=compacted_folders)
    draft.attach(
        PRICES,
        latest_snapshot.folders_beyond(base_snapshot, PRICES, months=compacted_folders),
    )
    return draft.publish()


def _output_partition_id(files_per_month: Mapping[str, int]) -> Column:
    """Assign each month a range of partition ids and hash its rows evenly across them. Deterministic across retries."""
    offsets = accumulate(files_per_month.values(), initial=0)
    partition_ranges = (
        (F.lit(month).cast("date"), F.lit([offset, count]))
        for (month, count), offset in zip(
            files_per_month.items(), offsets, strict=False
        )
    )
    partition_range = F.create_map(*chain.from_iterable(partition_ranges))[
        truncate_to_month("date")
    ]
    return partition_range[0] + F.pmod(
        F.hash(*KEY, "_metadata.row_index"), partition_range[1]
    )
