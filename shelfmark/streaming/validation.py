"""Streaming validation of incoming files with string-typed columns."""

from __future__ import annotations

from functools import partial
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.prices import has_null_key, price_sum
from shelfmark.operators.keys import NULL_KEY
from shelfmark.schema import PRICES, RAW_TYPES, SERIES_KEY, Table
from shelfmark.session import (
    create_literal_df,
    run_concurrently,
    strict_reader,
    union_all,
)
from shelfmark.storage.paths import Location, OwnedFolder
from shelfmark.streaming.arrivals import ArrivalBatch
from shelfmark.streaming.landing import (
    REFUSED_FILES,
    LandingZone,
    build_rejected_file_rows,
)

_ORIGIN_TYPES = {"file_url": "string", "file_month": "date"}

ACCEPTED = Table("accepted", {**_ORIGIN_TYPES, **PRICES.types})
REJECTED = Table("quarantine", {**_ORIGIN_TYPES, **RAW_TYPES, "reason": "string"})


def start_text_validation(
    landing: LandingZone, output: str | PathLike | Location
) -> StreamingQuery:
    """Write parsed valid rows to ``<output>/accepted`` and raw invalid rows to ``<output>/quarantine``.

    Files that cannot be read as four columns are listed in ``<output>/refused_files``. Each micro-batch's output is
    committed by renaming it to a batch-specific directory, so replays are idempotent. No shuffle is required.
    """
    output, job = Location(landing.spark, output), "text_validation"

    def handle_batch(arrivals: ArrivalBatch, stream_id: str, batch_id: int) -> None:
        rows = arrivals.rows.withColumns(
            {
                "file_url": F.substring_index("path", "/", -1),
                "reason": _quarantine_reason(),
            }
        )
        table_writes = [
            (ACCEPTED, rows.filter(F.col("reason").isNull())),
            (REJECTED, rows.filter(F.col("reason").isNotNull())),
        ]
        if arrivals.refused:
            table_writes.append(
                (REFUSED_FILES, build_rejected_file_rows(arrivals, job))
            )
        write = partial(_write_once, output, f"{stream_id}-{batch_id}")
        run_concurrently(
            landing.spark,
            (partial(write, *table_write) for table_write in table_writes),
        )

    return landing.follow(job, ["file_month"], handle_batch)


def read_validated(
    spark: SparkSession, output: str | PathLike | Location, table: Table
) -> DataFrame:
    """Read an output table of :func:`start_text_validation`, or return an empty DataFrame if it does not exist yet."""
    table_dir = Location(spark, output) / table.name
    if not table_dir.exists():
        return create_literal_df(spark, [], table.ddl)
    return (
        strict_reader(spark)
        .schema(table.ddl)
        .parquet(str(table_dir), recursiveFileLookup=True)
    )


def get_route_totals(
    spark: SparkSession, output: str | PathLike | Location
) -> DataFrame:
    """Count accepted and quarantined rows by file month and route, and sum the accepted prices."""
    accepted_df, rejected_df = (
        read_validated(spark, output, table) for table in (ACCEPTED, REJECTED)
    )
    route = F.coalesce("reason", F.lit(ACCEPTED.name)).alias("route")
    return (
        union_all([accepted_df, rejected_df])
        .groupBy("file_month", "reason")
        .agg(
            F.count("*").alias("row_count"),
            F.when(F.col("reason").isNull(), price_sum()).alias("price_sum"),
        )
        .select("file_month", route, "row_count", "price_sum")
    )


def _write_once(output: Location, batch: str, table: Table, rows: DataFrame) -> None:
    table_dir = output / table.name
    if not (table_dir / batch).exists():
        with OwnedFolder(table_dir, "_writing") as staging_dir:
            rows.select(table.columns).write.parquet(str(staging_dir / batch))
            (staging_dir / batch).rename_to(table_dir / batch)


def _quarantine_reason() -> Column:
    return (
        F.when(has_null_key(["raw_date", *SERIES_KEY]), NULL_KEY)
        .when(F.col("bad_date"), "bad_date")
        .when(F.col("bad_price"), "bad_price")
    )
