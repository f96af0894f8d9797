"""Approximate distinct counts from HyperLogLog sketches, and approximate quantiles from rank summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.periods import truncate_to_month, year_month
from shelfmark.schema import KEY, SERIES_KEY, Table
from shelfmark.session import union_all
from shelfmark.sources.conform import filter_complete_keys
from shelfmark.storage.warehouse import Snapshot, Warehouse, retry_on_conflict

# 2**14 registers take 8 KB and give a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

_CARDINALITY_COLUMNS = {
    "keys": KEY,
    "series": SERIES_KEY,
    "premises": ("premise_code",),
}

FILE_SKETCHES = Table(
    "file_sketches",
    {
        "file_month": "date",
        "row_count": "bigint",
        **dict.fromkeys(_CARDINALITY_COLUMNS, "binary"),
    },
)


def sketch_files(feed: DataFrame) -> DataFrame:
    """Return each file's exact count of rows with complete keys, and sketches of its keys, series and premises."""
    sketches = (
        _build_hll_sketch(*columns).alias(name)
        for name, columns in _CARDINALITY_COLUMNS.items()
    )
    return (
        filter_complete_keys(feed)
        .groupBy("file_month")
        .agg(F.count("*").alias("row_count"), *sketches)
    )


@retry_on_conflict
def store_file_sketches(feed: DataFrame, warehouse: Warehouse) -> Snapshot:
    """Upsert the sketches of the given files. Other files keep their sketches and do not need to be read again."""
    with warehouse.draft("sketch_files") as draft:
        staged_folders = draft.stage(FILE_SKETCHES, sketch_files(feed))
        if draft.base.has(FILE_SKETCHES):
            updates_df = warehouse.read_folders(FILE_SKETCHES, staged_folders)
            draft.replace(
                FILE_SKETCHES,
                draft.base.read(FILE_SKETCHES).join(
                    updates_df, "file_month", "left_anti"
                ),
            )
        draft.attach(FILE_SKETCHES, staged_folders)
        return draft.publish()


def estimate_cardinalities(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct keys, series and premises per file and overall (``all``), using only the file sketches."""
    overall_df = sketches_df.agg(
        F.lit("all").alias("scope"),
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in _CARDINALITY_COLUMNS),
    )
    scopes_df = union_all(
        [sketches_df.withColumn("scope", year_month("file_month")), overall_df]
    )
    estimates = (
        F.hll_sketch_estimate(name).alias(f"approx_{name}")
        for name in _CARDINALITY_COLUMNS
    )
    return scopes_df.select("scope", "row_count", *estimates)


def backlog(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Estimate how many feed keys per month are not stored, to identify months worth backfilling.

    The missing count is the distinct key count of the union of both tables minus the stored count. Only the former
    is estimated, and only one sketch per month and task is shuffled.
    """
    feed_keys_df = filter_complete_keys(feed).select(
        *KEY, F.lit(False).alias("is_stored")
    )
    missing_count = F.least(
        F.greatest(F.col("keys") - F.col("stored_rows"), F.lit(0)), "feed_rows"
    )
    return (
        union_all([feed_keys_df, stored.select(*KEY, F.lit(True).alias("is_stored"))])
        .groupBy(truncate_to_month("date").alias("month"))
        .agg(
            F.count_if("is_stored").alias("stored_rows"),
            F.count_if(~F.col("is_stored")).alias("feed_rows"),
            F.hll_sketch_estimate(_build_hll_sketch(*KEY)).alias("keys"),
        )
        .filter(F.col("feed_rows") > 0)
        .select(
            year_month("month").alias("year_month"),
            "stored_rows",
            missing_count.alias("approx_missing_keys"),
        )
    )


def price_quantiles(stored: DataFrame) -> DataFrame:
    """Return approximate quantiles of each item's positive prices. Every estimate is an observed price."""
    quantiles = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        stored.filter(F.col("price") > 0)
        .groupBy("item_code")
        .agg(
            F.count("*").alias("observations"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def _build_hll_sketch(*columns: str) -> Column:
    return F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
