"""Two-pass out-of-core shuffle of a corpus into equal-sized shards (Rao, 1961; Sandelius, 1962)."""

from __future__ import annotations

import math
from os import PathLike

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfmark.llm.documents import (
    document,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from shelfmark.llm.tables import with_exclusive_prefix_sum
from shelfmark.session import strict_reader, union_all
from shelfmark.storage.paths import Location
from shelfmark.storage.scratch import Scratch

BUCKET_BYTES = 32 * 2**20
MIN_BUCKETS = 256
ROW_BYTES = 64


def write_shuffled_shards(
    docs: DataFrame,
    path: str | PathLike | Location,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows in random order to a new ``path``, partitioned by ``shard``, and read them back.

    The first pass uses a seeded hash to assign rows to buckets of about ``bucket_bytes`` of text. The second applies
    a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets are split into shards whose row
    counts differ by at most one; ``slot`` is the zero-based row index within a ``shard``. The order depends only on
    the rows and the arguments, not on partitioning or retries.

    Every row is written exactly once and unchanged, including null ids and texts. Duplicate rows are shuffled
    independently. A text larger than the bucket size produces an oversized bucket. Input columns named ``shard`` or
    ``slot`` are overwritten. Empty shards get no directory, so empty input produces no shard directories.
    """
    if num_shards < 1 or bucket_bytes < 1 or seed < 0:
        raise ValueError(
            "shards and bucket_bytes must be positive, and the seed must not be negative"
        )
    spark = docs.sparkSession
    rows = stash_columns(
        docs,
        document=document(),
        size=F.octet_length(text_or_empty()).cast("bigint") + ROW_BYTES,
    )
    with Scratch(spark, "shuffle") as scratch:
        stats = scratch.table(
            rows.groupBy("document").agg(
                F.count("*").alias("copies"), F.sum("size").alias("size")
            )
        )
        num_rows, num_bytes, max_copies = (
            stats.agg(F.sum("copies"), F.sum("size"), F.max("copies")).fillna(0).first()
        )
        num_buckets = max(MIN_BUCKETS, math.ceil(num_bytes / bucket_bytes))
        bucket = F.pmod(
            F.xxhash64(F.lit(seed), "document", "copy"), F.lit(num_buckets)
        ).alias("bucket")

        keys, numbered = (
            df.withColumn("copy", F.lit(0).cast("bigint")) for df in (stats, rows)
        )
        if max_copies > 1:
            duplicate_keys = stats.filter(F.col("copies") > 1).select("document")
            duplicates = _number_duplicates(
                scratch.table(rows.join(duplicate_keys, "document", "left_semi"))
            )
            keys = union_all([keys.filter(F.col("copies") == 1), duplicates])
            numbered = numbered.join(
                duplicate_keys, "document", "left_anti"
            ).unionByName(duplicates)
        stripe = F.floor(F.col("bucket") / math.isqrt(num_buckets))
        bucket_counts = scratch.table(keys.groupBy(bucket).count())
        bucket_offsets = with_exclusive_prefix_sum(
            bucket_counts, "start", F.col("count"), [], stripe, ["bucket"]
        )

        bucketed = numbered.select("*", bucket)
        schema = StructType([*bucketed.schema, StructField("position", LongType())])
        shuffled = bucketed.groupBy("bucket").cogroup(bucket_offsets.groupBy("bucket"))
        shuffled = shuffled.applyInArrow(
            lambda records, metadata: _shuffle_bucket(records, metadata, seed), schema
        )
        result = restore_columns(
            shuffled, docs, _shard_and_slot(max(num_rows, 1), num_shards)
        )
        result.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
            str(path), compression="zstd"
        )
    return strict_reader(spark).schema(result.schema).parquet(str(path))


def _number_duplicates(materialized: DataFrame) -> DataFrame:
    """Number each document's rows from 0, using file name and row index to give identical rows a stable order."""
    with_metadata = materialized.select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    numbered = with_exclusive_prefix_sum(
        with_metadata, "copy", F.lit(1), ["document"], F.col("file_name"), ["row_index"]
    )
    return numbered.drop("file_name", "row_index")


def _shuffle_bucket(records: pa.Table, metadata: pa.Table, seed: int) -> pa.Table:
    """Shuffle one bucket deterministically. Rows are sorted first because their order varies between task attempts."""
    if metadata["count"].to_pylist() != [records.num_rows]:
        raise RuntimeError("the input changed between the two passes")
    keys = records.select(["document", "copy"]).flatten()
    order = (
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
        .to_numpy()
        .copy()
    )
    # NumPy's shuffle is the Fisher-Yates algorithm.
    np.random.default_rng([seed, metadata["bucket"][0].as_py()]).shuffle(order)
    return records.take(order).append_column(
        "position", [metadata["start"][0].as_py() + np.arange(len(order))]
    )


def _shard_and_slot(num_rows: int, num_shards: int) -> dict[str, Column]:
    shard = F.call_function("div", F.col("position") * num_shards, F.lit(num_rows))
    shard_offset = F.call_function(
        "div", shard * num_rows + num_shards - 1, F.lit(num_shards)
    )
    return {"slot": F.col("position") - shard_offset, "shard": shard.cast("int")}
