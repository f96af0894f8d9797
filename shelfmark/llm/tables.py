"""Shared DataFrame utilities: prefix sums over very large groups, hash sampling, and bucketed Parquet storage."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.storage.paths import Location, unique_name


def with_exclusive_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    group_cols: Sequence[str],
    stripe: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, ordered by ``stripe`` and then ``order_cols``.

    ``stripe`` splits each group into ordered sub-partitions. A task processes only one stripe of a group, or one total
    per stripe, so groups can be arbitrarily large. The stripe must have bounded cardinality, and neither it nor the
    group columns may be null.
    """
    striped = df.withColumns({"stripe": stripe, "addend": value.cast("bigint")})
    totals = striped.groupBy(*group_cols, "stripe").agg(F.sum("addend").alias("addend"))
    offsets = totals.select(
        *group_cols,
        "stripe",
        _exclusive_prefix_sum(group_cols, ["stripe"]).alias("stripe_start"),
    )
    local_sums = striped.withColumn(
        name, _exclusive_prefix_sum([*group_cols, "stripe"], order_cols)
    )
    joined = local_sums.join(offsets, [*group_cols, "stripe"])
    return joined.withColumn(name, F.col(name) + F.col("stripe_start")).drop(
        "stripe", "addend", "stripe_start"
    )


def _exclusive_prefix_sum(
    group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("addend").over(window) - F.col("addend")


def sample_by_hash(
    df: DataFrame, total_rows: int, max_rows: int, *key: str
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` of ``total_rows`` rows by hashing ``key``, filtering map-side."""
    key_hash = F.xxhash64(*key)
    return (
        df.filter(F.pmod(key_hash, F.lit(max(total_rows // max_rows, 1))) == 0)
        .orderBy(key_hash)
        .limit(max_rows)
    )


class BucketedFolder:
    """Parquet files bucketed and sorted by one column, so that joins and aggregations on it avoid a shuffle.

    Spark reads bucketing metadata only from its catalog. The folder is registered as a table only while a plan is
    built, so it needs no metastore and any session can open it.
    """

    def __init__(self, folder: Location, ddl: str, key: str, buckets: int):
        self.folder = folder
        self.ddl = ddl
        self.key = key
        self.buckets = buckets

    def read(self) -> DataFrame:
        """Return a snapshot of the folder's current rows. Later appends do not change the result."""
        with self._in_catalog() as table_name:
            return self.folder.spark.table(table_name)

    def append(self, df: DataFrame) -> None:
        """Append rows. Each task writes one sorted file per bucket present in its partition."""
        with self._in_catalog() as table_name:
            df.write.insertInto(table_name)

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        spark = self.folder.spark
        table_name = unique_name("bucketed").replace("-", "_")
        self.folder.make_folder()
        location = self.folder.address.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({self.ddl}) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")
