"""High-cardinality aggregations, with about as many groups as rows."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000

# Rows are counted in a fixed number of hash buckets, so the counts use constant memory for any input.
_SLOTS = 4096


def aggregate(
    rows: DataFrame,
    group: Sequence[str],
    *agg_exprs: Column,
    together: Sequence[str] = (),
) -> DataFrame:
    """Compute ``rows.groupBy(*group).agg(*agg_exprs)``, scaling the partition count to keep task size bounded.

    A plain ``groupBy`` first holds all groups of an input split in memory, which can be tens of millions for highly
    compressed files. This function eagerly counts the rows and repartitions them before grouping. Only hash buckets
    skewed by a hot key are partially aggregated before the shuffle, so that no task receives all of that key's rows.

    Rows are partitioned by ``together``, a subset of ``group`` that defaults to all of it. Unless there is a hot key, a
    window over those columns needs no further shuffle. ``rows`` is read more than once and must not change in between.
    """
    together = together or group
    bucket = F.pmod(F.xxhash64(*together), F.lit(_SLOTS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        ceil(total_rows / ROWS_PER_TASK),
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > total_rows / _SLOTS + ROWS_PER_TASK
    ]
    if not skewed_buckets:
        return (
            rows.repartition(num_partitions, *together).groupBy(*group).agg(*agg_exprs)
        )
    subsets = rows.filter(~bucket.isin(skewed_buckets)).repartition(
        num_partitions, *together
    ), rows.filter(bucket.isin(skewed_buckets))
    unskewed_df, skewed_df = (
        subset.groupBy(*group).agg(*agg_exprs) for subset in subsets
    )
    return unskewed_df.unionByName(skewed_df)
