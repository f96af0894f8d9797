"""Joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, without sending all of a hot key's rows to one task.

    Spark broadcasts ``lookup_df`` if its measured size allows, and otherwise splits skewed partitions. It only splits
    them if the join shares its partitioning with no upstream or downstream aggregation, which is ensured by adding
    the key's hash as an extra join column. Materialize a computed ``lookup_df`` first, so that its size is known
    before the shuffle of ``df`` starts.
    """
    df, lookup_df = (
        side.withColumn("key_hash", F.hash(*on)) for side in (df, lookup_df)
    )
    return df.join(lookup_df, ["key_hash", *on], how).drop("key_hash")
