"""Exact median prices for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.prices import has_null_key

MEDIAN_TYPE = "decimal(11,3)"

# At this width, a bucket holds about 100,000 distinct prices, and the price type spans 200,000 buckets.
BUCKET_WIDTH = 1000


def median_prices(rows: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``median_price`` and the count (``observations``) of each group's non-null prices.

    Rows are first aggregated to a count per price. Counts per price bucket then locate the one or two buckets that
    contain the median, and only those are sorted. No task sees more than one group's buckets or one bucket's prices,
    so a skewed group may hold most of the table. Rows with a null in any of ``group_columns`` are excluded.
    """
    # Filtering nulls here gives both uses of the counts the same plan, so Spark reuses the shuffle.
    price_counts = (
        rows.filter(~has_null_key([*group_columns, "price"]))
        .groupBy(*group_columns, "price")
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "band", F.zeroifnull(F.floor(F.col("price").cast("bigint") / BUCKET_WIDTH))
        )
    )
    bucket_window = Window.partitionBy(*group_columns).orderBy("band")
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_position = F.expr("(observations + 1) div 2")
    upper_position = F.expr("observations div 2 + 1")
    median_buckets = (
        price_counts.groupBy(*group_columns, "band")
        .agg(F.sum("rows").alias("rows"))
        .withColumns(
            {
                "rows_through": F.sum("rows").over(bucket_window),
                "observations": F.sum("rows").over(group_window),
            }
        )
        .filter(_contains_position(lower_position) | _contains_position(upper_position))
        .select(
            *group_columns,
            "band",
            "observations",
            (F.col("rows_through") - F.col("rows")).alias("rows_below"),
        )
    )
    price_window = Window.partitionBy(*group_columns, "band").orderBy("price")
    middle_sum = F.max(
        F.when(_contains_position(lower_position), F.col("price"))
    ) + F.max(F.when(_contains_position(upper_position), F.col("price")))
    return (
        price_counts.join(median_buckets, [*group_columns, "band"])
        .withColumn(
            "rows_through", F.col("rows_below") + F.sum("rows").over(price_window)
        )
        .groupBy(*group_columns)
        .agg(
            F.max("observations").alias("observations"),
            (middle_sum / 2).cast(MEDIAN_TYPE).alias("median_price"),
        )
    )


def _contains_position(position: Column) -> Column:
    """Check whether a 1-based position falls in the range of length ``rows`` that ends at ``rows_through``."""
    return (F.col("rows_through") - F.col("rows") < position) & (
        position <= F.col("rows_through")
    )
