"""Date span merging (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(
    spans: DataFrame, group: Sequence[str], max_step: int, totals: Sequence[str] = ()
) -> DataFrame:
    """Merge each group's spans (``first_date`` to ``last_date``) that overlap or are at most ``max_step`` days apart.

    The ``totals`` columns are summed. Merged spans can be merged again with new ones, in any order, with the same
    result. Pre-aggregate the input to at most one span per day, so that the number of days bounds each group's size.
    """
    span_window = Window.partitionBy(*group).orderBy("first_date", "last_date")
    max_previous_end = F.max("last_date").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens_span", F.datediff("first_date", max_previous_end) > max_step
        )
        .withColumn("span", F.count_if("opens_span").over(span_window))
        .groupBy(*group, "span")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *(F.sum(column).alias(column) for column in totals),
        )
        .drop("span")
    )
