"""Item-level reports across all premises. Non-positive prices are placeholders and are excluded.

The table can be heavily skewed towards one item, so rows are always pre-aggregated by premise, day or price before
being partitioned by item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.periods import truncate_to_month, year_month
from shelfmark.operators.median import median_prices
from shelfmark.schema import SERIES_KEY

ITEM_MONTH = ["item_code", "month"]


def filter_positive_prices(stored: DataFrame) -> DataFrame:
    """Keep rows with a positive price and add a ``month`` column holding the first day of the month."""
    return stored.filter(F.col("price") > 0).withColumn(
        "month", truncate_to_month("date")
    )


def monthly_item_prices(stored: DataFrame) -> DataFrame:
    """Compute summary price statistics for each item and month. The median is exact."""
    prices = filter_positive_prices(stored)
    price_stats = prices.groupBy(ITEM_MONTH).agg(
        F.count_distinct("premise_code").alias("premise_count"),
        F.min("price").alias("min_price"),
        F.sum("price").alias("total"),
        F.max("price").alias("max_price"),
    )
    return price_stats.join(median_prices(prices, ITEM_MONTH), ITEM_MONTH).select(
        year_month("month").alias("year_month"),
        "item_code",
        "observations",
        "premise_count",
        "min_price",
        "median_price",
        _mean(F.col("total"), F.col("observations")).alias("mean_price"),
        "max_price",
    )


def rolling_item_prices(stored: DataFrame, days: int = 28) -> DataFrame:
    """Compute each item's daily mean price and the rolling mean of all its observations in the trailing ``days``."""
    rolling_window = (
        Window.partitionBy("item_code")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_count = F.sum("observations").over(rolling_window)
    return (
        filter_positive_prices(stored)
        .groupBy("item_code", "date")
        .agg(F.count("*").alias("observations"), F.sum("price").alias("total"))
        .select(
            "item_code",
            "date",
            "observations",
            _mean(F.col("total"), F.col("observations")).alias("mean_price"),
            rolling_count.alias(f"observations_{days}d"),
            _mean(F.sum("total").over(rolling_window), rolling_count).alias(
                f"mean_price_{days}d"
            ),
        )
    )


def cheapest_premises(stored: DataFrame, places: int = 5) -> DataFrame:
    """Return the cheapest premises for each item and month, ranked by their latest price in that month.

    Ties are broken by latest date, then by smallest premise code. Spark applies the limit within each task before
    the shuffle, so at most ``places`` rows per task and group are shuffled.
    """
    rank_window = Window.partitionBy(ITEM_MONTH).orderBy(
        "price", F.desc("date"), "premise_code"
    )
    return (
        filter_positive_prices(stored)
        .groupBy("month", *SERIES_KEY)
        .agg(F.max("date").alias("date"), F.max_by("price", "date").alias("price"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            year_month("month").alias("year_month"),
            "item_code",
            "place",
            "premise_code",
            "date",
            "price",
        )
    )


def chained_price_index(stored: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per item, starting at 100.

    Each month is linked to the item's previous observed month using only the premises priced in both, so changes
    in premise coverage do not affect the index.
    """
    by_series = Window.partitionBy(*SERIES_KEY).orderBy("month")
    log_changes = (
        filter_positive_prices(stored)
        .groupBy("month", *SERIES_KEY)
        .agg(F.avg(F.log("price")).alias("level"))
        .withColumns(
            {
                "since": F.lag("month").over(by_series),
                "step": F.col("level") - F.lag("level").over(by_series),
            }
        )
        .groupBy(*ITEM_MONTH, "since")
        .agg(F.count("*").alias("premises"), F.avg("step").alias("step"))
    )
    # A premise is matched if its previous observed month is also the item's previous observed month.
    by_item = Window.partitionBy("item_code").orderBy(F.unix_date("month"))
    is_matched = F.col("since") == F.max("month").over(
        by_item.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        log_changes.withColumn("matched", is_matched)
        .groupBy(ITEM_MONTH)
        .agg(
            *(
                F.zeroifnull(F.max(F.when(F.col("matched"), F.col(name)))).alias(name)
                for name in ("premises", "step")
            )
        )
        .select(
            "item_code",
            year_month("month").alias("year_month"),
            F.col("premises").alias("matched_premises"),
            F.exp("step").alias("link"),
            (F.exp(F.sum("step").over(by_item)) * 100).alias("price_index"),
        )
    )


def _mean(total: Column, row_count: Column) -> Column:
    """Compute the mean from an exact decimal sum, so the result does not depend on row order."""
    return total.cast("double") / row_count
