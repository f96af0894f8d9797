"""Reports on individual price series. A series is one item at one premise.

The table's key allows at most one row per series per day. Window partitions are therefore bounded by the number of
days, even when the data is skewed towards a popular item or a large premise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfmark.schema import SERIES_KEY


def latest_prices(stored: DataFrame) -> DataFrame:
    """Return the latest price, previous observation and observation count for each series."""
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("date"))
    unbounded_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _drop_null_prices(stored)
        .select(
            *SERIES_KEY,
            "date",
            "price",
            F.lead("date").over(newest_first).alias("previous_date"),
            F.lead("price").over(newest_first).alias("previous_price"),
            F.count("*").over(unbounded_window).alias("observations"),
            F.lag("date").over(newest_first).alias("later_date"),
        )
        .filter(F.col("later_date").isNull())
        .drop("later_date")
    )


def price_spells(stored: DataFrame) -> DataFrame:
    """Collapse series into constant-price spells, each with its opening price change. Date gaps do not end a spell."""
    price_change = F.col("price") - F.lag("price").over(_series_window())
    return (
        _drop_null_prices(stored)
        .withColumn("price_change", price_change)
        .withColumn(
            "spell", F.count_if(F.col("price_change") != 0).over(_series_window())
        )
        .groupBy(*SERIES_KEY, "spell")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min("price").alias("price"),
            F.count("*").alias("observations"),
            F.min_by("price_change", "date").alias("price_change"),
        )
        .drop("spell")
    )


def fill_daily(stored: DataFrame, max_age_days: int = 6) -> DataFrame:
    """Build daily series by forward-filling each price until the next observation, for at most ``max_age_days``.

    Filling stops at the table's last date. Each observation is exploded into daily rows, avoiding a calendar join.
    """
    max_date = stored.agg(F.max("date")).scalar()
    fill_days = F.least(
        F.lit(max_age_days),
        F.datediff(F.lead("date").over(_series_window()), "date") - 1,
        F.datediff(max_date, "date"),
    )
    return (
        _drop_null_prices(stored)
        .withColumn("last_age", fill_days)
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "last_age")))
        .select(
            F.date_add("date", "age_days").alias("date"),
            *SERIES_KEY,
            "price",
            "age_days",
        )
    )


def _drop_null_prices(stored: DataFrame) -> DataFrame:
    return stored.filter(F.col("price").isNotNull())


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("date")
