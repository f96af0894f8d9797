"""Estimate each item's rate of price change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.schema import SERIES_KEY

DAYS_PER_MONTH = 365.25 / 12


def item_price_trends(stored: DataFrame, min_span_days: int = 28) -> DataFrame:
    """Estimate each item's monthly growth factor from its positive prices, using premise fixed effects.

    The factor comes from the least-squares slope of log price on time with one intercept per premise, computed as the
    ratio of two sums of per-series centred moments. It is null unless some series spans at least ``min_span_days``.
    """
    log_price = F.log("price")
    day = F.unix_date("date")
    slope = F.try_divide(F.sum("co_moment"), F.sum("time_moment"))
    return (
        stored.filter(F.col("price") > 0)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("observations"),
            F.regr_sxy(log_price, day).alias("co_moment"),
            F.regr_sxx(log_price, day).alias("time_moment"),
            (F.max(day) - F.min(day)).alias("span"),
        )
        .groupBy("item_code")
        .agg(
            F.sum("observations").alias("observations"),
            F.count("*").alias("premise_count"),
            F.when(F.max("span") >= min_span_days, F.exp(slope * DAYS_PER_MONTH)).alias(
                "monthly_factor"
            ),
        )
    )
