"""Data quality checks for the keyed price table and its load log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.periods import day_series, truncate_to_month
from shelfmark.operators.joins import skew_safe_join
from shelfmark.operators.load_log import count_rows_per_date
from shelfmark.operators.median import median_prices
from shelfmark.schema import KEY
from shelfmark.storage.scratch import materialize


def audit_log(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile logged and stored row counts, returning both counts and a status for each date."""
    stored_rows = F.col("stored_rows")
    logged_rows = F.col("records_loaded")
    status = (
        F.when(F.col("processed_date").isNull(), "unlogged")
        .when(stored_rows.isNull(), "no_rows")
        .when(logged_rows.isNull() | (logged_rows < 0), "no_count")
        .when(logged_rows == stored_rows, "match")
        .when(logged_rows > stored_rows, "over")
        .otherwise("under")
    )
    return (
        count_rows_per_date(stored)
        .join(log.withColumn("date", F.col("processed_date")), "date", "full")
        .select(
            "date",
            F.zeroifnull(stored_rows).alias("stored_rows"),
            logged_rows,
            status.alias("status"),
        )
    )


def daily_volume_alerts(stored: DataFrame, factor: float = 2.0) -> DataFrame:
    """Compare each day's row count with the median for the same weekday over the previous four weeks.

    A count far below this baseline suggests a partial load; one far above it suggests a duplicate load.
    """
    # The windows below run on one row per day. Each stored date is expanded to fill the gap before the next one.
    day_before_next = F.coalesce(
        F.date_sub(F.lead("date").over(Window.orderBy("date")), 1), "date"
    )
    filled_count = F.when(
        F.col("day") == F.col("date"), F.col("stored_rows")
    ).otherwise(0)
    daily_counts = (
        count_rows_per_date(stored)
        .withColumn("until", day_before_next)
        .withColumn("day", F.explode(day_series(F.col("date"), F.col("until"))))
        .select(F.col("day").alias("date"), filled_count.alias("row_count"))
    )
    window = Window.partitionBy(F.weekday("date")).orderBy("date").rowsBetween(-4, -1)
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    trimmed_sum = (
        F.sum(row_count).over(window)
        - F.min(row_count).over(window)
        - F.max(row_count).over(window)
    )
    alert = (
        F.when(baseline.isNull(), "unknown")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("ok")
    )
    has_history = F.count("*").over(window) == 4
    return daily_counts.withColumn(
        "baseline", F.when(has_history, trimmed_sum / 2)
    ).withColumn("alert", alert)


def premise_freshness(stored: DataFrame, mark: date) -> DataFrame:
    """Return each premise's reporting date range, longest gap and lag behind the watermark ``mark``."""
    previous_report_date = F.lag("date").over(
        Window.partitionBy("premise_code").orderBy("date")
    )
    report_stats = (
        stored.select("premise_code", "date")
        .distinct()
        .withColumn("silence", F.datediff("date", previous_report_date) - 1)
        .groupBy("premise_code")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("report_days"),
            F.zeroifnull(F.max("silence")).alias("longest_silence"),
        )
    )
    item_counts = stored.groupBy("premise_code").agg(
        F.count_distinct("item_code").alias("item_count")
    )
    return report_stats.join(item_counts, "premise_code").select(
        "premise_code",
        "first_date",
        "last_date",
        "report_days",
        "item_count",
        "longest_silence",
        F.datediff(F.lit(mark), "last_date").alias("days_behind"),
    )


def price_outliers(
    stored: DataFrame, factor: int = 5, min_observations: int = 5
) -> DataFrame:
    """Find price outliers, such as non-positive placeholders and misplaced decimal points.

    The baseline is the item's median positive price for the month, given at least ``min_observations`` such prices.
    """
    price = F.col("price")
    median = F.col("median_price")
    prices = stored.filter(price.isNotNull()).withColumn(
        "month", truncate_to_month("date")
    )
    group_keys = ["item_code", "month"]
    medians = median_prices(prices.filter(price > 0), group_keys).filter(
        F.col("observations") >= min_observations
    )
    reason = (
        F.when(price <= 0, "not_positive")
        .when(price > median * factor, "high")
        .when(price * factor < median, "low")
    )
    return (
        skew_safe_join(prices, materialize(medians), group_keys, "left")
        .select(*KEY, price, median, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
