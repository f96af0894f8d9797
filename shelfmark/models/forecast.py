"""Forecasts of each item's weekly median price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.median import median_prices
from shelfmark.schema import SERIES_KEY
from shelfmark.storage.scratch import materialize

MEDIAN_ACCURACY = 1000


def forecast_weekly_prices(
    stored: DataFrame, weeks: int = 4, recent_days: int = 56, max_step: float = 0.5
) -> DataFrame:
    """Hold out the table's last ``weeks`` and return each item's weekly ``forecast`` and ``actual_price``.

    The forecast is the median of each premise's latest price, weighted by reporting frequency and extrapolated with
    the drift pooled across all series. Per-item trends are mostly noise at this horizon and are not used.

    Premises that priced an item in the last ``recent_days`` are assumed to keep reporting at the same rate. A change
    between observations beyond the log ratio ``max_step`` is treated as a data entry error and excluded from the drift.
    """
    max_date = stored.agg(F.max("date")).first()[0]
    cutoff_date = F.date_sub(F.lit(max_date).cast("date"), 7 * weeks)
    prices = stored.filter(F.col("price") > 0).withColumn(
        "day", F.datediff("date", cutoff_date)
    )
    group_columns = ["item_code", "week_number"]
    holdout_df = prices.filter(F.col("date") > cutoff_date).withColumn(
        "week_number", F.ceil(F.col("day") / 7).cast("int")
    )
    return (
        _compute_forecasts(
            prices.filter(F.col("date") <= cutoff_date), weeks, recent_days, max_step
        )
        .join(median_prices(holdout_df, group_columns), group_columns, "left")
        .select(
            *group_columns,
            F.zeroifnull("observations").alias("observations"),
            F.col("median_price").alias("actual_price"),
            "forecast",
        )
    )


def _compute_forecasts(
    train_df: DataFrame, weeks: int, recent_days: int, max_step: float
) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    log_price = F.log("price")
    lag_1, lag_2 = (
        F.coalesce(F.lag(log_price, offset).over(series_window), log_price)
        for offset in (1, 2)
    )
    rolling_median = F.greatest(
        F.least(log_price, lag_1), F.least(F.greatest(log_price, lag_1), lag_2)
    )
    features = train_df.select(
        *SERIES_KEY,
        "day",
        rolling_median.alias("regular"),
        (log_price - lag_1).alias("step"),
        (F.col("day") - F.lag("day").over(series_window)).alias("step_days"),
    ).withColumns(
        {
            "last_level": F.last("regular").over(unbounded_window),
            "last_day": F.last("day").over(unbounded_window),
        }
    )
    is_recent = F.col("day") > -recent_days
    is_plausible = F.abs("step") < max_step
    summaries = features.groupBy("item_code").agg(
        F.coalesce(
            F.percentile_approx(
                F.when(is_recent, F.col("last_level")), 0.5, MEDIAN_ACCURACY
            ),
            F.percentile_approx("last_level", 0.5, MEDIAN_ACCURACY),
        ).alias("level"),
        F.coalesce(
            F.avg(F.when(is_recent, F.col("last_day"))), F.lit(-recent_days)
        ).alias("level_day"),
        F.sum(F.when(is_plausible, F.col("step"))).alias("change"),
        F.sum(F.when(is_plausible, F.col("step_days"))).alias("days"),
    )
    item_stats = materialize(summaries)
    drift = item_stats.agg(
        F.zeroifnull(F.sum("change") / (F.sum("days") + 365))
    ).scalar()
    days_ahead = F.col("week_number") * 7 - 3 - F.col("level_day")
    return item_stats.withColumn(
        "week_number", F.explode(F.sequence(F.lit(1), F.lit(weeks)))
    ).select(
        "item_code",
        "week_number",
        F.exp(F.col("level") + drift * days_ahead).alias("forecast"),
    )
