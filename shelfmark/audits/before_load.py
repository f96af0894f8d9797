"""Dry runs: what a load would do with the conformed ``feed`` rows, given the ``stored`` prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.periods import (
    calendar_days,
    file_name,
    in_own_file,
    truncate_to_month,
)
from shelfmark.functions.prices import has_null_key, sum_where
from shelfmark.operators.grouping import aggregate
from shelfmark.operators.joins import skew_safe_join
from shelfmark.operators.keys import (
    CONFLICT,
    INVALID_PRICE,
    NULL_KEY,
    VALID,
    summarize_keys_per_file,
    flag_stored,
    verdict,
)
from shelfmark.schema import DEFAULT_PREFIX, JOIN_KEY, KEY, SERIES_KEY
from shelfmark.session import union_all
from shelfmark.sources.conform import filter_complete_keys
from shelfmark.storage.scratch import materialize


def backfill_blockers(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """List every key that would fail a backfill, with its file and the reason, so all can be fixed at once.

    Keys that fail validation are found first and are usually few. Only those are then looked up in the price table
    and in earlier files, since a key already present in either does not block the load.
    """
    reason = verdict(F.col("invalid_rows") > 0, F.col("rivals")).alias("reason")
    invalid_keys = materialize(
        summarize_keys_per_file(feed)
        .select("file_month", *KEY, reason, "row_count")
        .filter(F.col("reason") != VALID)
    )
    all_keys = union_all([feed.select(*KEY, "file_month"), stored.select(*KEY)])
    key_status = (
        skew_safe_join(all_keys, invalid_keys.select(*KEY), KEY, "left_semi")
        .groupBy(*KEY)
        .agg(
            F.bool_or(F.col("file_month").isNull()).alias("is_stored"),
            F.min("file_month").alias("first_file"),
        )
    )
    return (
        invalid_keys.join(key_status, JOIN_KEY, "left")
        .filter(
            has_null_key()
            | (~F.col("is_stored") & (F.col("file_month") == F.col("first_file")))
        )
        .select(invalid_keys.columns)
    )


def row_fates(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Count each file's rows by load outcome: either new or the reason they would be skipped.

    Stored keys are grouped as an additional file, so the number of tasks scales with the size of both tables.
    """
    combined = union_all(
        [
            feed.select(
                "file_month",
                *KEY,
                "price",
                "bad_price",
                F.lit(False).alias("is_stored"),
            ),
            stored.select(*KEY, F.lit(True).alias("is_stored")),
        ]
    )
    by_key = Window.partitionBy(JOIN_KEY)
    skip_reason = (
        F.when(has_null_key(), NULL_KEY)
        .when(F.bool_or("is_stored").over(by_key), "stored")
        .when(F.col("file_month") > F.min("file_month").over(by_key), "earlier_file")
    )
    is_candidate = F.col("passed_over").isNull()
    has_conflict = F.col("rivals")
    new_key_count = F.count_if(is_candidate & ~has_conflict & (F.col("valid_rows") > 0))
    outcome_counts = {
        **{
            name: sum_where(F.col("passed_over") == name, "row_count")
            for name in (NULL_KEY, "stored", "earlier_file")
        },
        INVALID_PRICE: sum_where(is_candidate, "invalid_rows"),
        CONFLICT: sum_where(is_candidate & has_conflict, "valid_rows"),
        "new": new_key_count,
        "repeat": sum_where(is_candidate & ~has_conflict, "valid_rows") - new_key_count,
    }
    return (
        summarize_keys_per_file(combined, ["file_month", "is_stored"])
        .withColumns(
            {
                "passed_over": skip_reason,
                "valid_rows": F.col("row_count") - F.col("invalid_rows"),
            }
        )
        .filter(~F.col("is_stored"))
        .groupBy("file_month")
        .agg(*(count.alias(name) for name, count in outcome_counts.items()))
        .unpivot("file_month", list(outcome_counts), "fate", "row_count")
        .filter(F.col("row_count") > 0)
    )


def catch_up_plan(
    feed: DataFrame,
    stored: DataFrame,
    mark: date,
    today: date,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Report what a catch-up would find, load and log for each day from the high-water mark through ``today``."""
    in_range = F.col("date").between(mark, today)
    keys = feed.filter(in_range & in_own_file()).groupBy(*KEY).count()
    counts = {
        "feed_rows": F.sum("count"),
        "null_key_rows": sum_where(has_null_key(), "count"),
        "new_keys": F.count_if(~has_null_key() & ~F.col("is_stored")),
    }
    per_day = (
        flag_stored(keys, stored.filter(in_range))
        .groupBy("date")
        .agg(*(c.alias(n) for n, c in counts.items()))
    )
    files = (
        feed.filter(F.col("file_month").between(mark.replace(day=1), today))
        .select("file_month")
        .distinct()
    )
    return (
        calendar_days(feed.sparkSession, mark, today)
        .join(per_day, "date", "left")
        .join(files, truncate_to_month("date") == F.col("file_month"), "left")
        .select(
            "date",
            file_name("date", prefix).alias("file_url"),
            F.col("file_month").isNotNull().alias("found"),
            *(F.zeroifnull(name).alias(name) for name in counts),
        )
        .withColumn("would_log", F.col("new_keys") > 0)
    )


def incoming_price_jumps(
    feed: DataFrame, stored: DataFrame, factor: int = 3
) -> DataFrame:
    """Find new positive prices at least ``factor`` times above or below their series' last stored positive price.

    The as-of join is a window over each series' stored and incoming dates, so partitions are bounded by the number
    of days. Only each key's min and max prices are compared; the rest are joined back only if one of those jumps.
    """
    incoming = (
        filter_complete_keys(feed).filter(F.col("price") > 0).select(*KEY, "price")
    )
    history = stored.select(*KEY, "price", F.col("date").alias("stored_date"))
    daily_prices = aggregate(
        union_all([history, incoming.withColumnRenamed("price", "offered")]),
        KEY,
        F.min("offered").alias("lowest"),
        F.max("offered").alias("highest"),
        F.max("price").alias("price"),
        F.max("stored_date").alias("stored_date"),
        together=SERIES_KEY,
    )
    by_series = Window.partitionBy(*SERIES_KEY).orderBy("date")
    positive_price_date = F.when(F.col("price") > 0, F.col("stored_date"))
    previous_price = F.col("previous_price")

    def is_price_jump(min_column: str, max_column: str) -> Column:
        return (F.col(max_column) >= previous_price * factor) | (
            F.col(min_column) * factor <= previous_price
        )

    flagged_keys = (
        daily_prices.withColumns(
            {
                "last_stored": F.max("stored_date").over(by_series),
                "previous_date": F.max(positive_price_date).over(by_series),
                "previous_price": F.max_by("price", positive_price_date).over(
                    by_series
                ),
            }
        )
        .filter(
            (F.col("last_stored") < F.col("date")) & is_price_jump("lowest", "highest")
        )
        .select(*KEY, "previous_date", "previous_price")
    )
    return (
        skew_safe_join(incoming, materialize(flagged_keys), KEY)
        .filter(is_price_jump("price", "price"))
        .distinct()
        .withColumn(
            "ratio", F.col("price").cast("double") / previous_price.cast("double")
        )
    )
