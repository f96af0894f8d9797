"""Imputation of null prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import skew_safe_join
from shelfmark.schema import KEY, SERIES_KEY
from shelfmark.storage.scratch import materialize

MEDIAN_ACCURACY = 200


def impute_prices(
    stored: DataFrame, check_days: Sequence[int] = (10, 20, 30)
) -> DataFrame:
    """Return an ``estimate`` for every null price (role ``missing``) and every holdout price (role ``check``).

    Positive prices on the ``check_days`` of each month are held out of training to evaluate accuracy.

    Shelf prices are stable for weeks, apart from one-day promotions and data entry errors, so the estimate is the
    median of the three nearest training prices in the same series. A series with no training data falls back to its
    item's median price, or the median across items, scaled by the premise's markup on its other items.
    """
    price = F.col("price")
    role = F.when(price.isNull(), "missing").when(
        F.dayofmonth("date").isin(*check_days), "check"
    )
    labelled_df = (
        stored.filter(price.isNull() | (price > 0))
        .withColumn("role", role)
        .withColumn("known", F.when(F.col("role").isNull(), price.cast("double")))
    )
    item_levels, premise_markups = _fit_levels(
        labelled_df.filter(F.col("role").isNull())
    )
    global_level = item_levels.agg(_approx_median(F.col("item_level"))).scalar()
    fallback_estimate = F.exp(
        F.coalesce("item_level", global_level) + F.zeroifnull("markup")
    )
    neighbours = F.array(
        *(
            _neighbour(window_function, offset)
            for offset in (1, 2)
            for window_function in ("lag", "lead")
        )
    )
    target_df = labelled_df.withColumn("nearby", neighbours).filter(
        F.col("role").isNotNull()
    )
    return skew_safe_join(
        skew_safe_join(target_df, item_levels, ["item_code"], "left"),
        premise_markups,
        ["premise_code"],
        "left",
    ).select(
        *KEY,
        "price",
        "role",
        F.coalesce(_median_of_nearest("nearby"), fallback_estimate).alias("estimate"),
    )


def _fit_levels(train_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each item's median log price across its series, and each premise's mean residual shrunk towards zero."""
    series_levels = materialize(
        train_df.groupBy(*SERIES_KEY).agg(F.avg(F.log("known")).alias("level"))
    )
    item_levels = materialize(
        series_levels.groupBy("item_code").agg(
            _approx_median(F.col("level")).alias("item_level")
        )
    )
    markup = F.sum(F.col("level") - F.col("item_level")) / (F.count("*") + 1)
    return item_levels, skew_safe_join(
        series_levels, item_levels, ["item_code"]
    ).groupBy("premise_code").agg(markup.alias("markup"))


def _neighbour(window_function: str, offset: int) -> Column:
    return F.expr(
        f"{window_function}(known, {offset}) IGNORE NULLS OVER (PARTITION BY premise_code, item_code ORDER BY date)"
    )


def _median_of_nearest(neighbours_column: str) -> Column:
    nearest = F.slice(F.array_compact(neighbours_column), 1, 3)
    return F.when(F.size(nearest) == 3, F.get(F.sort_array(nearest), 1)).otherwise(
        F.get(nearest, 0)
    )


def _approx_median(values: Column) -> Column:
    return F.percentile_approx(values, 0.5, MEDIAN_ACCURACY)
