"""Entry points that run the price reports on an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.analytics import items, series
from shelfmark.sources.export import Export


def latest_prices(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the latest price and the previous observation for each item and premise."""
    return series.latest_prices(Export(spark, export_dir).prices())


def price_spells(spark: SparkSession, export_dir: str) -> DataFrame:
    """Collapse each series into spells (intervals of constant price)."""
    return series.price_spells(Export(spark, export_dir).prices())


def daily_price_fill(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build daily series by forward-filling each price for up to a week."""
    return series.fill_daily(Export(spark, export_dir).prices())


def monthly_item_prices(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute summary price statistics for each item and month."""
    return items.monthly_item_prices(Export(spark, export_dir).prices())


def rolling_item_prices(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute each item's daily mean price and its 28-day rolling mean."""
    return items.rolling_item_prices(Export(spark, export_dir).prices())


def cheapest_premises(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the five cheapest premises for each item and month."""
    return items.cheapest_premises(Export(spark, export_dir).prices())


def chained_price_index(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute a monthly price index per item that is unaffected by changes in premise coverage."""
    return items.chained_price_index(Export(spark, export_dir).prices())
