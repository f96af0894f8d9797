"""Queries that fit the models to an export's price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.models import (
    forecast,
    imputation,
    price_levels,
    recoding,
    reporting,
    trends,
)
from shelfmark.sources.export import Export


def premise_price_levels(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate each premise's relative price level, controlling for the items and months it reports."""
    return price_levels.premise_price_levels(Export(spark, export_dir).prices())


def recoded_premise_groups(spark: SparkSession, export_dir: str) -> DataFrame:
    """Group the codes that appear to belong to the same premise."""
    return recoding.recoded_premise_groups(Export(spark, export_dir).prices())


def impute_missing_prices(spark: SparkSession, export_dir: str) -> DataFrame:
    """Impute null prices, along with holdout prices for evaluating accuracy."""
    return imputation.impute_prices(Export(spark, export_dir).prices())


def predict_premise_reports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each premise's predicted reporting probability and actual outcome for each of the last 28 days."""
    return reporting.predict_reports(Export(spark, export_dir).prices())


def item_price_trends(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate each item's monthly rate of price change."""
    return trends.item_price_trends(Export(spark, export_dir).prices())


def forecast_item_prices(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each item's forecast and actual median price for each of the last four weeks."""
    return forecast.forecast_weekly_prices(Export(spark, export_dir).prices())
