"""Approximate reports that run on an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.replay import ReplayEnvironment
from shelfmark.sketches.counting import (
    FILE_SKETCHES,
    backlog,
    estimate_cardinalities,
    price_quantiles,
    store_file_sketches,
)
from shelfmark.sketches.key_filter import probe_bloom_filter, store_key_filter
from shelfmark.sources.export import STORED_PRICE, Export


def approx_feed_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct keys, series and premises per file and overall from stored sketches."""
    replay = ReplayEnvironment(spark, folder)
    return estimate_cardinalities(
        store_file_sketches(replay.export.feed(), replay.warehouse).read(FILE_SKETCHES)
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles for each item."""
    return price_quantiles(Export(spark, folder).prices())


def approx_stored_key_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each feed key as definitely new or possibly stored, using a persisted Bloom filter."""
    replay = ReplayEnvironment(spark, folder, STORED_PRICE)
    return probe_bloom_filter(replay.export.feed(), store_key_filter(replay.warehouse))


def approx_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of feed keys per month that are not yet stored."""
    export = Export(spark, folder)
    return backlog(export.feed(), export.prices())
