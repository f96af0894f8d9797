"""Replay an export through the streaming jobs. Files land in two groups, with a stream restart in between."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.audits.warehouse import join_prices_with_log
from shelfmark.replay import ReplayEnvironment
from shelfmark.schema import LOAD_LOG
from shelfmark.sources.export import FEED_TEXT, PRICE_FEED, STORED_PRICE
from shelfmark.streaming import views
from shelfmark.streaming.catch_up import start_catch_up
from shelfmark.streaming.landing import LandingZone
from shelfmark.streaming.validation import get_route_totals, start_text_validation


def stream_reporting_sessions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Stream all monthly files and return each premise's reporting sessions."""
    replay = ReplayEnvironment(spark, export_dir, PRICE_FEED)
    files = [file.location for file in replay.feed.files()]
    replay.land_with_restart(
        files, lambda: views.start_reporting_sessions(replay.landing, replay.warehouse)
    )
    return replay.warehouse.read(views.REPORTING_SESSIONS)


def stream_text_quarantine(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each text file's accepted row count and its quarantined row counts by reason."""
    replay = ReplayEnvironment(spark, export_dir, FEED_TEXT)
    output = replay.scratch / "validated"
    files = [file.location for file in replay.text_feed.files()]
    replay.land_with_restart(
        files, lambda: start_text_validation(replay.landing, output)
    )
    return get_route_totals(spark, output)
