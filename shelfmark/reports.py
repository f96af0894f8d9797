"""Run audits, price reports and models by name against a live warehouse."""

from __future__ import annotations

from datetime import datetime
from inspect import signature

from pyspark.sql import DataFrame

from shelfmark.analytics import items, series
from shelfmark.audits import before_load, reconciliation, stored_prices
from shelfmark.functions.periods import resolve_run_time
from shelfmark.models import (
    forecast,
    imputation,
    price_levels,
    recoding,
    reporting,
    trends,
)
from shelfmark.operators import keys
from shelfmark.operators.load_log import read_log, read_high_water_mark
from shelfmark.schema import PRICES
from shelfmark.sketches import counting
from shelfmark.sources.feed import MonthlyFeed
from shelfmark.storage.warehouse import Snapshot

REPORTS = {
    report.__name__: report
    for report in (
        keys.new_rows,
        keys.key_violations,
        before_load.backfill_blockers,
        before_load.row_fates,
        before_load.catch_up_plan,
        before_load.incoming_price_jumps,
        reconciliation.dropped_corrections,
        reconciliation.rows_missed_by_catch_up,
        reconciliation.reconcile,
        reconciliation.coverage_gaps,
        stored_prices.audit_log,
        stored_prices.daily_volume_alerts,
        stored_prices.premise_freshness,
        stored_prices.price_outliers,
        counting.backlog,
        counting.price_quantiles,
        series.latest_prices,
        series.price_spells,
        series.fill_daily,
        items.monthly_item_prices,
        items.rolling_item_prices,
        items.cheapest_premises,
        items.chained_price_index,
        price_levels.premise_price_levels,
        recoding.recoded_premise_groups,
        imputation.impute_prices,
        reporting.predict_reports,
        trends.item_price_trends,
        forecast.forecast_weekly_prices,
    )
}


def run_report(
    name: str,
    snapshot: Snapshot,
    feed: MonthlyFeed | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Run a report with its default settings, injecting its inputs by parameter name."""
    report_params = signature(REPORTS[name]).parameters
    if "feed" in report_params and feed is None:
        raise ValueError(f"{name} needs a feed to compare the warehouse with")
    input_loaders = {
        "stored": lambda: snapshot.read(PRICES),
        "log": lambda: read_log(snapshot),
        "mark": lambda: read_high_water_mark(read_log(snapshot)),
        "today": lambda: resolve_run_time(now).date(),
        "feed": lambda: feed.read(),
        "prefix": lambda: feed.prefix,
    }
    return REPORTS[name](
        **{
            param: loader()
            for param, loader in input_loaders.items()
            if param in report_params
        }
    )
