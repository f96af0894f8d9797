"""Materialized views that streaming jobs update incrementally from incoming files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.periods import truncate_to_month
from shelfmark.operators.keys import get_affected_months
from shelfmark.operators.spans import merge_spans
from shelfmark.schema import (
    JOIN_KEY,
    KEY,
    KEY_TYPES,
    PRICE_TYPE,
    SERIES_KEY,
    VERSION_COLUMNS,
    Table,
)
from shelfmark.session import union_all
from shelfmark.sources.conform import filter_complete_keys, filter_valid_rows
from shelfmark.storage.warehouse import Draft, Warehouse, each_route
from shelfmark.streaming.landing import LandingZone

_TIMESTAMP_TYPE = "timestamp_ntz"

DAILY_TOTALS = Table(
    "daily_totals",
    {
        "date": "date",
        "rows_seen": "bigint",
        "key_count": "bigint",
        "first_seen_at": _TIMESTAMP_TYPE,
        "completed_at": _TIMESTAMP_TYPE,
    },
    dated_by="date",
)
SEEN_KEYS = Table(
    "seen_keys",
    {**KEY_TYPES, "fetched_at": _TIMESTAMP_TYPE, "rows_seen": "bigint"},
    dated_by="date",
)

CURRENT_PRICES = Table(
    "current_prices",
    {
        "premise_code": "string",
        "item_code": "string",
        "date": "date",
        "price": PRICE_TYPE,
        "fetched_at": _TIMESTAMP_TYPE,
    },
)

CORRECTION_ALERTS = Table(
    "correction_alerts",
    {
        **KEY_TYPES,
        "fetched_at": _TIMESTAMP_TYPE,
        "previous_fetched_at": _TIMESTAMP_TYPE,
        "old_price": PRICE_TYPE,
        "new_price": PRICE_TYPE,
    },
    dated_by="date",
)
LAST_PUBLISHED = Table(
    "last_published",
    {**KEY_TYPES, "fetched_at": _TIMESTAMP_TYPE, "new_price": PRICE_TYPE},
    dated_by="date",
)

REPORTING_SESSIONS = Table(
    "reporting_sessions",
    {
        "premise_code": "string",
        "first_date": "date",
        "last_date": "date",
        "row_count": "bigint",
    },
    dated_by="last_date",
)


def start_daily_totals(landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Maintain ``DAILY_TOTALS``: each date's row and distinct key counts, and when its first and last new keys arrived."""
    return landing.feed_into(
        warehouse, VERSION_COLUMNS, DAILY_TOTALS.name, update_daily_totals
    )


def update_daily_totals(draft: Draft, rows: DataFrame) -> None:
    """Merge rows into ``SEEN_KEYS`` and recompute totals for the affected months. Arrival order does not matter."""
    months = get_affected_months(rows)
    incoming_df = filter_complete_keys(rows).select(
        *KEY, "fetched_at", F.lit(1).alias("rows_seen")
    )
    grouped_by_key = union_all(
        [draft.base.read(SEEN_KEYS, months), incoming_df]
    ).groupBy(*KEY)
    draft.replace(
        SEEN_KEYS,
        grouped_by_key.agg(
            F.min("fetched_at").alias("fetched_at"),
            F.sum("rows_seen").alias("rows_seen"),
        ),
        months,
    )
    totals_df = (
        draft.read(SEEN_KEYS, months)
        .groupBy("date")
        .agg(
            F.sum("rows_seen").alias("rows_seen"),
            F.count("*").alias("key_count"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("completed_at"),
        )
    )
    draft.replace(DAILY_TOTALS, totals_df, months)


def start_current_prices(landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Maintain ``CURRENT_PRICES``: the latest price for each series, by date and then download time."""
    return landing.feed_into(
        warehouse, VERSION_COLUMNS, CURRENT_PRICES.name, update_current_prices
    )


def update_current_prices(draft: Draft, rows: DataFrame) -> None:
    """Keep the maximum ``(date, fetched_at, price)`` per series, so updates are idempotent and order-independent.

    The whole table is overwritten each time: it has one row per series, and a monthly file affects most of them.
    """
    latest_record = F.max(F.struct("date", "fetched_at", "price")).alias("newest")
    incoming_df = rows.select(CURRENT_PRICES.columns).dropna()
    candidates_df = draft.base.read(CURRENT_PRICES).unionByName(incoming_df)
    draft.replace(
        CURRENT_PRICES,
        candidates_df.groupBy(*SERIES_KEY)
        .agg(latest_record)
        .select(*SERIES_KEY, "newest.*"),
    )


def start_correction_alerts(
    landing: LandingZone, warehouse: Warehouse
) -> StreamingQuery:
    """Append to ``CORRECTION_ALERTS`` whenever a download changes a key's price. Downloads must land in order."""
    return landing.feed_into(
        warehouse, VERSION_COLUMNS, CORRECTION_ALERTS.name, update_correction_alerts
    )


def update_correction_alerts(draft: Draft, rows: DataFrame) -> None:
    """Compare each key's maximum price per download with the previous one, which may come from an earlier batch.

    Downloads no newer than a key's stored state are ignored for that key, so a replay raises no alerts.
    """
    months = get_affected_months(rows)
    incoming_df = (
        filter_valid_rows(rows)
        .groupBy(*KEY, "fetched_at")
        .agg(F.max("price").alias("new_price"))
    )
    state_df = draft.base.read(LAST_PUBLISHED, months).withColumn(
        "remembered_at", F.col("fetched_at")
    )
    version_window = Window.partitionBy(JOIN_KEY).orderBy("fetched_at")
    window_columns = {
        "previous_fetched_at": F.lag("fetched_at").over(version_window),
        "old_price": F.lag("new_price").over(version_window),
        "is_latest": F.lead("fetched_at").over(version_window).isNull(),
    }
    price_changed = F.col("previous_fetched_at").isNotNull() & ~F.col(
        "old_price"
    ).eqNullSafe(F.col("new_price"))
    versions_df = (
        union_all([incoming_df, state_df])
        .withColumn(
            "known_until", F.max("remembered_at").over(Window.partitionBy(JOIN_KEY))
        )
        .filter(
            F.col("remembered_at").eqNullSafe(F.col("known_until"))
            | (F.col("fetched_at") > F.col("known_until"))
        )
        .withColumns(window_columns)
        .withColumn(
            "route",
            each_route(
                F.when(price_changed, "alert"), F.when(F.col("is_latest"), "latest")
            ),
        )
    )
    staged_by_route = draft.stage_routed(CORRECTION_ALERTS, versions_df, "route")
    draft.attach(CORRECTION_ALERTS, staged_by_route.get("alert", {}))
    draft.swap(LAST_PUBLISHED, staged_by_route.get("latest", {}), months)


def start_reporting_sessions(
    landing: LandingZone, warehouse: Warehouse, max_step_days: int = 14
) -> StreamingQuery:
    """Maintain ``REPORTING_SESSIONS``: each premise's report dates, sessionized with a maximum gap of ``max_step_days``."""
    update = partial(update_reporting_sessions, max_step_days=max_step_days)
    return landing.feed_into(warehouse, (), REPORTING_SESSIONS.name, update)


def update_reporting_sessions(
    draft: Draft, rows: DataFrame, max_step_days: int
) -> None:
    """Merge new report dates into the stored sessions; a late-arriving date may merge two sessions.

    Sessions that ended more than ``max_step_days`` before the batch's earliest date cannot change, so month
    partitions before that cutoff are not read.
    """
    reports_df = rows.dropna(subset=["premise_code", "date"])
    start_month = reports_df.agg(
        truncate_to_month(F.date_sub(F.min("date"), max_step_days)).cast("string")
    ).first()[0]
    months = (
        draft.base.months_from(REPORTING_SESSIONS, start_month) if start_month else []
    )
    daily_spans_df = (
        reports_df.groupBy("premise_code", F.col("date").alias("first_date"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("last_date", F.col("first_date"))
    )
    spans_df = union_all([draft.base.read(REPORTING_SESSIONS, months), daily_spans_df])
    draft.replace(
        REPORTING_SESSIONS,
        merge_spans(spans_df, ["premise_code"], max_step_days, ["row_count"]),
        months,
    )
