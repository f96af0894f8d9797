"""Streaming catch-up: load the new keys of each file version as it lands, including late-arriving data."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.periods import file_name
from shelfmark.functions.prices import has_null_key, price_sum, prices_differ
from shelfmark.operators.joins import skew_safe_join
from shelfmark.operators.keys import (
    CONFLICT,
    INVALID_PRICE,
    NULL_KEY,
    VALID,
    collect_months,
    verdict,
)
from shelfmark.operators.load_log import add_to_log, compact_log_writes
from shelfmark.schema import (
    DEFAULT_PREFIX,
    JOIN_KEY,
    KEY,
    LANDED_FILES,
    PRICES,
    VERSION_COLUMNS,
)
from shelfmark.session import create_literal_df, run_concurrently
from shelfmark.storage.scratch import Scratch
from shelfmark.storage.warehouse import Draft, Folders, Snapshot, Warehouse
from shelfmark.streaming.arrivals import ArrivalBatch, LandedFile
from shelfmark.streaming.landing import LandingZone

_STREAMED_PRICES = PRICES.including(*VERSION_COLUMNS)
_VERSION_DDL = "fetched_at timestamp_ntz, file_month date"


def start_catch_up(
    landing: LandingZone,
    warehouse: Warehouse,
    prefix: str = DEFAULT_PREFIX,
    full_addresses: bool = False,
) -> StreamingQuery:
    """Load file versions ordered by ``fetched_at`` and ``file_month``, and log the days with inserted rows.

    A file with an invalid schema, or whose new rows violate the key constraint or the price type, is rejected whole
    without blocking later files. ``LANDED_FILES`` records each outcome. The checkpoint replaces the high-water mark,
    so rows older than that mark are loaded too. With ``full_addresses`` the log identifies files by their full path.
    """
    process_batch = partial(load_versions, prefix=prefix, full_addresses=full_addresses)
    return landing.feed_files_into(
        warehouse, VERSION_COLUMNS, "catch_up_stream", process_batch
    )


def load_versions(
    draft: Draft,
    arrivals: ArrivalBatch,
    prefix: str = DEFAULT_PREFIX,
    full_addresses: bool = False,
) -> None:
    """Load a batch of file versions as if they were loaded sequentially. Already processed versions are skipped."""
    spark = draft.warehouse.spark
    landed_df = draft.consult(LANDED_FILES)
    versions = sorted(
        arrivals.rows.groupBy(*VERSION_COLUMNS, "path")
        .agg(
            F.bool_or(has_null_key()).alias("has_null_key"),
            collect_months().alias("months"),
            F.coalesce(F.max("date"), "file_month").cast("string").alias("last_date"),
        )
        .join(
            landed_df.filter(F.col("last_date").isNotNull()),
            list(VERSION_COLUMNS),
            "left_anti",
        )
        .collect()
    )
    price_folders, rejections = _stage_valid_versions(draft, arrivals.rows, versions)
    draft.attach(PRICES, price_folders)

    outcomes_df = _build_file_outcomes(arrivals, versions, rejections, landed_df)
    inserted_df = draft.warehouse.read_folders(_STREAMED_PRICES, price_folders)
    daily_df = inserted_df.groupBy(*VERSION_COLUMNS, "date").agg(
        F.count("*").alias("rows"), F.sum("price").alias("price")
    )
    daily_df = outcomes_df.join(
        daily_df.withColumn("was_read", F.lit(True)),
        [*VERSION_COLUMNS, "was_read"],
        "left",
    )
    file_url = F.col("path") if full_addresses else file_name("file_month", prefix)
    landed_df = landed_df.unionByName(_aggregate_file_totals(daily_df)).hint(
        "rebalance"
    )
    writes = [
        partial(add_to_log, draft, _build_log_rows(daily_df, file_url)),
        partial(draft.replace, LANDED_FILES, landed_df),
    ]
    run_concurrently(spark, writes)


def get_file_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return each landed file's load totals and ``outcome``: ``loaded``, ``bad_rows`` or why it was not read."""
    rejection_reason = F.when(
        F.col("refusal").isin(NULL_KEY, INVALID_PRICE, CONFLICT), "bad_rows"
    ).otherwise(F.col("refusal"))
    outcome = F.coalesce(rejection_reason, F.lit("loaded")).alias("outcome")
    return snapshot.read(LANDED_FILES).select(
        "path", *VERSION_COLUMNS, outcome, "records_loaded", "days_logged", "price_sum"
    )


def _stage_valid_versions(
    draft: Draft, batch_df: DataFrame, versions: Sequence[Row]
) -> tuple[Folders, dict[tuple, str]]:
    """Stage the prices of valid versions, and return the staged folders and the reason for each rejection.

    The batch is shuffled once, for the anti-join against the stored keys. Each version's candidate rows for the new
    keys are materialized and used to resolve rejections first, so prices are written once however many versions fail.
    """
    spark = draft.warehouse.spark
    rejections = {
        _get_version_key(file): NULL_KEY for file in versions if file.has_null_key
    }
    candidate_versions = sorted(set(map(_get_version_key, versions)) - set(rejections))
    if not candidate_versions:
        return {}, rejections
    ranked_versions = [
        (*version, rank) for rank, version in enumerate(candidate_versions)
    ]
    ranks_df = create_literal_df(spark, ranked_versions, f"{_VERSION_DDL}, turn int")
    stored_df = draft.consult(
        PRICES,
        {month for file in versions if not file.has_null_key for month in file.months},
    )
    candidates_df = (
        skew_safe_join(
            batch_df.join(ranks_df, list(VERSION_COLUMNS)),
            stored_df.select(*KEY),
            JOIN_KEY,
            "left_anti",
        )
        .groupBy(*JOIN_KEY, "turn")
        .agg(
            F.min("price").alias("price"),
            verdict(F.bool_or("bad_price"), prices_differ()).alias("verdict"),
        )
    )
    with Scratch(spark, "offers") as scratch:
        candidates_df = scratch.table(candidates_df)
        rejected_ranks = _resolve_rejections(candidates_df, scratch)
        price_folders = draft.stage(
            _STREAMED_PRICES,
            _get_earliest_candidates(candidates_df, rejected_ranks, "price").join(
                ranks_df, "turn"
            ),
        )
    return price_folders, rejections | {
        candidate_versions[rank]: reason for rank, reason in rejected_ranks.items()
    }


def _resolve_rejections(candidates_df: DataFrame, scratch: Scratch) -> dict[int, str]:
    """Map the load-order rank (``turn``) of each rejected version to its rejection reason.

    Only keys with an invalid candidate can cause a rejection, so only those are checked. Rejecting a version can only
    expose more keys of later versions, never fewer, so rejections are final and the loop ends when a pass finds none.
    """
    is_invalid = F.col("verdict") != VALID
    rejected_ranks = {}
    if candidates_df.filter(is_invalid).isEmpty():
        return rejected_ranks
    invalid_keys_df = scratch.table(candidates_df.filter(is_invalid).select(*KEY))
    affected_df = scratch.table(
        candidates_df.join(invalid_keys_df, JOIN_KEY, "left_semi")
    )
    while True:
        violations_df = _get_earliest_candidates(
            affected_df, rejected_ranks, "verdict"
        ).filter(is_invalid)
        if not (
            new_rejections := violations_df.groupBy("turn")
            .agg(F.min("verdict"))
            .collect()
        ):
            return rejected_ranks
        rejected_ranks.update(new_rejections)


def _get_earliest_candidates(
    candidates_df: DataFrame, rejected_ranks: Collection[int], column: str
) -> DataFrame:
    eligible_df = candidates_df.filter(~F.col("turn").isin(list(rejected_ranks)))
    return eligible_df.groupBy(JOIN_KEY).agg(
        F.min("turn").alias("turn"), F.min_by(column, "turn").alias(column)
    )


def _build_file_outcomes(
    arrivals: ArrivalBatch,
    versions: Sequence[Row],
    rejections: dict[tuple, str],
    landed_df: DataFrame,
) -> DataFrame:
    """Build one row per version read in this batch, and per new file that was empty or rejected before reading."""
    spark = landed_df.sparkSession
    ddl = f"path string, {_VERSION_DDL}, refusal string, last_date string, was_read boolean"
    files_by_version = {_get_version_key(file): file for file in versions}
    read_outcomes = [
        (file.path, *key, rejections.get(key), file.last_date, True)
        for key, file in files_by_version.items()
    ]
    unread_outcomes = [
        (file.path, *_get_version_key(file), file.refusal, None, False)
        for file in arrivals.files
        if file.refusal
        or (
            all(_get_version_key(file))
            and _get_version_key(file) not in files_by_version
        )
    ]
    return (
        create_literal_df(spark, unread_outcomes, ddl)
        .join(landed_df, "path", "left_anti")
        .union(create_literal_df(spark, read_outcomes, ddl))
    )


def _aggregate_file_totals(daily_df: DataFrame) -> DataFrame:
    return daily_df.groupBy(
        "path",
        *VERSION_COLUMNS,
        "refusal",
        F.col("last_date").cast("date").alias("last_date"),
    ).agg(
        F.zeroifnull(F.sum("rows")).alias("records_loaded"),
        F.count("date").alias("days_logged"),
        price_sum().alias("price_sum"),
    )


def _build_log_rows(daily_df: DataFrame, file_url: Column) -> DataFrame:
    log_writes_df = daily_df.filter(F.col("date").isNotNull()).select(
        F.struct(*VERSION_COLUMNS).alias("write_id"),
        F.col("date").alias("processed_date"),
        F.col("fetched_at").alias("processed_at"),
        file_url.alias("file_url"),
        F.col("rows").alias("records_loaded"),
    )
    return compact_log_writes(log_writes_df)


def _get_version_key(file: Row | LandedFile) -> tuple:
    return file.fetched_at, file.file_month
