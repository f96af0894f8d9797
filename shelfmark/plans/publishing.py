"""The two steps shared by backfill and catch-up: stage the new rows, then publish them with their log rows.

Staging is the expensive step, so its output is reused. A load records a write intent before staging. If it is
interrupted after the write completes, the next load publishes the staged rows. A load that loses a commit race, or is
recovered after other jobs have run, only drops the keys that have been stored in the meantime.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import cached_property
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.errors import LoadRefused, WriteConflict
from shelfmark.functions.periods import truncate_to_month
from shelfmark.operators.keys import VALID, first_offers, filter_new_keys
from shelfmark.operators.load_log import (
    MAX_LOGGED_COUNT,
    add_to_log,
    build_catch_up_log,
    build_backfill_log,
)
from shelfmark.schema import KEY, LOAD_LOG, PRICES, Table
from shelfmark.sources.feed import FeedFile, MonthlyFeed
from shelfmark.storage.warehouse import (
    MAX_ATTEMPTS,
    Draft,
    Folders,
    Snapshot,
    Warehouse,
    retry_on_conflict,
)

# Loaded rows include their source file's month, so per-file counts can be computed from the rows actually written.
LOADED_PRICES = PRICES.including("file_month")
BACKFILLED_DATES = Table("backfilled_dates", {"file_month": "date", "date": "date"})

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedLoad:
    """Validated new rows staged in storage, with the metadata needed to log them.

    The rows were written to ``target`` after deduplication against the stored ``months`` as of version ``checked``.
    If ``seen_dates`` is set, every date in every file is logged; otherwise only dates with inserted rows are.
    """

    job: str
    run: str
    now: str
    file_urls: dict[str, str]
    checked: int
    months: list[str]
    target: str
    seen_dates: Folders | None = None
    prices: Folders = field(default_factory=dict)

    def url_of(self, date_column: str) -> Column:
        urls = F.create_map(
            *map(F.lit, chain.from_iterable(self.file_urls.items()))
        ).cast("map<string, string>")
        return urls[truncate_to_month(date_column).cast("string")]


@dataclass(frozen=True)
class LoadResult:
    """The result of a successful load: the resulting snapshot, the ``inserted`` rows and the submitted log rows.

    ``resumed`` is the result of an interrupted load that was recovered just before this one, if any.
    """

    snapshot: Snapshot
    inserted: DataFrame
    logged: DataFrame
    resumed: LoadResult | None = None

    @cached_property
    def records_loaded(self) -> int:
        return self.inserted.count()

    @cached_property
    def large_counts(self) -> int:
        """The number of log rows whose count overflows a 32-bit integer and is stored in ``large_count``."""
        if self.records_loaded <= MAX_LOGGED_COUNT:
            return 0
        return self.logged.filter(F.col("records_loaded") > MAX_LOGGED_COUNT).count()


@retry_on_conflict
def run_load(
    warehouse: Warehouse, job: str, stage: Callable[[Draft], StagedLoad]
) -> LoadResult:
    """Recover interrupted loads, then stage a new load against the resulting snapshot and publish it."""
    resumed = recover_interrupted_loads(warehouse)
    with warehouse.draft(job) as draft:
        return replace(publish(draft, stage(draft)), resumed=resumed)


def stage_new_keys(
    draft: Draft,
    feed: MonthlyFeed,
    files: Sequence[FeedFile],
    incoming_df: DataFrame,
    stored_df: DataFrame,
    months: Sequence[str],
    now: datetime,
    seen_dates: Folders | None = None,
) -> StagedLoad:
    """Stage the keys of ``incoming_df`` that are not in ``stored_df``, taking each from its earliest file.

    Raises ``LoadRefused`` if any new key fails validation.
    """
    warehouse = draft.warehouse
    target = draft.new_path(PRICES)
    staged = StagedLoad(
        job=draft.job,
        run=draft.folder.name,
        now=now.isoformat(),
        file_urls={str(file.month): feed.url_of(file) for file in files},
        checked=draft.base.version,
        months=list(months),
        target=warehouse.relative(target),
        seen_dates=seen_dates,
    )
    if not files:
        return staged
    draft.announce(asdict(staged))
    try:
        routes = draft.stage_routed(
            LOADED_PRICES,
            filter_new_keys(first_offers(incoming_df), stored_df),
            "verdict",
            target,
        )
    finally:
        if not _is_complete_and_valid(warehouse, staged):
            draft.withdraw()
    valid_folders = routes.pop(VALID, {})
    if routes:
        raise _build_rejection_error(
            feed, warehouse.read_routes(LOADED_PRICES, routes, "verdict")
        )
    return replace(staged, prices=valid_folders)


def publish(draft: Draft, staged: StagedLoad) -> LoadResult:
    """Commit a staged load's prices and log rows atomically."""
    warehouse = draft.warehouse
    if (
        not staged.prices
        and not staged.seen_dates
        and draft.base.has(PRICES)
        and draft.base.has(LOAD_LOG)
    ):
        draft.withdraw()
        return LoadResult(draft.base, *_get_staged_changes(warehouse, staged))
    for _ in range(MAX_ATTEMPTS - 1):
        try:
            return _publish_on_latest(draft, staged)
        except _ConcurrentCommitError as conflict:
            logger.warning("%s checks its rows again: %s", staged.job, conflict)
    return _publish_on_latest(draft, staged)


def find_interrupted_loads(warehouse: Warehouse) -> Iterator[StagedLoad]:
    """Yield fully staged, valid loads whose runs have not finished normally; see :func:`find_resolving_snapshot`."""
    for intent in warehouse.intents():
        try:
            staged = StagedLoad(**intent.read_json())
            is_valid = _is_complete_and_valid(warehouse, staged)
            price_folders = warehouse.months_in(
                warehouse.root / staged.target / f"verdict={VALID}"
            )
        except Py4JJavaError:
            if intent.exists():
                raise
            continue
        # A run deletes its intent before deleting any rows, so the listing is complete if the intent still exists.
        if is_valid and (price_folders or staged.seen_dates) and intent.exists():
            yield replace(staged, prices=price_folders)


def find_resolving_snapshot(
    staged: StagedLoad, latest_snapshot: Snapshot
) -> Snapshot | None:
    """Return the snapshot that published a staged load or invalidated it by removing rows it depended on, if any."""
    base_snapshot = latest_snapshot.warehouse.snapshot(staged.checked)
    for snapshot in map(
        latest_snapshot.warehouse.snapshot,
        range(staged.checked + 1, latest_snapshot.version + 1),
    ):
        if snapshot.run == staged.run or base_snapshot.folders_beyond(
            snapshot, PRICES, staged.months
        ):
            return snapshot
    return None


def recover_interrupted_loads(warehouse: Warehouse) -> LoadResult | None:
    """Publish the loads staged by interrupted runs and return the last result.

    If one of those runs is actually still active, it detects that its load was published and finishes normally.
    """
    resumed = None
    for staged in find_interrupted_loads(warehouse):
        if find_resolving_snapshot(staged, warehouse.snapshot()):
            continue
        logger.warning("publishing the rows that run %s had staged", staged.run)
        try:
            with Draft(warehouse.snapshot(staged.checked), staged.job) as draft:
                resumed = replace(publish(draft, staged), resumed=resumed)
        except (WriteConflict, Py4JJavaError, PySparkException):
            # Once a load is published or invalidated, the run that staged it may delete its files.
            if not find_resolving_snapshot(staged, warehouse.snapshot()):
                raise
    return resumed


class _ConcurrentCommitError(WriteConflict):
    """Another run committed the next version first. The staged load may still be publishable on retry."""


def _is_complete_and_valid(warehouse: Warehouse, staged: StagedLoad) -> bool:
    target = warehouse.root / staged.target
    return (target / "_SUCCESS").exists() and set(target.partitions("verdict")) <= {
        VALID
    }


def _get_staged_changes(
    warehouse: Warehouse, staged: StagedLoad
) -> tuple[DataFrame, DataFrame]:
    """Return the price rows and log rows of a staged load."""
    inserted_df = warehouse.read_folders(LOADED_PRICES, staged.prices)
    now = datetime.fromisoformat(staged.now)
    if staged.seen_dates is None:
        return inserted_df, build_catch_up_log(inserted_df, now, staged.url_of)
    seen_dates_df = warehouse.read_folders(BACKFILLED_DATES, staged.seen_dates)
    return inserted_df, build_backfill_log(
        seen_dates_df, inserted_df, now, staged.url_of
    )


def _publish_on_latest(draft: Draft, staged: StagedLoad) -> LoadResult:
    warehouse = draft.warehouse
    latest_snapshot = warehouse.snapshot()
    if resolving_snapshot := find_resolving_snapshot(staged, latest_snapshot):
        if resolving_snapshot.run != staged.run:
            draft.withdraw()
            raise WriteConflict("stored prices were rewritten while the load ran")
        draft.settle(resolving_snapshot)
        return _get_published_result(staged, resolving_snapshot)
    draft.start_from(latest_snapshot)
    staged = _drop_concurrently_stored_keys(draft, staged)
    inserted_df, log_df = _get_staged_changes(warehouse, staged)
    draft.attach(PRICES, staged.prices)
    add_to_log(draft, log_df)
    if staged.seen_dates:
        draft.swap(BACKFILLED_DATES, staged.seen_dates)
    try:
        published = draft.commit(on_behalf_of=staged.run)
    except WriteConflict as conflict:
        raise _ConcurrentCommitError(*conflict.args) from conflict
    if published.folders(PRICES) != draft.folders(PRICES):
        return _get_published_result(staged, published)
    return LoadResult(published, inserted_df, log_df)


def _get_published_result(staged: StagedLoad, snapshot: Snapshot) -> LoadResult:
    """Return the result of a load published by another run, which may have dropped already stored keys first."""
    added_folders = snapshot.folders_beyond(
        snapshot.warehouse.snapshot(snapshot.version - 1), PRICES
    )
    return LoadResult(
        snapshot,
        *_get_staged_changes(snapshot.warehouse, replace(staged, prices=added_folders)),
    )


def _drop_concurrently_stored_keys(draft: Draft, staged: StagedLoad) -> StagedLoad:
    """Drop staged keys that other runs have since stored, rewriting only the affected month partitions."""
    warehouse = draft.warehouse
    added_folders = draft.base.folders_beyond(
        warehouse.snapshot(staged.checked), PRICES, months=staged.prices
    )
    if not added_folders:
        return staged
    affected_df = warehouse.read_folders(
        LOADED_PRICES, {month: staged.prices[month] for month in added_folders}
    )
    rewritten = draft.stage(
        LOADED_PRICES,
        filter_new_keys(affected_df, warehouse.read_folders(PRICES, added_folders)),
    )
    unchanged = {
        month: folders
        for month, folders in staged.prices.items()
        if month not in added_folders
    }
    return replace(staged, prices=unchanged | rewritten)


def _build_rejection_error(feed: MonthlyFeed, invalid_df: DataFrame) -> LoadRefused:
    """Build the error for the earliest invalid file, with one sample key per violation type."""
    violations = F.collect_list(F.struct("verdict", "keys", "sample")).alias("findings")
    earliest_file = (
        invalid_df.groupBy("file_month", "verdict")
        .agg(
            F.count("*").alias("keys"),
            F.min(F.struct(F.col("date").cast("string"), *KEY[1:])).alias("sample"),
        )
        .groupBy("file_month")
        .agg(violations)
        .orderBy("file_month")
        .first()
    )
    return LoadRefused(
        feed.path_of(earliest_file.file_month).name,
        {violation.verdict: violation.keys for violation in earliest_file.findings},
        [tuple(violation.sample) for violation in sorted(earliest_file.findings)],
        earliest_file.file_month,
    )
