"""Test that load previews match the results of the actual loads."""

from collections import Counter

import pytest

from shelfmark.errors import LoadRefused
from shelfmark.operators import queries
from shelfmark.plans.backfill import backfill
from shelfmark.plans.catch_up import catch_up
from shelfmark.replay import NOW, ReplayEnvironment
from shelfmark.schema import LOAD_LOG
from shelfmark.sources.export import PRICE_FEED, STORED_PRICE
from tests.support import collect_multiset

pytestmark = pytest.mark.parametrize(
    ("export", "accepted"), [("sf0.001", True), ("refusing", False)]
)


def run_actual_load(spark, export_dir, load_fn, group_column):
    """Run a load and return whether it was accepted, inserted row counts by ``group_column``, and its log rows."""
    replay = ReplayEnvironment(spark, export_dir, PRICE_FEED, STORED_PRICE, LOAD_LOG)
    try:
        result = load_fn(replay.feed, replay.warehouse, now=NOW)
    except LoadRefused:
        return False, Counter(), Counter()
    return (
        True,
        Counter(row[group_column] for row in result.inserted.collect()),
        collect_multiset(result.logged),
    )


def get_preview_counts(preview_df, accepted):
    rows = preview_df.collect()
    assert {row.accepted for row in rows} == {accepted}
    return Counter({row[0]: row.records_loaded for row in rows})


def test_backfill_matches_previews(spark, exports, export, accepted):
    export_dir = exports[export]
    counts_by_file = get_preview_counts(
        queries.count_loaded_per_file(spark, export_dir), accepted
    )
    log_rows = collect_multiset(queries.build_log_rows(spark, export_dir))
    assert run_actual_load(spark, export_dir, backfill, "file_month") == (
        accepted,
        counts_by_file,
        log_rows,
    )
    assert queries.total_loaded(spark, export_dir).collect() == [
        (counts_by_file.total(), accepted)
    ]


def test_catch_up_matches_previews(spark, exports, export, accepted):
    export_dir = exports[export]
    counts_by_day = get_preview_counts(
        queries.count_loaded_per_day(spark, export_dir), accepted
    )
    log_rows = collect_multiset(queries.filter_loggable(spark, export_dir))
    assert run_actual_load(spark, export_dir, catch_up, "date") == (
        accepted,
        counts_by_day,
        log_rows,
    )
