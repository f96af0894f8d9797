"""Test audits and reports on boundary cases small enough to verify by hand."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from shelfmark.analytics.items import (
    chained_price_index,
    cheapest_premises,
    rolling_item_prices,
)
from shelfmark.analytics.series import fill_daily, latest_prices, price_spells
from shelfmark.audits.before_load import incoming_price_jumps, row_fates
from shelfmark.audits.feed_files import find_cast_failures, profile_files
from shelfmark.audits.reconciliation import (
    coverage_gaps,
    reconcile,
    rows_missed_by_catch_up,
)
from shelfmark.audits.stored_prices import (
    audit_log,
    daily_volume_alerts,
    premise_freshness,
    price_outliers,
)
from shelfmark.audits.versions import (
    profile_late_arrivals,
    revision_history,
    count_version_changes,
)
from shelfmark.models.recoding import recoded_premise_groups
from shelfmark.models.trends import item_price_trends
from shelfmark.schema import DOWNLOADED_FILE, LOAD_LOG, VERSION_COLUMNS
from shelfmark.session import create_literal_df
from shelfmark.sources.conform import conform
from shelfmark.sources.export import FEED_TEXT, PRICE_FEED
from tests.support import day, make_prices_df, collect_multiset


def date_at_offset(offset):
    """Return the date ``offset`` days after 2022-01-01 as an ISO string."""
    return str(date(2022, 1, 1) + timedelta(days=offset))


def in_order(df, sort_column, *columns):
    return [tuple(row) for row in df.orderBy(sort_column).select(*columns).collect()]


def downloads(spark, *versions):
    """Build successive versions of one file, fetched an hour apart, from (day offset, premise, price) tuples."""
    rows = [
        (
            datetime(2022, 2, 1) + timedelta(hours=hour),
            day("2022-01"),
            day(date_at_offset(offset)),
            premise,
            1,
            price,
        )
        for hour, version in enumerate(versions)
        for offset, premise, price in version
    ]
    return conform(create_literal_df(spark, rows, DOWNLOADED_FILE.ddl), VERSION_COLUMNS)


def make_monthly_feed(spark, *files):
    """Build a raw feed of consecutive monthly files, starting January 2022, from (day offset, premise, price) tuples."""
    rows = [
        (date(2022, month, 1), day(date_at_offset(offset)), premise, 1, price)
        for month, file in enumerate(files, start=1)
        for offset, premise, price in file
    ]
    return create_literal_df(spark, rows, PRICE_FEED.ddl)


def build_feed_df(spark, *files):
    return conform(make_monthly_feed(spark, *files), ["file_month"])


def build_load_log_df(spark, counts):
    return create_literal_df(
        spark,
        [
            (day(date_at_offset(offset)), None, None, count)
            for offset, count in counts.items()
        ],
        LOAD_LOG.ddl,
    )


def test_price_spells_span_gaps_and_nulls_and_restart_on_each_price_change(spark):
    prices_df = make_prices_df(
        spark,
        [
            (date_at_offset(n), 1, 1, price)
            for n, price in [(0, 2), (1, None), (90, 2), (91, 3), (92, 2)]
        ],
    )
    spells = in_order(
        price_spells(prices_df), "first_date", "price", "observations", "price_change"
    )
    assert spells == [(2, 2, None), (3, 1, 1), (2, 1, -1)]


def test_forward_fill_stops_after_six_days_or_at_next_price_or_max_date(spark):
    prices_df = make_prices_df(
        spark,
        [
            (date_at_offset(n), 1, 1, price)
            for n, price in [(0, 1), (2, 2), (20, 3), (21, None)]
        ],
    )
    filled = in_order(fill_daily(prices_df), "date", "price", "age_days")
    assert filled == [(1, 0), (1, 1), *((2, age) for age in range(7)), (3, 0), (3, 1)]


def test_rolling_mean_is_observation_weighted_over_28_days(spark):
    prices_df = make_prices_df(
        spark,
        [
            (date_at_offset(0), 1, 1, 1),
            (date_at_offset(0), 2, 1, 1),
            (date_at_offset(27), 1, 1, 4),
            (date_at_offset(28), 1, 1, 6),
        ],
    )
    assert in_order(rolling_item_prices(prices_df), "date", "mean_price_28d") == [
        (1,),
        (2,),
        (5,),
    ]


def test_cheapest_premises_breaks_ties_by_latest_date_then_lexicographic_code(spark):
    prices_df = make_prices_df(
        spark,
        [
            (date_at_offset(0), 7, 1, 1),
            (date_at_offset(1), 7, 1, 5),
            (date_at_offset(2), 9, 1, 5),
            (date_at_offset(2), 10, 1, 5),
        ],
    )
    assert in_order(cheapest_premises(prices_df), "place", "premise_code") == [
        ("10",),
        ("9",),
        ("7",),
    ]


def test_price_index_ignores_new_and_returning_premises(spark):
    by_month = {"2022-01": {1: 2, 2: 4}, "2022-03": {1: 3, 3: 90}, "2022-04": {2: 50}}
    rows = [
        (month, premise, 1, price)
        for month, prices in by_month.items()
        for premise, price in prices.items()
    ]
    index = in_order(
        chained_price_index(make_prices_df(spark, rows)),
        "year_month",
        "matched_premises",
        "price_index",
    )
    assert index == [(0, 100), (1, pytest.approx(150)), (0, pytest.approx(150))]


def test_price_trends_use_only_within_premise_changes(spark):
    doubling = [
        (date_at_offset(0), "dear", 1, 100),
        (date_at_offset(28), "dear", 1, 200),
        (date_at_offset(60), "cheap", 1, 1),
        (date_at_offset(88), "cheap", 1, 2),
    ]
    too_short = [(date_at_offset(0), 1, 2, 1), (date_at_offset(27), 1, 2, 2)]
    trends = in_order(
        item_price_trends(make_prices_df(spark, doubling + too_short)),
        "item_code",
        "monthly_factor",
    )
    assert trends == [(pytest.approx(2 ** (365.25 / 12 / 28)),), (None,)]


def test_outlier_threshold_of_5x_median_is_exclusive_and_requires_five_prices(spark):
    by_item = {"many": [0, 1.99, 2, 10, 50, 50.01], "few": [-1, 1, 1, 1, 900]}
    rows = [
        (date_at_offset(0), premise, item, price)
        for item, prices in by_item.items()
        for premise, price in enumerate(prices)
    ]
    outliers = in_order(
        price_outliers(make_prices_df(spark, rows)), "price", "median_price", "reason"
    )
    assert outliers == [
        (None, "not_positive"),
        (10, "not_positive"),
        (10, "low"),
        (10, "high"),
    ]


@pytest.mark.parametrize(
    ("rows", "alert"), [(1, "low"), (2, "ok"), (8, "ok"), (9, "high")]
)
def test_volume_baseline_is_same_weekday_median_of_previous_four_weeks(
    spark, rows, alert
):
    counts = [3, 0, 50, 5, rows]
    weekly_rows = [
        (date_at_offset(7 * week), premise, 1, 1)
        for week, count in enumerate(counts)
        for premise in range(count)
    ]
    alerts = in_order(
        daily_volume_alerts(make_prices_df(spark, weekly_rows)),
        "date",
        "baseline",
        "alert",
    )
    assert alerts == [(None, "unknown")] * 28 + [(4, alert)]


def test_price_jumps_are_measured_from_previous_positive_price(spark):
    stored_df = make_prices_df(
        spark,
        [
            (date_at_offset(0), 1, 1, 90),
            (date_at_offset(1), 1, 1, 3),
            (date_at_offset(2), 1, 1, 0),
            (date_at_offset(9), 1, 1, 9),
        ],
    )
    incoming_rows = [
        (date_at_offset(2), 1, 1, 500),
        *((date_at_offset(3), 1, 1, price) for price in (1, 1.01, 8.99, 9, 9)),
    ]
    jumps_df = incoming_price_jumps(
        conform(make_prices_df(spark, incoming_rows)), stored_df
    )
    assert in_order(jumps_df, "price", "price", "previous_price") == [(1, 3), (9, 3)]


def test_version_audits_track_reinserted_rows_and_conflicting_prices(spark):
    versions_df = downloads(
        spark,
        [(0, 1, 1.0)],
        [(0, 1, 1.0), (0, 1, 2.0)],
        [(0, None, 1.0)],
        *[[(0, 1, 1.001)]] * 2
    )
    history_df = revision_history(versions_df).selectExpr(
        "price", "hour(valid_from)", "hour(valid_to)"
    )
    assert collect_multiset(history_df) == Counter([(1, 0, 2), (2, 1, 2), (1, 3, None)])
    assert in_order(
        count_version_changes(versions_df),
        "fetched_at",
        "added",
        "removed",
        "changed",
        "identical",
    ) == [
        (1, 0, 0, False),
        (0, 0, 1, False),
        (0, 1, 0, False),
        (1, 0, 0, False),
        (0, 0, 0, True),
    ]


def test_lateness_is_measured_from_watermark_of_earlier_downloads(spark):
    versions_df = downloads(
        spark,
        [(0, 1, 1.0), (10, 1, 1.0), (400, 1, 1.0)],
        [(0, 1, 1.0), (7, 1, 1.0), (20, 1, 1.0)],
    )
    assert collect_multiset(profile_late_arrivals(versions_df)) == Counter(
        [(0, 3, 0.75), (3, 1, 1.0)]
    )


def test_premises_are_linked_only_by_identical_reports_of_at_least_five_items(spark):
    reports = [
        (0, "b", 5),
        (0, "c", 5),
        (0, "more", 6),
        (1, "c", 5),
        (1, "a", 5),
        (2, "a", 4),
        (2, "short", 4),
    ]
    rows = [
        (date_at_offset(offset), premise, item, 1)
        for offset, premise, item_count in reports
        for item in range(item_count)
    ]
    groups = in_order(
        recoded_premise_groups(make_prices_df(spark, rows)),
        "premise_code",
        "group_code",
        "group_size",
    )
    assert groups == [("a", 3)] * 3 + [("more", 1), ("short", 1)]


def test_version_changes_are_counted_across_bitmask_boundaries(spark):
    versions = [
        [(0, 1, 1.0), (0, 2, float(hour // 2)), *[(0, 3, 1.0)] * (hour % 2)]
        for hour in range(130)
    ]
    changes_df = count_version_changes(downloads(spark, *versions))
    expected = [
        (2, 0, 0, 0),
        *((1, 0, 0, 2) if hour % 2 else (0, 1, 1, 1) for hour in range(1, 130)),
    ]
    assert (
        in_order(changes_df, "fetched_at", "added", "removed", "changed", "unchanged")
        == expected
    )


def test_rows_are_classified_by_first_matching_outcome(spark):
    january_rows = [
        (0, None, math.nan),
        (0, 1, math.nan),
        (0, 2, math.nan),
        (0, 2, 1.0),
        (0, 2, 1.004),
    ]
    january_rows += [(0, 3, 1.0), (0, 3, None), (0, 4, math.inf)]
    feed_df = build_feed_df(
        spark, january_rows, [(0, 1, 1.0), (0, 3, 1.0), (0, 4, 1.0), (0, 5, None)]
    )
    outcomes = row_fates(
        feed_df, make_prices_df(spark, [(date_at_offset(0), 1, 1, 9)])
    ).collect()
    assert {
        (month.month, outcome): row_count for month, outcome, row_count in outcomes
    } == {
        **{(1, outcome): 1 for outcome in ("null_key", "stored", "new", "repeat")},
        **{
            (1, "invalid_price"): 2,
            (1, "conflict"): 2,
            (2, "stored"): 1,
            (2, "earlier_file"): 2,
            (2, "new"): 1,
        },
    }


def test_coverage_gaps_are_limited_to_start_date_through_watermark(spark):
    feed_df = build_feed_df(
        spark,
        [(0, 1, math.nan), (0, 1, 2.0), (1, None, 1.0), (2, 2, 1.0), (5, 1, 1.0)],
        [(1, 1, 1.0)],
    )
    gaps_df = coverage_gaps(
        feed_df,
        make_prices_df(spark, [(date_at_offset(2), 1, 1, None)]),
        build_load_log_df(spark, {2: 1, 4: 0}),
    )
    assert collect_multiset(gaps_df) == Counter(
        [
            (day(date_at_offset(0)), day(date_at_offset(1)), 2, 2, 0),
            (day(date_at_offset(3)), day(date_at_offset(4)), 2, 0, 1),
        ]
    )


def test_audit_log_reports_each_status(spark):
    stored_df = make_prices_df(
        spark, [(date_at_offset(offset), 1, 1, None) for offset in (0, 2, 3, 4, 5, 6)]
    )
    audit_df = audit_log(
        stored_df, build_load_log_df(spark, {1: None, 2: None, 3: -1, 4: 1, 5: 2, 6: 0})
    )
    statuses = ["unlogged", "no_rows", "no_count", "no_count", "match", "over", "under"]
    assert in_order(audit_df, "date", "status", "stored_rows") == [
        (status, status != "no_rows") for status in statuses
    ]


def test_freshness_excludes_report_dates_from_gaps_and_allows_dates_after_watermark(
    spark,
):
    rows = [
        (date_at_offset(0), 1, 1, 1),
        (date_at_offset(1), 1, 1, 1),
        (date_at_offset(1), 1, 2, None),
        (date_at_offset(5), 1, 1, 1),
        (date_at_offset(9), "01", 1, 1),
    ]
    freshness_df = premise_freshness(
        make_prices_df(spark, rows), day(date_at_offset(7))
    )
    assert in_order(freshness_df, "premise_code", *freshness_df.columns[3:]) == [
        (1, 1, 0, -2),
        (3, 2, 3, 2),
    ]


def test_file_profile_counts_raw_values(spark):
    prices = [
        math.nan,
        math.nan,
        0.0,
        -0.0,
        None,
        1.001,
        1.002,
        99999999.994,
        -99999999.995,
    ]
    raw_df = make_monthly_feed(
        spark, [*((30, 1, price) for price in prices), (-1, None, 1.0), (31, 2, 1.0)]
    )
    assert collect_multiset(profile_files(raw_df)) == {
        (
            day(date_at_offset(0)),
            11,
            9,
            1,
            1,
            3,
            2,
            1,
            1,
            2,
            1,
            day(date_at_offset(-1)),
            day(date_at_offset(31)),
        ): 1
    }


def test_cast_failures_distinguish_malformed_from_out_of_range(spark):
    # These rows intentionally include invalid values.
    values = [
        ("2023-02-29", "99999999.995"),
        (" 2024-02-29 ", "99999999.994"),
        ("", "1,5"),
        (None, "1,5"),
    ]
    text_df = create_literal_df(
        spark,
        [
            (day(date_at_offset(0)), date_str, "", "", amount)
            for date_str, amount in values
        ],
        FEED_TEXT.ddl,
    )
    assert set(find_cast_failures(text_df).drop("file_month").collect()) == {
        ("day_text", "2023-02-29", "out_of_range", 1),
        ("day_text", "", "malformed", 1),
        ("amount", "99999999.995", "out_of_range", 1),
        ("amount", "1,5", "malformed", 2),
    }


def test_reconcile_matches_key_only_if_all_valid_feed_prices_equal_stored_price(spark):
    stored_rows = [
        (date_at_offset(0), 1, 1, None),
        (date_at_offset(0), 2, 1, 2),
        *((date_at_offset(1), premise, 1, 1) for premise in (1, 2, "03")),
    ]
    january_rows = [
        (0, 1, None),
        (0, 2, 2.004),
        (0, 2, math.nan),
        (1, 1, 1.0),
        (1, 2, math.inf),
        (1, 3, 1.0),
    ]
    reconciled_df = reconcile(
        build_feed_df(spark, january_rows, [(1, 1, None)]),
        make_prices_df(spark, stored_rows),
    )
    assert in_order(reconciled_df, "date", *reconciled_df.columns[1:]) == [
        (0, 0, 2, 0, True),
        (1, 2, 0, 1, False),
    ]


def test_catch_up_misses_rows_before_watermark_and_keys_only_in_wrong_file(spark):
    feed_df = build_feed_df(
        spark,
        [(4, 1, 1.0), (4, 2, math.nan), (5, 3, 1.0), (40, 4, 1.0), (40, 5, 1.0)],
        [(40, 5, 1.0)],
    )
    missed_df = rows_missed_by_catch_up(
        feed_df,
        make_prices_df(spark, [(date_at_offset(4), 1, 1, 9)]),
        day(date_at_offset(5)),
    )
    assert in_order(missed_df, "premise_code", "premise_code", "reason") == [
        ("2", "before_mark"),
        ("4", "wrong_file"),
    ]


def test_latest_prices_skips_nulls_but_keeps_zeros_and_repeated_prices(spark):
    rows = [
        (date_at_offset(0), 1, 1, 5),
        (date_at_offset(1), 1, 1, 0),
        (date_at_offset(2), 1, 1, 0),
        (date_at_offset(3), 1, 1, None),
        (date_at_offset(0), 2, 1, -1),
    ]
    latest_df = latest_prices(
        make_prices_df(spark, [*rows, (date_at_offset(0), 3, 1, None)])
    )
    assert in_order(latest_df, "premise_code", *latest_df.columns[2:]) == [
        (day(date_at_offset(2)), 0, day(date_at_offset(1)), 0, 3),
        (day(date_at_offset(0)), -1, None, None, 1),
    ]
