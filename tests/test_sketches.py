"""Test the approximate reports against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from shelfmark.sketches import queries
from shelfmark.sketches.counting import QUANTILES
from shelfmark.sources.export import PRICE_FEED, STORED_PRICE
from tests.exports import read_table
from tests.support import day


@pytest.fixture(params=["sf0.1", "awkward", "empty"], scope="module")
def folder(request, exports):
    return exports[request.param]


@pytest.fixture(scope="module")
def published(folder):
    """Return (file month, key) for every feed row with no null key columns."""
    rows = (row for row in read_table(folder, PRICE_FEED) if None not in row[:4])
    return [
        (str(month)[:7], (price_date, str(premise), str(item)))
        for month, price_date, premise, item, _ in rows
    ]


@pytest.fixture(scope="module")
def stored(folder):
    return {row[:3]: row[3] for row in read_table(folder, STORED_PRICE)}


def test_cardinalities_are_within_five_percent(spark, folder, published):
    keys_by_scope = defaultdict(list)
    for month, key in published:
        keys_by_scope[month].append(key)
        keys_by_scope["all"].append(key)
    result = queries.approx_feed_cardinalities(spark, folder).collect()
    assert sorted(row.scope for row in result) == sorted({*keys_by_scope, "all"})
    for scope, row_count, *estimates in result:
        exact_counts = [
            len({key[part] for key in keys_by_scope[scope]})
            for part in (slice(0, 3), slice(1, 3), 1)
        ]
        assert row_count == len(keys_by_scope[scope])
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_backlog_error_is_within_five_percent_of_monthly_key_count(
    spark, folder, published, stored
):
    feed_keys = {key for _, key in published}
    missing_counts, stored_counts = (
        Counter(str(key[0])[:7] for key in keys)
        for keys in (feed_keys - stored.keys(), stored)
    )
    result = queries.approx_backlog(spark, folder).collect()
    assert sorted(row.year_month for row in result) == sorted(
        {str(key[0])[:7] for key in feed_keys}
    )
    for month, stored_rows, estimate in result:
        assert stored_rows == stored_counts[month]
        assert estimate >= 0
        assert abs(estimate - missing_counts[month]) <= max(
            2, 0.05 * (missing_counts[month] + stored_counts[month])
        )


def test_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, folder, stored
):
    by_item = defaultdict(list)
    for (_, _, item), price in stored.items():
        if price is not None and price > 0:
            by_item[item].append(price)
    result = queries.approx_price_quantiles(spark, folder).collect()
    assert sorted(row.item_code for row in result) == sorted(by_item)
    for row in result:
        prices = sorted(by_item[row.item_code])
        tolerance = 0.01 * len(prices) + 1
        assert row.observations == len(prices)
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(prices, row[name]) + 1
            max_rank = bisect_right(prices, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(prices) <= max_rank + tolerance
            )


def test_stored_key_screen_has_no_false_negatives_and_few_false_positives(
    spark, folder, published, stored
):
    result = queries.approx_stored_key_screen(spark, folder).toArrow().to_pydict()
    *key_columns, flags = result.values()
    maybe_stored = dict(zip(zip(*key_columns, strict=True), flags, strict=True))
    assert len(maybe_stored) == len(flags) and None not in flags
    assert maybe_stored.keys() == {key for _, key in published}
    assert all(maybe_stored[key] for key in maybe_stored.keys() & stored.keys())
    new_key_flags = [maybe_stored[key] for key in maybe_stored.keys() - stored.keys()]
    assert sum(new_key_flags) <= 0.005 * len(new_key_flags) + 10
