"""Test the generic operators against brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from shelfmark.operators.components import connected_components
from shelfmark.operators.joins import skew_safe_join
from shelfmark.operators.keys import first_offers, last_offers
from shelfmark.operators.median import median_prices
from shelfmark.operators.spans import merge_spans
from shelfmark.session import create_literal_df
from shelfmark.sources.conform import conform
from shelfmark.sources.export import PRICE_FEED
from tests.exports import INVALID_PRICES, VALID_PRICES
from tests.one_by_one import INVALID, cents
from tests.support import collect_multiset


@pytest.mark.parametrize(
    ("offers", "choose"), [(first_offers, min), (last_offers, max)]
)
def test_deduplication_uses_only_first_or_last_file_with_extreme_prices_and_months(
    spark, offers, choose
):
    rng = random.Random(1)
    months = [
        date.min,
        date(1969, 12, 1),
        date(2022, 1, 1),
        date(2022, 2, 1),
        date(9999, 12, 1),
    ]
    prices = VALID_PRICES * 3 + INVALID_PRICES
    rows = [
        (rng.choice(months), date.max, rng.randrange(400), 1, rng.choice(prices))
        for _ in range(2000)
    ]
    by_key = defaultdict(lambda: defaultdict(set))
    for month, _, premise, _, price in rows:
        by_key[str(premise)][month].add(cents(price))
    result = offers(
        conform(create_literal_df(spark, rows, PRICE_FEED.ddl), ["file_month"])
    ).collect()
    assert len(result) == len(by_key)
    for row in result:
        assert row.file_month == choose(by_key[row.premise_code])
        file_prices = by_key[row.premise_code][row.file_month]
        assert row.verdict == (
            "invalid_price"
            if INVALID in file_prices
            else "conflict" if len(file_prices) > 1 else "valid"
        )
        assert row.verdict != "valid" or {row.price} == file_prices


def test_medians_are_exact_within_and_across_price_buckets(spark):
    rng = random.Random(2)
    boundaries = [
        "-99999999.99",
        "-1000",
        "-999.99",
        "-0.01",
        "0",
        "0.01",
        "999.99",
        "1000",
        "1000.01",
        "99999999.99",
    ]
    groups = {
        group: list(map(Decimal, rng.choices(boundaries, k=rng.randrange(1, 9))))
        for group in range(300)
    }
    groups[-1] = [Decimal(rng.randrange(10**6)) / 100 for _ in range(3000)]
    rows = [
        (group, price) for group, prices in groups.items() for price in [*prices, None]
    ] + [(-2, None)]
    medians_df = median_prices(
        create_literal_df(spark, rows, "item int, price decimal(10,2)"), ["item"]
    )
    assert collect_multiset(medians_df) == {
        (group, len(prices), statistics.median(prices)): 1
        for group, prices in groups.items()
    }


def test_merge_spans_handles_small_gaps_and_nested_spans(spark):
    def make_spans(*bounds):
        return [
            (date.min + timedelta(start), date.min + timedelta(end), row_count)
            for start, end, row_count in bounds
        ]

    spans = make_spans(
        (0, 20, 1), (1, 2, 1), (1, 2, 1), (10, 11, 1), (23, 23, 1), (27, 30, 7)
    )
    merged_df = merge_spans(
        create_literal_df(spark, spans, "first_date date, last_date date, rows int"),
        [],
        3,
        ["rows"],
    )
    assert collect_multiset(merged_df) == Counter(make_spans((0, 23, 5), (27, 30, 7)))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((9999, leaf) for leaf in range(2000, 2200)),
        (7777, 7777),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges = [(str(src), str(dst)) for src, dst in edges]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = {
        (node, min(component)): 1
        for node, component in components.items()
        if node != min(component)
    }
    assert (
        collect_multiset(
            connected_components(
                create_literal_df(spark, edges, "one string, other string")
            )
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_safe_join_matches_plain_join(spark, how):
    df = create_literal_df(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "code string, number int"
    )
    lookup_df = create_literal_df(
        spark, [("a", "x"), ("c", "y"), (None, "z")], "code string, label string"
    )
    assert collect_multiset(
        skew_safe_join(df, lookup_df, ["code"], how)
    ) == collect_multiset(df.join(lookup_df, "code", how))
