"""Test that aggregations scale their task count with input size and never send all rows of a hot key to one task."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfmark.audits import before_load
from shelfmark.audits.reconciliation import reconcile
from shelfmark.operators import grouping
from shelfmark.operators.keys import distinct_rows
from shelfmark.schema import PRICES
from shelfmark.sources.conform import conform
from tests.support import day, collect_multiset, settings

JANUARY = day("2022-01-01")
SECOND = day("2022-01-02")

with_and_without_hot_key = pytest.mark.parametrize("copies", [1, 600])


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    """Target 200 rows per task, and disable auto-broadcast and materialization so plans show every shuffle."""
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(before_load, "materialize", lambda df: df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def run_dealt(capsys):
    """Return a function that collects a report, asserting that no unfiltered split is grouped by key pre-shuffle."""

    def check_and_collect(report_df):
        report_df.explain()
        plan = capsys.readouterr().out
        map_side_aggs = re.findall(
            r"Aggregate\(keys=\[[^]]*premise_code.*\n(?:(?!.*Exchange).*\n)*?.*Range",
            plan,
        )
        assert all(re.search("Filter .*xxhash64", subplan) for subplan in map_side_aggs)
        return collect_multiset(report_df)

    return check_and_collect


def make_feed_df(spark, copies):
    """Build a feed with premises 0 to 999 priced at 1, plus ``copies`` extra rows for premise 0 priced at 5."""
    raw_df = spark.range(1000 + copies, numPartitions=2).selectExpr(
        "DATE '2022-01-01' AS file_month",
        "DATE '2022-01-02' AS date",
        "IF(id < 1000, id, 0) AS premise",
        "7 AS item",
        "IF(id < 1000, 1D, 5D) AS price",
    )
    return conform(raw_df, ["file_month"])


def make_stored_df(spark, start, end, date=SECOND):
    """Build stored rows priced at 1 for premises from ``start`` (inclusive) to ``end`` (exclusive)."""
    raw_df = spark.range(start, end, numPartitions=2).select(
        F.lit(date).alias("date"), "id", F.lit(7), F.lit(1)
    )
    return conform(raw_df).select(PRICES.columns)


@pytest.mark.parametrize("count", [2000, 8000])
def test_groups_per_task_stay_bounded_as_input_grows(spark, count):
    aggregated_df = grouping.aggregate(
        spark.range(count, numPartitions=1), ["id"], F.count("*")
    )
    partition_sizes = collect_multiset(aggregated_df.select(F.spark_partition_id()))
    assert partition_sizes.total() == count
    assert max(partition_sizes.values()) < 300


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_hot_key_is_partially_aggregated_before_shuffle(spark, capsys, hot):
    df = spark.range(1500, numPartitions=4).withColumn(
        "code", F.expr(f"IF(id % 3 = 0, {hot}, id % 700)")
    )
    aggregated_df = grouping.aggregate(df, ["code"], F.sum("id"))
    aggregated_df.explain()
    assert re.search(
        r"Exchange .*\n.*HashAggregate.*partial_sum", capsys.readouterr().out
    )
    assert collect_multiset(aggregated_df) == collect_multiset(
        df.groupBy("code").agg(F.sum("id"))
    )


@with_and_without_hot_key
def test_backfill_blockers_bounds_task_size(spark, run_dealt, copies):
    blockers_df = before_load.backfill_blockers(
        make_feed_df(spark, copies), make_stored_df(spark, 900, 1200)
    )
    assert run_dealt(blockers_df) == Counter(
        [(JANUARY, SECOND, "0", "7", "conflict", copies + 1)]
    )


@with_and_without_hot_key
def test_distinct_rows_bounds_task_size(spark, run_dealt, copies):
    unique_rows = [
        (JANUARY, SECOND, str(premise), "7", 1, 1) for premise in range(1000)
    ]
    distinct_df = distinct_rows(make_feed_df(spark, copies), within=["file_month"])
    assert run_dealt(distinct_df) == Counter(
        [*unique_rows, (JANUARY, SECOND, "0", "7", 5, copies)]
    )


@with_and_without_hot_key
def test_reconcile_bounds_task_size(spark, run_dealt, copies):
    reconciled_df = reconcile(
        make_feed_df(spark, copies), make_stored_df(spark, -50, 300)
    )
    assert run_dealt(reconciled_df) == Counter([(SECOND, 700, 50, 299, 1, False)])


@with_and_without_hot_key
def test_row_fates_bounds_task_size(spark, run_dealt, copies):
    outcomes_df = before_load.row_fates(
        make_feed_df(spark, copies), make_stored_df(spark, 900, 1200)
    )
    expected = {"stored": 100, "new": 899, "conflict": copies + 1}
    assert run_dealt(outcomes_df) == Counter(
        (JANUARY, *outcome_count) for outcome_count in expected.items()
    )


def test_row_fates_uses_one_key_shuffle_sized_for_feed_and_stored_rows(spark, capsys):
    before_load.row_fates(
        make_feed_df(spark, 0), make_stored_df(spark, 0, 199_000)
    ).explain()
    assert re.findall(
        r"Exchange hashpartitioning\(.*premise_code.*, (\d+)\)", capsys.readouterr().out
    ) == ["1000"]


@with_and_without_hot_key
def test_incoming_price_jumps_bounds_task_size(spark, run_dealt, copies):
    jumps_df = before_load.incoming_price_jumps(
        make_feed_df(spark, copies), make_stored_df(spark, 0, 300, JANUARY)
    )
    assert run_dealt(jumps_df) == Counter([(SECOND, "0", "7", 5, JANUARY, 1, 5.0)])
