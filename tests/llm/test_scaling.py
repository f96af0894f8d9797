"""Query plan checks that the operators scale under data skew, where one text makes up a third of the corpus."""

import re

import pytest
from pyspark.sql import functions as F

from shelfmark.llm.digest_index import DigestIndex
from shelfmark.llm.documents import document, join_removals
from shelfmark.llm.line_runs import remove_repeated_lines
from shelfmark.llm.sentence_spans import (
    hash_spans,
    find_duplicate_spans,
    remove_repeated_spans,
)
from shelfmark.llm.simhash import find_near_duplicate_groups
from shelfmark.llm.tables import with_exclusive_prefix_sum
from shelfmark.storage.scratch import materialize
from tests.llm.corpora import make_prose
from tests.support import settings

NUM_ROWS = 60_000

# Lower the AQE thresholds so that a partition of a few thousand rows counts as skewed.
SMALL_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def skewed(spark):
    text = F.when(F.col("id") % 3 == 0, make_prose("hot", 3)).otherwise(
        F.md5(F.col("id").cast("string"))
    )
    return materialize(
        spark.range(NUM_ROWS, numPartitions=8).select(
            F.col("id").alias("doc_id"), text.alias("text")
        )
    )


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_large_duplicate_group_triggers_skew_join(spark, skewed, tmp_path, capsys):
    for result_df in (
        find_near_duplicate_groups(skewed),
        DigestIndex(spark, tmp_path).ingest(skewed),
    ):
        with settings(spark, SMALL_PARTITION_CONF):
            assert "skew=true" in get_final_plan(result_df, capsys)


@pytest.mark.parametrize("remove", [remove_repeated_spans, remove_repeated_lines])
def test_removals_join_on_document_key_instead_of_text(spark, skewed, capsys, remove):
    emptied_df = remove(skewed).filter(F.col("text") == "")
    with settings(spark, SMALL_PARTITION_CONF):
        assert set(
            re.findall(
                r"Exchange hashpartitioning\(([a-z]+)",
                get_final_plan(emptied_df, capsys),
            )
        ) == {"document"}
    assert emptied_df.count() == NUM_ROWS // 3 - 1


def test_removals_are_not_broadcast_even_when_files_are_small(skewed, capsys):
    removals_df = materialize(
        skewed.filter(F.col("doc_id") == 1).select(document(), F.lit([0]).alias("cut"))
    )
    assert "Broadcast" not in get_final_plan(
        join_removals(skewed, removals_df).select("cut"), capsys
    )


def test_spans_are_deduplicated_per_batch_and_shuffled_once(skewed, capsys):
    spans = hash_spans(skewed)
    max_digest_count = (
        spans.dropna(subset="digest")
        .groupBy("digest")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert 1 < max_digest_count <= 16
    assert get_final_plan(find_duplicate_spans(spans), capsys).count("Exchange") == 1


def test_drop_duplicates_shuffles_texts_once(spark, skewed, tmp_path, capsys):
    deduplicated_df = DigestIndex(spark, tmp_path).drop_duplicates(skewed)
    with settings(spark, SMALL_PARTITION_CONF):
        above_join, _, below_join = get_final_plan(deduplicated_df, capsys).partition(
            "Join"
        )
    assert (above_join.count("Exchange"), below_join.count("Exchange")) == (0, 2)


def test_prefix_sum_splits_groups_across_window_partitions(spark, capsys):
    df = spark.range(1000).withColumn("group", F.col("id") % 2)
    result_df = with_exclusive_prefix_sum(
        df, "before", F.col("id"), ["group"], F.floor(F.col("id") / 30), ["id"]
    )
    assert {row.id: row.before for row in result_df.collect()} == {
        n: sum(range(n % 2, n, 2)) for n in range(1000)
    }
    assert re.search(
        r"\[group#\w+, stripe#\w+\], \[id#", get_final_plan(result_df, capsys)
    )
