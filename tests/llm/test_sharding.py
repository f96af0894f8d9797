import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from shelfmark.llm import queries
from shelfmark.llm.sharding import write_shuffled_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_corpus_df,
    read_input_rows,
    count_by_columns,
    with_colliding_columns,
)


def validate_and_sort_shards(df, num_shards):
    """Assert that shards are balanced and slots are contiguous, then return the rows sorted by shard and slot."""
    rows = sorted(df.collect(), key=lambda row: (row.shard, row.slot))
    sizes = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert [row.slot for row in rows] == [
        slot for size in sizes for slot in range(size)
    ]
    return rows


def test_writes_entire_input_corpus(spark, folder):
    result = validate_and_sort_shards(queries.shuffled_shards(spark, folder), 16)
    assert count_by_columns(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in read_input_rows(folder, "documents", "doc_id", "text")
    )


def test_order_is_random_and_depends_only_on_seed(spark, tmp_path):
    def get_shuffled_ids(name, seed, num_partitions):
        docs = make_corpus_df(
            spark, [(doc_id, "same text") for doc_id in range(5000)], num_partitions
        )
        return [
            row.doc_id
            for row in validate_and_sort_shards(
                write_shuffled_shards(docs, tmp_path / name, 7, seed), 7
            )
        ]

    baseline_ids = get_shuffled_ids("first", 1, 2)
    assert get_shuffled_ids("again", 1, 5) == baseline_ids
    for other_ids in (
        range(5000),
        np.roll(baseline_ids, 1),
        get_shuffled_ids("other", 2, 2),
    ):
        assert abs(np.corrcoef(baseline_ids, other_ids)[0, 1]) < 0.05
    assert np.mean(np.diff(baseline_ids) > 0) == pytest.approx(0.5, abs=0.02)


def test_heavily_duplicated_row_is_distributed_across_all_shards(spark, tmp_path):
    docs = make_corpus_df(
        spark, [(None, "hot")] * 1000 + [(doc_id, "cold") for doc_id in range(2000)]
    )
    rows = validate_and_sort_shards(
        write_shuffled_shards(docs, tmp_path / "shards", 4, bucket_bytes=400), 4
    )
    assert list(
        Counter(row.shard for row in rows if row.text == "hot").values()
    ) == pytest.approx([250] * 4, abs=60)


def test_edge_case_rows_are_written_unchanged(spark, tmp_path):
    docs = with_colliding_columns(
        make_corpus_df(spark, EDGE_CASE_ROWS), "Shard", "slot"
    )
    rows = validate_and_sort_shards(
        write_shuffled_shards(docs, tmp_path / "shards", 40, bucket_bytes=1000), 40
    )
    assert count_by_columns(rows, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert_colliding_columns_preserved(rows)


def test_empty_input_writes_no_shards_and_existing_output_path_is_rejected(
    spark, tmp_path
):
    assert (
        write_shuffled_shards(
            make_corpus_df(spark, []), tmp_path / "shards", 4
        ).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shuffled_shards(make_corpus_df(spark, []), tmp_path / "shards", 4)
