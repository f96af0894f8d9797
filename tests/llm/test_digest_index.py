import hashlib
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from shelfmark.llm import queries
from shelfmark.llm.digest_index import DigestIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_corpus_df,
    read_input_rows,
    null_first,
    count_by_columns,
    with_colliding_columns,
)
from tests.support import collect_multiset


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, tmp_path / "it's an index", buckets=4)


def reference_dedup_decisions(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub("[A-Z]", lambda match: match[0].lower(), text or "")].append(
            doc_id
        )
    for text, ids in ids_by_text.items():
        keep_id = max(ids, key=null_first)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_exact_duplicates_matches_reference_on_sample_corpus(spark, folder):
    expected = Counter(
        reference_dedup_decisions(
            read_input_rows(folder, "documents", "doc_id", "text")
        )
    )
    assert collect_multiset(queries.exact_duplicates(spark, folder)) == expected


def test_ingest_handles_edge_cases_and_lowercases_only_ascii(spark, index):
    rows = [*EDGE_CASE_ROWS, (1, "Été"), (2, "ÉTé"), (3, "été"), (4, "été ")]
    decisions_df = index.ingest(
        with_colliding_columns(make_corpus_df(spark, rows), "kept", "keeper")
    )
    assert collect_multiset(decisions_df) == Counter(reference_dedup_decisions(rows))


def test_reopened_index_deduplicates_against_earlier_batches(spark, index, tmp_path):
    index.ingest(make_corpus_df(spark, [(1, "old"), (2, "OLD")]))
    reopened = DigestIndex(spark.newSession(), tmp_path / "it's an index")
    decisions_df = reopened.ingest(
        make_corpus_df(
            reopened.entries().sparkSession, [(9, "Old"), (3, "new"), (4, "new")]
        )
    )
    assert {row.doc_id: row.keep_id for row in decisions_df.collect()} == {
        9: 2,
        3: 4,
        4: 4,
    }
    assert [row.doc_id for row in decisions_df.collect() if row.kept] == [4]
    assert index.entries().count() == 2
    with pytest.raises(ValueError, match="has 4 buckets"):
        DigestIndex(spark, tmp_path / "it's an index", buckets=8)


def test_retry_after_partial_append_returns_same_decisions(spark, index, tmp_path):
    docs_df = make_corpus_df(spark, [(i, f"text {i % 40}") for i in range(100)])
    initial_decisions = collect_multiset(index.ingest(docs_df))
    next(tmp_path.rglob("*.parquet")).unlink()
    assert index.entries().count() < 40
    assert collect_multiset(index.ingest(docs_df)) == initial_decisions
    assert index.entries().count() == 40


def test_index_is_sorted_and_not_shuffled_in_sort_merge_join(
    spark, index, tmp_path, capsys
):
    index.ingest(make_corpus_df(spark, [(i, f"text {i}") for i in range(200)]))
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest")).explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin .* LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("buckets", [4, 6])
def test_merging_into_new_index_compacts_to_one_file_per_bucket(
    spark, index, tmp_path, buckets
):
    for batch in (range(100), range(100, 200)):
        index.ingest(make_corpus_df(spark, [(i, f"text {i}") for i in batch]))
    new_index = DigestIndex(spark, tmp_path / "successor", buckets)
    new_index.absorb(index)
    assert len(list((tmp_path / "successor").rglob("*.parquet"))) == buckets
    new_index.absorb(index)
    assert new_index.entries().count() == index.entries().count() == 200
    decisions_df = new_index.ingest(
        make_corpus_df(spark, [(i + 1000, f"text {i}") for i in range(201)])
    )
    assert sorted(row.keep_id for row in decisions_df.collect()) == [*range(200), 1200]


def test_drop_duplicates_keeps_one_row_per_new_text(spark, index):
    index.ingest(make_corpus_df(spark, [(0, "seen")]))
    rows = [(1, "Seen"), (2, "a"), (3, "A"), (3, "A"), (4, None), (5, ""), (None, "b")]
    deduped_rows = index.drop_duplicates(
        with_colliding_columns(make_corpus_df(spark, rows))
    ).collect()
    assert count_by_columns(deduped_rows, "doc_id", "text") == Counter(
        [(3, "A"), (5, ""), (None, "b")]
    )
    assert_colliding_columns_preserved(deduped_rows)


def test_empty_batch_adds_no_entries(spark, index):
    assert (
        index.ingest(make_corpus_df(spark, [])).collect()
        == index.entries().collect()
        == []
    )
