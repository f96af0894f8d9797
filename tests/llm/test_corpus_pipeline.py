from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfmark.storage.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_corpus_df,
    make_prose,
    count_by_columns,
    with_colliding_columns,
)

pytestmark = pytest.mark.usefixtures("vocabularies")


def run_stages(spark, docs_df):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    input_dtypes, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results[name] = docs_df.collect()
    return results


def test_each_stage_removes_expected_content(spark):
    footer = "\nAll rights reserved"
    passage = make_prose("passage")
    long_text = make_prose("near", 400)
    texts = {
        1: make_prose(1) + footer,
        2: "Too short." + footer,
        3: make_prose(3) + footer,
        4: make_prose(3).replace("a", "A") + footer,
        5: long_text + footer,
        6: long_text + " Postscript." + footer,
        7: f"{make_prose(7)} {passage}",
        8: f"{passage} {make_prose(8)}",
        9: passage,
    }
    docs_df = make_corpus_df(spark, list(texts.items())).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    results = run_stages(spark, docs_df)
    assert {
        name: sorted({row.doc_id for row in rows}) for name, rows in results.items()
    } == {
        "quality_rules": [1, 3, 4, 5, 6, 7, 8, 9],
        "exact_dedup": [1, 4, 5, 6, 7, 8, 9],
        "near_dedup": [1, 4, 5, 7, 8, 9],
        "substring_dedup": [1, 4, 5, 7, 8],
        "packing": [1, 4, 5, 7, 8],
    }
    deduped_by_id = {
        row.doc_id: (row.text, row.n_chars) for row in results["substring_dedup"]
    }
    assert [deduped_by_id[doc_id] for doc_id in (1, 8)] == [
        (make_prose(doc_id), len(make_prose(doc_id))) for doc_id in (1, 8)
    ]


def test_pipeline_handles_edge_case_rows_and_colliding_columns(spark):
    docs_df = make_corpus_df(spark, [(*row, None) for row in EDGE_CASE_ROWS])
    results = run_stages(
        spark,
        with_colliding_columns(docs_df, "kept", "removed_sentences", "component_id"),
    )
    expected_ids = [1013, None, 2000, 2001, 2002, 2002, 2**63 - 1]
    assert count_by_columns(results["substring_dedup"], "doc_id", "kept") == Counter(
        (doc_id, "kept") for doc_id in expected_ids
    )
    assert Counter(
        row.doc_id for row in results["packing"] if row.start == 0
    ) == Counter(expected_ids)
    assert_colliding_columns_preserved(results["substring_dedup"])


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.exact_dedup, corpus_pipeline.near_dedup]
)
def test_dedup_treats_null_and_empty_text_as_duplicates(spark, stage):
    assert (
        stage(spark, make_corpus_df(spark, [(1, None), (2, "")]), "unused").count() == 1
    )


def test_substring_dedup_drops_only_documents_it_empties(spark):
    rows = [(1, None), (2, ""), (3, make_prose(3)), (4, make_prose(3))]
    deduped_rows = corpus_pipeline.substring_dedup(
        spark, make_corpus_df(spark, rows), "unused"
    ).collect()
    assert count_by_columns(deduped_rows, "doc_id", "text") == Counter(rows[:3])


def test_all_stages_handle_empty_input(spark):
    assert not any(run_stages(spark, make_corpus_df(spark, [])).values())


def test_pipeline_retains_and_packs_most_of_sample_corpus(spark, folder):
    pieces_df = corpus_pipeline.run(spark, folder)
    doc_count, token_count, max_sequence_id = pieces_df.agg(
        F.count_distinct("doc_id"), F.sum("length"), F.max("sequence_id")
    ).first()
    assert (
        0.7
        < doc_count / spark.read.parquet(f"{folder}/documents.parquet").count()
        < 0.9
    )
    assert token_count > 0.98 * 4096 * (max_sequence_id + 1)
