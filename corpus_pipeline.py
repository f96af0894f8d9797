"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, recomputing ``n_chars`` when they modify ``text``. Other columns pass through unchanged,
whatever their names. Null texts are treated as empty, null sources as a single source, and empty input produces
empty output. See the operators in :mod:`shelfmark.llm` for how null ids, ties and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.digest_index import DigestIndex
from shelfmark.llm.documents import columns_by_name, restore_columns, stash_columns
from shelfmark.llm.quality import apply_quality_rules
from shelfmark.llm.queries import packed_pieces, read_table
from shelfmark.llm.sentence_spans import remove_repeated_spans
from shelfmark.llm.simhash import drop_near_duplicates
from shelfmark.storage.scratch import Scratch, scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines and drop documents that are short, repetitive or too heavily stripped."""
    flagged = apply_quality_rules(
        stash_columns(docs, **columns_by_name("doc_id", "text", "source"))
    )
    return _with_updated_text(flagged.filter("kept"), docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest id."""
    return DigestIndex(spark, scratch_folder(spark, "index")).drop_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint and keep the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus and drop documents left blank as a result."""
    cleaned = remove_repeated_spans(
        stash_columns(docs, **columns_by_name("doc_id", "text"))
    )
    return _with_updated_text(
        cleaned.filter((F.col("removed_sentences") == 0) | F.col("text").rlike(r"\S")),
        docs,
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens. Returns one row per piece."""
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    scratch = Scratch(spark, "pipeline")
    (_, first_stage), *remaining_stages = STAGES
    docs = scratch.table(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        docs = scratch.replace(docs, stage(spark, docs, sf_dir))
    return docs


def _with_updated_text(updated_docs: DataFrame, docs: DataFrame) -> DataFrame:
    updated_columns = columns_by_name("text")
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.length("text").cast(
            docs.schema["n_chars"].dataType
        )
    return restore_columns(updated_docs, docs, updated_columns)
