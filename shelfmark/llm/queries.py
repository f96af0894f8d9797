"""Run each operator with its production settings on a folder containing ``documents``, ``pages`` and ``labels``.

Files are written to scratch space, and large results are reported as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.digest_index import DigestIndex
from shelfmark.llm.documents import text_or_empty
from shelfmark.llm.line_runs import remove_repeated_lines
from shelfmark.llm.packing import split_into_pieces, pack_pieces
from shelfmark.llm.quality import METRIC_COLUMNS, apply_quality_rules
from shelfmark.llm.sentence_spans import remove_repeated_spans
from shelfmark.llm.sharding import write_shuffled_shards
from shelfmark.llm.simhash import find_near_duplicate_groups
from shelfmark.llm.tokenizing import encode_and_decode_pieces, encode_tokens
from shelfmark.llm.toxicity import (
    fit_severity,
    derive_grades_from_flags,
    sample_labelled_examples,
    score_severity,
)
from shelfmark.llm.warc import read_archives, resolve_revisits, write_archives
from shelfmark.storage.scratch import scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
SHARDS = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_pieces(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed sequences, with the CRC-32 of its token ids."""
    pieces = split_into_pieces(
        encode_tokens(docs, tokenizer_path or _vocabulary_path(PACKING_TOKENIZER)),
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate removal counts and pass/fail flags."""
    evaluated = apply_quality_rules(read_table(spark, folder, "documents"))
    return evaluated.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "depleted",
        "removed_lines",
        "removed_words",
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens, and return one row per piece."""
    return packed_pieces(read_table(spark, folder, "documents"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write 16 shuffled shards with equal row counts, and read back each document's shard and position."""
    written = write_shuffled_shards(
        read_table(spark, folder, "documents"), _output_path(spark, "shards"), SHARDS
    )
    content = text_or_empty().cast("binary")
    return written.select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    cleaned = remove_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "removed_lines", "removed_runs", "text")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC archives, and read back each record with the size and digest of its resolved payload."""
    archive_path = _output_path(spark, "archives")
    write_archives(
        read_table(spark, folder, "pages"), archive_path, min_revisit_bytes=100
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = resolve_revisits(
        read_archives(spark, archive_path).withColumns(payload_cols).drop("payload"),
        *payload_cols,
    )
    return records.select("page_id", *payload_cols, "record_type", "refers_to")


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the sentence spans that occur earlier in the corpus."""
    cleaned = remove_repeated_spans(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "removed_sentences", "removed_chars", "text")


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count, and digests of its token ids and decoded text."""
    decoded = encode_and_decode_pieces(
        read_table(spark, folder, "documents"), _vocabulary_path(PIECE_MODEL)
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the corpus into a new digest index, and return each document's deduplication result."""
    return DigestIndex(spark, _output_path(spark, "index")).ingest(
        read_table(spark, folder, "documents")
    )


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's expected severity from 0 to 3, using a model trained on a sample of ``toxic`` labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_severity(
        derive_grades_from_flags(
            sample_labelled_examples(docs, read_table(spark, folder, "labels"), "toxic")
        )
    )
    return score_severity(docs, model).select(
        "doc_id", "expected_severity", "toxic_probability", "grade", "toxic"
    )


def _vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _output_path(spark: SparkSession, name: str) -> str:
    return str(scratch_folder(spark, name) / name)
