"""Quality rules: remove per-host boilerplate lines, and flag documents with too little useful content."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfmark.llm.documents import (
    document,
    columns_by_name,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from shelfmark.llm.tasks import make_row_udf
from shelfmark.operators.joins import skew_safe_join
from shelfmark.storage.scratch import Scratch, materialize

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PROFILE_SCHEMA = (
    ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    + ", lines array<struct<line bigint, number int, words int>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting documents and removing boilerplate lines."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_percent: float = 1.0
    max_removed_percent: int = 50
    line_documents_ceiling: int = 100


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return every row with boilerplate lines removed from ``text``, plus quality metrics and a ``kept`` flag.

    Lines are compared after lower-casing, normalizing digits and collapsing whitespace. A line is boilerplate on a host
    if it appears in more than ``max_line_documents`` of the host's documents, and in more than ``max_line_percent`` of
    them. Above ``line_documents_ceiling`` documents the percentage is ignored, to catch boilerplate on large hosts.
    Documents with identical text count once, so a heavily duplicated page is left to deduplication rather than emptied.

    Words are separated by ASCII whitespace. The metrics describe the original text: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words in
    trigrams that occur at least twice). A document is ``base_failed`` if it has fewer than ``min_words`` words or its
    repeated words exceed ``max_repeat_percent``, and ``depleted`` if the ``removed_words`` in its ``removed_lines``
    exceed ``max_removed_percent`` of all its words. It is ``kept`` if neither applies.

    Null text stays null, is measured as empty and is rejected. Null hosts are grouped as one host. Duplicate rows are
    all returned, texts are never truncated, and output columns replace input columns of the same name.
    Empty input produces empty output.
    """
    host_key = F.xxhash64(F.col(host_col).cast("string"))
    with Scratch(docs.sparkSession, "quality") as scratch:
        profile = make_row_udf(_profile_text, PROFILE_SCHEMA)(text_or_empty())
        profiles = docs.select(
            document(host_key), host_key.alias("host"), profile.alias("profile")
        )
        profiles = scratch.table(profiles.select("document", "host", "profile.*"))
        lines = profiles.select("document", "host", F.inline("lines"))
        boilerplate = scratch.table(
            _find_frequent_lines(
                lines, scratch.table(_count_documents(profiles, "host")), limits
            )
        )
        results = materialize(
            _evaluate_documents(
                profiles,
                skew_safe_join(lines, boilerplate, ["host", "line"], "left_semi"),
                limits,
            )
        )

    evaluated = stash_columns(
        docs, document=document(host_key), text=F.col("text")
    ).join(results, "document")
    cleaned_text = make_row_udf(_remove_lines, "string")(
        F.when(F.col("removed_lines") > 0, F.col("text")), "cut_lines"
    )
    outputs = columns_by_name(
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "depleted",
        "removed_lines",
        "removed_words",
    )
    return restore_columns(
        evaluated, docs, {"text": F.coalesce(cleaned_text, "text"), **outputs}
    )


def _count_documents(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.select(*keys, "document.content")
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias("documents"))
    )


def _find_frequent_lines(
    lines: DataFrame, host_counts: DataFrame, limits: QualityThresholds
) -> DataFrame:
    count_threshold = min(limits.max_line_documents, limits.line_documents_ceiling)
    repeated = _count_documents(lines, "host", "line").filter(
        F.col("documents") > count_threshold
    )
    candidates = skew_safe_join(
        repeated, host_counts.withColumnRenamed("documents", "host_documents"), ["host"]
    )
    is_frequent = 100 * F.col("documents") > limits.max_line_percent * F.col(
        "host_documents"
    )
    return candidates.filter(
        is_frequent | (F.col("documents") > limits.line_documents_ceiling)
    ).select("host", "line")


def _evaluate_documents(
    profiles: DataFrame, boilerplate_lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return metrics and quality flags per document. Each collected set of removed lines is bounded by the text length."""
    removals = boilerplate_lines.groupBy("document").agg(
        F.collect_set(F.struct("number", "words")).alias("cuts")
    )
    removed_words = F.aggregate(
        "cuts.words", F.lit(0).cast("bigint"), lambda total, words: total + words
    )
    metrics = (
        profiles.select("document", *METRIC_COLUMNS)
        .dropDuplicates(["document"])
        .join(removals, "document", "left")
    )
    metrics = metrics.select(
        "document",
        *METRIC_COLUMNS,
        F.col("cuts.number").alias("cut_lines"),
        F.coalesce(F.array_size("cuts"), F.lit(0))
        .cast("bigint")
        .alias("removed_lines"),
        F.coalesce(removed_words, F.lit(0)).alias("removed_words"),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    exceeds_removal_limit = (
        100 * F.col("removed_words") > limits.max_removed_percent * n_words
    )
    return metrics.withColumns(
        {
            "base_failed": base_failed,
            "depleted": exceeds_removal_limit,
            "kept": ~base_failed & ~exceeds_removal_limit,
        }
    )


def _profile_text(text: str) -> tuple:
    """Compute a text's quality metrics, and the hash, index and word count of each non-blank line."""
    words, lines, distinct_lines = [], [], set()
    for index, line in enumerate(text.split("\n")):
        if line_words := line.encode().split():
            normalized = (
                b" ".join(line_words)
                .decode()
                .lower()
                .encode()
                .translate(DIGITS_TO_ZERO)
            )
            lines.append(
                (xxh3_64_intdigest(normalized) - 2**63, index, len(line_words))
            )
            distinct_lines.add(line)
            words += line_words
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    n_symbols = sum(map(text.count, SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(distinct_lines),
        _count_repeated_words(words),
        lines,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


def _remove_lines(text: str | None, numbers: list[int] | None) -> str | None:
    if text is None:
        return None
    removed_indices = set(numbers)
    return "\n".join(
        line
        for index, line in enumerate(text.split("\n"))
        if index not in removed_indices
    )
