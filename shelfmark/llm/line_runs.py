"""Line deduplication, using a suffix array over sequences of line ids to find repeated runs of any length."""

from __future__ import annotations

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfmark.llm.documents import (
    document,
    restore_columns,
    text_or_empty,
    join_removals,
)
from shelfmark.llm.suffix_array import SuffixArray
from shelfmark.llm.tasks import make_row_udf
from shelfmark.operators.joins import skew_safe_join
from shelfmark.storage.scratch import Scratch, materialize


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove from each text the runs of lines that also occur at an earlier start position in the corpus.

    A run must have at least ``min_lines`` lines and ``min_chars`` characters. By default every run qualifies, as most
    duplicates are short lines. Lines are trimmed before comparison. Blank lines neither count toward nor break a run,
    and are removed with the enclosing run. Earlier means a smaller ``doc_id``, nulls first, or an earlier position in
    the same text. ``removed_lines`` counts the removed lines, and ``removed_runs`` the maximal runs that they formed.

    Null and empty texts are unchanged. Duplicate rows count as one document and are all returned. Texts are never
    truncated, and output columns replace input columns of the same name. Empty input produces empty output.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be positive")
    with Scratch(docs.sparkSession, "lines") as scratch:
        hash_lines_udf = make_row_udf(
            _hash_lines, "array<struct<symbol binary, chars int>>"
        )
        hashed = docs.select(
            document(), hash_lines_udf(text_or_empty()).alias("lines")
        ).dropDuplicates(["document"])
        lines = scratch.table(hashed).select(
            "document", F.posexplode("lines").alias("position", "line")
        )
        lines = lines.select("document", "position", "line.*")
        repeated = scratch.table(
            lines.groupBy("symbol").count().filter(F.col("count") > 1).drop("count")
        )
        segments = _find_repeated_segments(
            skew_safe_join(lines, repeated, ["symbol"], "left_semi"),
            min_lines,
            min_chars,
        )
        unique_segments, duplicate_matches = _deduplicate_segments(
            scratch.table(segments), scratch
        )
        matches = (
            SuffixArray(unique_segments, scratch)
            .earlier_matches()
            .unionByName(duplicate_matches)
        )
        runs = F.collect_list(F.struct("position", "matched")).alias("runs")
        removals = materialize(
            matches.filter(F.col("matched") >= min_lines).groupBy("document").agg(runs)
        )

    joined = join_removals(docs, removals)
    remove_runs_udf = make_row_udf(
        partial(_remove_runs, min_chars=min_chars),
        "text string, lines bigint, runs bigint",
    )
    joined = joined.withColumn(
        "cut", remove_runs_udf(F.when(F.col("runs").isNotNull(), F.col("text")), "runs")
    )
    outputs = {
        "text": F.coalesce("cut.text", "text"),
        "removed_lines": F.coalesce("cut.lines", F.lit(0)),
        "removed_runs": F.coalesce("cut.runs", F.lit(0)),
    }
    return restore_columns(joined, docs, outputs)


def _deduplicate_segments(
    segments: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of the first segment per ``content`` hash, and one full-length match per later duplicate.

    No suffix of a later duplicate can be a first occurrence. So a page is added to the suffix array only once,
    regardless of how often it is duplicated, without changing the matches found for any other suffix.
    """
    segment_key = F.struct(
        "document", (F.col("position") + F.col("remaining")).alias("stop")
    )
    is_start = F.col("remaining") == F.col("length")
    first_occurrences = scratch.table(
        segments.filter(is_start)
        .groupBy("content")
        .agg(F.min(segment_key).alias("first"))
    )
    flagged = skew_safe_join(segments, first_occurrences, ["content"]).withColumn(
        "is_first", segment_key == F.col("first")
    )
    flagged = scratch.table(
        flagged.filter(F.col("is_first") | is_start).drop("content", "first")
    )
    duplicate_matches = flagged.filter(~F.col("is_first")).select(
        "document", "position", F.col("length").alias("matched")
    )
    return flagged.filter("is_first").drop("is_first"), duplicate_matches


def _find_repeated_segments(
    lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Find contiguous segments of repeated lines that are long enough to contain a run. No run crosses a unique line.

    A segment's ``content`` is an order-sensitive 128-bit hash of its lines.
    """
    segment_id = F.col("position") - F.row_number().over(
        Window.partitionBy("document").orderBy("position")
    )
    segment_window = Window.partitionBy("document", "gaps")
    hash_halves = (
        F.xxhash64(F.substring("symbol", start, 8), "offset") for start in (1, 9)
    )
    segment_cols = {
        "length": F.count("*").over(segment_window),
        "remaining": F.max("position").over(segment_window) - F.col("position") + 1,
        "chars": F.sum("chars").over(segment_window),
        "content": F.array(
            *(F.bit_xor(half).over(segment_window) for half in hash_halves)
        ),
    }
    numbered = lines.withColumn("gaps", segment_id).withColumn(
        "offset", F.col("position") - F.min("position").over(segment_window)
    )
    meets_min_length = (F.col("length") >= min_lines) & (F.col("chars") >= min_chars)
    return (
        numbered.withColumns(segment_cols)
        .filter(meets_min_length)
        .drop("gaps", "offset", "chars")
    )


def _hash_lines(text: str) -> list[tuple[bytes, int]]:
    return [
        (xxh3_128_digest(line.encode()), len(line))
        for line in map(str.strip, text.split("\n"))
        if line
    ]


def _remove_runs(
    text: str | None, runs: list[dict] | None, min_chars: int
) -> tuple[str, int, int] | None:
    if text is None:
        return None
    lines = text.split("\n")
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    char_offsets = [
        0,
        *accumulate(len(lines[index].strip()) for index in nonblank_indices),
    ]
    merged_runs: list[list[int]] = []
    for start, stop in sorted(
        (run["position"], run["position"] + run["matched"]) for run in runs
    ):
        if char_offsets[stop] - char_offsets[start] < min_chars:
            continue
        if merged_runs and start <= merged_runs[-1][1]:
            merged_runs[-1][1] = max(merged_runs[-1][1], stop)
        else:
            merged_runs.append([start, stop])
    removed_indices = {
        index
        for start, stop in merged_runs
        for index in range(nonblank_indices[start], nonblank_indices[stop - 1] + 1)
    }
    cleaned_text = "\n".join(
        line for index, line in enumerate(lines) if index not in removed_indices
    )
    return (
        cleaned_text,
        sum(stop - start for start, stop in merged_runs),
        len(merged_runs),
    )
