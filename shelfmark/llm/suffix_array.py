"""Generalized suffix array built by prefix doubling (Manber and Myers, 1993), with longest common prefixes (LCP).

Each suffix is a row with its ``document``, its ``position`` in that document, the number of symbols ``remaining`` in
its sequence, and that sequence's ``length``. Its ``rank`` at a given width is the number of suffixes that sort before
it by their first *width* symbols. Breaking ties elsewhere does not invalidate a rank, so each doubling step only sorts
suffixes of equal rank, and sequences are excluded once the width exceeds their length. Iteration stops as soon as a
step breaks no ties, because no later step could break any.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.tables import with_exclusive_prefix_sum
from shelfmark.operators.joins import skew_safe_join
from shelfmark.session import union_all
from shelfmark.storage.scratch import Scratch

END = -1

# LCP lengths are computed one digit at a time in this base. It must be a power of two.
RADIX = 16

# LCP intervals are resolved within segments of this many ranks; unresolved ones move on to ever larger segments.
RANKS_PER_SEGMENT = 50_000
FAN_IN = 64


class SuffixArray:
    """Suffix array over a materialized table with the four suffix columns and each suffix's first ``symbol``, a hash.

    A document's sequences must not overlap, and each must have consecutive positions. Other columns are preserved.
    """

    def __init__(self, symbols: DataFrame, scratch: Scratch):
        self.scratch = scratch
        self.size, max_length = symbols.agg(
            F.count("*"), F.coalesce(F.max("length"), F.lit(0))
        ).first()
        leading_bytes = F.substring("symbol", 1, 1 + self.size.bit_length() // 24)
        self.levels: dict[int, DataFrame] = {}
        ranked = _refine_ranks(
            symbols.withColumn("rank", F.lit(0)), "symbol", leading_bytes
        )
        width = 1
        while True:
            level = scratch.table(_with_next_rank(ranked, width))
            self.levels[width] = level.drop("ahead", "smaller")
            if width >= max_length or (
                width > 1 and level.filter(F.col("smaller") > 0).isEmpty()
            ):
                break
            active = level.filter(F.col("length") >= width).drop("smaller")
            ranked = _refine_ranks(
                active, "ahead", F.floor(F.col("ahead") / math.isqrt(self.size))
            )
            width = 2 * width

    def suffixes(self) -> DataFrame:
        """Return every suffix with its final ``rank``. Equal suffixes share the lowest of their array indices."""
        *earlier, last = self.levels
        return union_all(
            [
                *(
                    self.levels[width].filter(F.col("length") < width)
                    for width in earlier
                ),
                self.levels[last],
            ]
        )

    def distinct_suffixes(self) -> DataFrame:
        """Return each ``rank``, its count (``copies``), ``first`` occurrence and LCP with the previous (``shared``)."""
        first = F.min(F.struct("document", "position", "remaining")).alias("first")
        ranks = self.scratch.table(
            self.suffixes().groupBy("rank").agg(F.count("*").alias("copies"), first)
        )
        predecessors = ranks.select(
            (F.col("rank") + F.col("copies")).alias("rank"),
            F.col("first").alias("before"),
        )
        adjacent_pairs = self.scratch.table(ranks.join(predecessors, "rank", "left"))
        return self._measure(adjacent_pairs).drop("before")

    def earlier_matches(self, segment_size: int = RANKS_PER_SEGMENT) -> DataFrame:
        """Return each ``document`` and ``position`` with an earlier match, and the longest match length (``matched``).

        Suffixes with a common prefix form an LCP interval of the array, and intervals nest. A suffix's longest earlier
        match is the common prefix of the innermost interval in which it is not the earliest occurrence.
        """
        ranks = self.distinct_suffixes()
        occurrences = skew_safe_join(
            self.suffixes(), ranks.filter(F.col("copies") > 1), ["rank"]
        )
        duplicates = occurrences.filter(
            F.struct("document", "position", "remaining") != F.col("first")
        )
        matches = [
            duplicates.select(
                "document", "position", F.col("remaining").alias("matched")
            )
        ]
        unresolved = ranks.select(
            "rank", "shared", "first", F.lit(None).cast("int").alias("matched")
        )
        while True:
            is_final_pass = segment_size >= self.size
            result = self.scratch.table(
                _close_intervals(unresolved, segment_size, is_final_pass)
            )
            matches.append(
                result.filter(F.col("matched") > 0).select(
                    "first.document", "first.position", "matched"
                )
            )
            if is_final_pass:
                return union_all(matches)
            unresolved = result.filter(F.col("matched").isNull())
            segment_size = segment_size * FAN_IN

    def _measure(self, adjacent_pairs: DataFrame) -> DataFrame:
        """Compute each LCP length from powers of ``RADIX``, largest first. It is always less than the final width."""
        max_lcp = F.least("first.remaining", F.coalesce("before.remaining", F.lit(0)))
        pending = adjacent_pairs.withColumn("shared", F.lit(0))
        pairs = []
        for width in reversed(list(self.levels)[: -1 : int(math.log2(RADIX))]):
            active = pending.filter(max_lcp >= width)
            pending = pending.filter(max_lcp < width)
            extended = _extend_common_prefix(
                union_all([*pairs, active]), self.levels[width], width
            )
            pairs = [
                (
                    self.scratch.replace(*pairs, extended)
                    if pairs
                    else self.scratch.table(extended)
                )
            ]
        return union_all([*pairs, pending])


def _lead_rank(offset: int) -> Column:
    return F.lead("rank", offset).over(
        Window.partitionBy("document").orderBy("position")
    )


def _with_next_rank(suffixes: DataFrame, width: int) -> DataFrame:
    """Add the rank of the suffix ``width`` positions ahead, or ``END`` if that is past the end of the sequence."""
    return suffixes.withColumn(
        "ahead", F.when(F.col("remaining") > width, _lead_rank(width)).otherwise(END)
    )


def _refine_ranks(suffixes: DataFrame, key: str, stripe: Column) -> DataFrame:
    """Break ties by adding to each rank the number of suffixes with the same rank and a ``smaller`` key."""
    counts = suffixes.groupBy("rank", key).count()
    offsets = with_exclusive_prefix_sum(
        counts, "smaller", F.col("count"), ["rank"], stripe, [key]
    ).drop("count")
    return (
        skew_safe_join(suffixes, offsets, ["rank", key])
        .withColumn("rank", F.col("rank") + F.col("smaller"))
        .drop(key)
    )


def _extend_common_prefix(pairs: DataFrame, level: DataFrame, width: int) -> DataFrame:
    """Extend each pair's LCP length (``shared``) in blocks of ``width`` symbols while the block ranks match."""
    block_ranks = F.array(
        "rank", *(_lead_rank(block * width) for block in range(1, RADIX - 1))
    )
    full_block_ranks = F.slice(
        block_ranks, 1, F.floor(F.col("remaining") / width).cast("int")
    )
    blocks = level.filter(F.col("remaining") >= width).withColumn(
        "ranks", full_block_ranks
    )
    for side in ("first", "before"):
        join_keys = {
            "document": F.col(side)["document"],
            "position": F.col(side)["position"] + F.col("shared"),
        }
        ranks = blocks.select(*join_keys, F.col("ranks").alias(f"{side}_ranks"))
        pairs = (
            pairs.withColumns(join_keys)
            .join(ranks, list(join_keys), "left")
            .drop(*join_keys)
        )
    ranks_match = F.zip_with(
        "first_ranks", "before_ranks", lambda left, right: left.eqNullSafe(right)
    )
    equal_blocks = F.zeroifnull(
        F.array_position(F.array_append(ranks_match, False), False) - 1
    ).cast("int")
    return pairs.withColumn("shared", F.col("shared") + equal_blocks * width).drop(
        "first_ranks", "before_ranks"
    )


def _close_intervals(
    ranks: DataFrame, segment_size: int, is_final_pass: bool
) -> DataFrame:
    segments = ranks.withColumn(
        "stretch", F.floor(F.col("rank") / segment_size)
    ).groupBy("stretch")
    return segments.applyInArrow(
        lambda segment: _traverse_lcp_intervals(segment.sort_by("rank"), is_final_pass),
        ranks.schema,
    )


def _traverse_lcp_intervals(segment: pa.Table, is_final_pass: bool) -> pa.Table:
    """Traverse a segment's LCP intervals bottom-up (Abouelhoda, Kurtz and Ohlebusch, 2004).

    Two adjacent entries are siblings if their LCP is at least as long as their LCPs with their outer neighbours. That
    LCP is the later occurrence's match, and the earlier occurrence represents both from then on. About two rows per
    nesting level remain unresolved, with a null ``matched``; the longest sequence bounds the nesting depth.
    """
    sort_keys = segment.select(["first"]).flatten().flatten()
    order = pc.sort_indices(
        sort_keys,
        [(name, "ascending") for name in sort_keys.column_names],
        null_placement="at_start",
    )
    corpus_rank = np.argsort(order.to_numpy()).tolist()
    lcp = segment["shared"].to_pylist()
    left_bounds = []
    earliest_rows = []
    resolved_rows = []
    match_lengths = []
    for row, next_lcp in enumerate([*lcp[1:], 0 if is_final_pass else math.inf]):
        left_bounds.append(row)
        earliest_rows.append(row)
        while len(left_bounds) > 1 and lcp[left_bounds[-1]] >= max(
            lcp[left_bounds[-2]], next_lcp
        ):
            earlier, later = sorted(earliest_rows[-2:], key=corpus_rank.__getitem__)
            earliest_rows[-2:] = [earlier]
            resolved_rows.append(later)
            match_lengths.append(lcp[left_bounds.pop()])
    result = segment.select(["rank", "shared"]).take(resolved_rows + left_bounds)
    result = result.append_column(
        "first", segment["first"].take(resolved_rows + earliest_rows)
    )
    return result.append_column(
        "matched", pa.array(match_lengths + [None] * len(left_bounds), pa.int32())
    )
