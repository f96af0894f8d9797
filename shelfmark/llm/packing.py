"""Pack documents into fixed-length sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The plan uses only the histogram of piece lengths. It handles all packs of one pattern at once, so its size
and cost depend on the sequence length and not on the corpus. Token ``ids`` are little-endian 32-bit integers.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.documents import (
    doc_id,
    columns_by_name,
    restore_columns,
    stash_columns,
)
from shelfmark.llm.tables import with_exclusive_prefix_sum
from shelfmark.llm.tasks import get_shuffle_partitions
from shelfmark.session import create_literal_df
from shelfmark.storage.scratch import materialize

SEQUENCE_LENGTH = 4096
ID_BYTES = 4
PLACEMENT_SCHEMA = "length bigint, first_rank bigint, pieces bigint, first_sequence bigint, first_offset bigint, repeats bigint"


class PackingPattern(NamedTuple):
    """A group of ``packs`` with the same ``contents``, given as (piece length, count) pairs."""

    used: int
    contents: tuple[tuple[int, int], ...]
    packs: int

    def plus(self, length: int, repeats: int, packs: int) -> PackingPattern:
        contents = Counter(dict(self.contents))
        contents[length] += repeats
        return PackingPattern(
            self.used + length * repeats, tuple(contents.items()), packs
        )


def split_into_pieces(
    encoded: DataFrame, end_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Append ``end_id`` to each row's ``ids``, and split them into the fewest pieces that each fit in a sequence.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the piece's ``ids``. Null or empty ids give
    one piece containing only the end id. Every row is split regardless of its id, and other columns are ignored.
    """
    terminated = encoded.select(
        doc_id(),
        F.concat(F.coalesce("ids", F.lit(b"")), _token_id_to_bytes(end_id)).alias(
            "ids"
        ),
    )
    terminated = terminated.withColumn(
        "doc_tokens", F.floor(F.length("ids") / ID_BYTES)
    )
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("doc_tokens") - 1, F.lit(sequence_length)
    )
    return terminated.select("*", F.explode(starts).alias("start")).select(
        "doc_id",
        "start",
        F.least(F.col("doc_tokens") - F.col("start"), F.lit(sequence_length)).alias(
            "length"
        ),
        "doc_tokens",
        F.substring(
            "ids", F.col("start").cast("int") * ID_BYTES + 1, sequence_length * ID_BYTES
        ).alias("ids"),
    )


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a ``sequence_id`` and the ``offset`` at which its ``length`` tokens start in that sequence.

    Sequences are numbered from 0, and filled from offset 0 without gaps. Pieces of equal length are ranked by
    ``doc_id`` and ``start`` within salted partitions, to handle skewed lengths. Duplicate rows and rows with null ids
    each get their own position. A null or out-of-range length raises ``ValueError``. Other columns are passed
    through, and output columns replace input columns of the same name. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    stashed = materialize(
        stash_columns(
            pieces,
            length=F.col("length").cast("bigint"),
            piece=F.struct("doc_id", "start"),
        )
    )
    valid_length = F.when(F.col("length").between(1, sequence_length), F.col("length"))
    histogram = dict(stashed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {sequence_length}"
        )
    placements = create_literal_df(
        spark,
        list(_iter_placements(plan_patterns(histogram, sequence_length))),
        PLACEMENT_SCHEMA,
    )

    salt = F.pmod(F.xxhash64("piece"), F.lit(get_shuffle_partitions(spark)))
    ranked = with_exclusive_prefix_sum(
        stashed, "rank", F.lit(1), ["length"], salt, ["piece"]
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    assigned = ranked.join(F.broadcast(placements), "length").filter(
        (relative_rank >= 0) & (relative_rank < F.col("pieces"))
    )
    assigned = assigned.withColumns(
        {
            "sequence_id": F.col("first_sequence")
            + F.call_function("div", relative_rank, F.col("repeats")),
            "offset": F.col("first_offset")
            + relative_rank % F.col("repeats") * F.col("length"),
        }
    )
    return restore_columns(assigned, pieces, columns_by_name("sequence_id", "offset"))


def assemble_sequences(
    packed: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return the padded ``ids`` per ``sequence_id``, with the ``doc_ids`` and ``offsets`` of its pieces for masking."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        F.rpad(ids, sequence_length * ID_BYTES, _token_id_to_bytes(pad_id)).alias(
            "ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def plan_patterns(
    histogram: Mapping[int, int], sequence_length: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest pack with enough capacity, or to a new pack if none has.

    Each length adds at most two patterns, and a pattern has at most ``sqrt(2 * sequence_length)`` distinct lengths.
    """
    patterns: list[PackingPattern] = []
    for length, unassigned in sorted(histogram.items(), reverse=True):
        while unassigned and patterns and patterns[0].used + length <= sequence_length:
            shortest = heapq.heappop(patterns)
            assigned = min(unassigned, shortest.packs)
            heapq.heappush(patterns, shortest.plus(length, 1, assigned))
            if assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - assigned)
                )
            unassigned -= assigned
        # Only a new pack has enough capacity, so fill it with as many pieces of this length as fit.
        full_packs, remainder = divmod(unassigned, sequence_length // length)
        for repeats, packs in ((sequence_length // length, full_packs), (remainder, 1)):
            if repeats and packs:
                heapq.heappush(
                    patterns, PackingPattern(0, (), 0).plus(length, repeats, packs)
                )
    return sorted(patterns, reverse=True)


def _token_id_to_bytes(token_id: int) -> Column:
    return F.lit(token_id.to_bytes(ID_BYTES, "little"))


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """For each length in each pattern, yield the rank range of its pieces and the first piece's sequence and offset."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.contents:
            yield length, next_rank[
                length
            ], pattern.packs * repeats, sequence_id, offset, repeats
            next_rank[length] += pattern.packs * repeats
            offset += length * repeats
        sequence_id += pattern.packs
