"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002) and pivot-based filtering.

By the triangle inequality, the Hamming distances of two fingerprints to any pivot differ by at most the distance
between them (Micó, Oncina and Vidal, 1994). A pair is therefore pruned if its distances to any pivot differ too
much, and only the remaining candidates are compared. To distribute the work, fingerprints are first partitioned into
small overlapping blocks, called *cells*, such that every near-duplicate pair shares at least one cell.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from shelfmark.llm.documents import document, select_retained_documents, text_or_empty
from shelfmark.llm.tasks import make_row_udf, get_shuffle_partitions
from shelfmark.operators.components import connected_components
from shelfmark.operators.joins import skew_safe_join
from shelfmark.session import union_all
from shelfmark.storage.scratch import Scratch, materialize

BITS = 64
ALL_BITS = -1
SHINGLE_SEED = 42
NUM_PIVOTS = 32
CELL_ROWS = 512
TASK_ROWS = 250_000


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle. Null texts and texts with no words have a fingerprint of zero.
    """
    return make_row_udf(partial(_simhash, shingle_words=shingle_words), "bigint")(
        text.cast("binary")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null and empty texts are
    matched like any others. ``component_id`` is null only if every id in the group is null. Duplicate rows are all
    returned, texts are never truncated, and other columns are ignored. Empty input produces no groups.
    """
    fingerprints, clusters = _cluster_documents(docs, shingle_words, max_distance)
    grouped = skew_safe_join(fingerprints, clusters, ["fingerprint"])
    return grouped.select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one full row per :func:`find_near_duplicate_groups` group, choosing the smallest id."""
    _, clusters = _cluster_documents(docs, shingle_words, max_distance)
    representatives = clusters.filter(F.col("fingerprint") == F.col("root"))
    return select_retained_documents(
        docs, representatives.select(F.col("leader").alias("document"))
    )


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 3, max_cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Map each distinct non-root ``fingerprint`` to its ``root``, the smallest one in its connected component."""
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {BITS // 4 - 1}")
    spark = fingerprints.sparkSession
    with Scratch(spark, "cells") as scratch:
        members = _partition_into_cells(
            fingerprints.select("fingerprint"), max_distance, max_cell_rows, scratch
        )
        num_tasks = max(get_shuffle_partitions(spark), members.count() // TASK_ROWS)
        by_task = members.withColumn("task", F.pmod("cell", F.lit(num_tasks))).groupBy(
            "task"
        )
        edges = by_task.applyInArrow(
            lambda cells: _find_spanning_edges(cells, max_distance),
            "node bigint, root bigint",
        )
        return connected_components(edges).toDF("fingerprint", "root")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return document fingerprints, and each distinct fingerprint's ``root`` and representative (``leader``)."""
    fingerprints = materialize(
        docs.select(
            document(), fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    with Scratch(docs.sparkSession, "simhash") as scratch:
        sort_key = F.struct(
            F.col("document.doc_id").isNull().alias("nameless"), "document"
        )
        distinct = scratch.table(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        components = distinct.join(
            find_fingerprint_components(distinct, max_distance), "fingerprint", "left"
        )
        components = scratch.table(
            components.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        representatives = components.groupBy("root").agg(
            F.min("first")["document"].alias("leader")
        )
        return fingerprints, materialize(
            skew_safe_join(components.drop("first"), representatives, ["root"])
        )


def _simhash(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(SHINGLE_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
    return int.from_bytes(
        np.packbits(2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)).tobytes(),
        signed=True,
    )


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int, scratch: Scratch
) -> DataFrame:
    """Assign each ``fingerprint`` to cells of bounded size so that every near-duplicate pair shares a ``cell``.

    Oversized cells are split again on the bits that vary among their members, so the size limit never drops a pair.
    """
    pending = fingerprints.withColumns(
        {"cell": F.lit(0), "masks": F.lit(_split_bit_masks(ALL_BITS, max_distance + 1))}
    )
    masks_udf = make_row_udf(
        partial(_split_bit_masks, hands=max_distance + 1), "array<bigint>"
    )
    finished = []
    while True:
        masked = pending.select("cell", "fingerprint", F.explode("masks").alias("mask"))
        cell_id = F.xxhash64(
            "cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        members = scratch.table(masked.select(cell_id.alias("cell"), "fingerprint"))
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        cell_stats = members.groupBy("cell").agg(
            F.count("*").alias("rows"), varying_bits.alias("varying")
        )
        oversized = cell_stats.filter(
            (F.col("rows") > max_cell_rows) & (F.bit_count("varying") > max_distance)
        )
        oversized = scratch.table(
            oversized.select("cell", masks_udf("varying").alias("masks"))
        )
        if oversized.isEmpty():
            return union_all([*finished, members])
        finished.append(
            scratch.table(skew_safe_join(members, oversized, ["cell"], "left_anti"))
        )
        pending = skew_safe_join(members, oversized, ["cell"])


def _split_bit_masks(bits: int, hands: int) -> list[int]:
    """Split ``bits`` into ``hands`` disjoint masks.

    By the pigeonhole principle, fingerprints that differ in fewer than ``hands`` bits match under at least one mask.
    """
    single_bits = [1 << position for position in range(BITS - 1)] + [-(1 << BITS - 1)]
    set_bits = [bit for bit in single_bits if bits & bit]
    return [sum(set_bits[i::hands]) for i in range(hands)]


def _build_pivots() -> np.ndarray:
    """Build pivots from Hadamard matrix rows, which are maximally far apart and so give uncorrelated distances."""
    positions = np.arange(BITS, dtype=np.uint8)
    return (
        np.packbits(
            np.bitwise_count(positions[:NUM_PIVOTS, None] & positions) % 2, axis=1
        )
        .view(np.uint64)
        .ravel()
    )


def _find_spanning_edges(cells: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of the near-duplicate pairs in these cells, with at most one edge per fingerprint.

    Rows are sorted by cell and distance to the first pivot. Each is compared with later rows at increasing offsets,
    until the cell ends or the first pivot alone rules the pair out.
    """
    cell_ids, fingerprints = cells["cell"].to_numpy(), cells[
        "fingerprint"
    ].to_numpy().view(np.uint64)
    dists = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in _build_pivots()], axis=1
    ).view(np.int8)
    order = np.lexsort((dists[:, 0], cell_ids))
    cell_ids, fingerprints, dists = cell_ids[order], fingerprints[order], dists[order]
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    left, gap = np.arange(len(fingerprints)), 0
    while len(left):
        gap += 1
        left = left[left + gap < len(fingerprints)]
        left = left[
            (cell_ids[left] == cell_ids[left + gap])
            & (dists[left + gap, 0] - dists[left, 0] <= max_distance)
        ]
        candidates = left[
            np.abs(dists[left] - dists[left + gap]).max(axis=1) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + gap])
            <= max_distance
        ]
        roots = _union_trees(roots, node_indices[matches], node_indices[matches + gap])
    has_parent = roots != np.arange(len(nodes))
    nodes = nodes.view(np.int64)
    return pa.table({"node": nodes[has_parent], "root": nodes[roots[has_parent]]})


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the trees of each pair of nodes in a union-find forest with full path compression."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
