"""Incremental exact deduplication of document batches against a persistent index of text digests."""

from __future__ import annotations

import hashlib
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.documents import (
    DOCUMENT_TYPE,
    document,
    select_retained_documents,
    text_or_empty,
)
from shelfmark.llm.tables import BucketedFolder
from shelfmark.llm.tasks import make_row_udf, get_shuffle_partitions
from shelfmark.operators.joins import skew_safe_join
from shelfmark.storage.paths import Location
from shelfmark.storage.scratch import Scratch, materialize

ENTRY_SCHEMA = f"digest binary, keeper {DOCUMENT_TYPE}"


class DigestIndex:
    """A persistent mapping from the SHA-256 digest of each ingested text to its retained document.

    Texts are equal if they are identical after lower-casing A-Z; null text is treated as empty. The index is bucketed
    and sorted by digest, so joining a batch against it never shuffles the index, regardless of its size. The number
    of ``buckets`` is fixed at creation and defaults to the session's shuffle partition count; aim for about
    ten million digests per bucket. Ingest only one batch at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | PathLike | Location,
        buckets: int | None = None,
    ):
        root = Location(spark, path)
        layout = root / "layout.json"
        if not layout.exists():
            layout.write_json({"buckets": buckets or get_shuffle_partitions(spark)})
        self.buckets = layout.read_json()["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index in {root} has {self.buckets} buckets, not {buckets}"
            )
        self._entries = BucketedFolder(
            root / "digests", ENTRY_SCHEMA, "digest", self.buckets
        )

    def entries(self) -> DataFrame:
        """Return one row per distinct text, with its ``digest`` and retained document (``keeper``)."""
        return self._entries.read()

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return df.join(
            self.entries().select("digest").hint("merge"), "digest", "left_anti"
        )

    def ingest(self, docs: DataFrame) -> DataFrame:
        """Add a batch's new texts to the index, and return a deduplication result for each input row.

        An already indexed text keeps its existing document. For a new text, the copy with the largest id is retained;
        null ids sort first. The columns are ``doc_id``, ``keep_id``, ``group_size`` (rows in this batch with that
        text), ``kept`` and ``text_sha256``. Duplicate rows get the same result, and other columns are ignored.
        Ingestion is idempotent: retrying a batch, for instance after a crash during the append, gives the same results.
        Texts are never truncated. An empty batch adds nothing and returns no rows.
        """
        return self._decide(docs).select(
            "document.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("document") == F.col("keeper")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Ingest a batch and return its retained rows with all columns. Duplicate rows are reduced to one."""
        return select_retained_documents(
            docs,
            self._add(_compute_digests(docs)).select(F.col("keeper").alias("document")),
        )

    def absorb(self, other: DigestIndex) -> None:
        """Merge the entries of ``other`` into this index, leaving ``other`` unchanged. On conflict, keep this index's entry.

        Every batch adds a file to each bucket. To compact an index with too many files, or to rebucket one that has
        grown too large, merge it into a new index, which writes one sorted file per bucket. Safe to retry after a crash.
        """
        self._entries.append(
            self.unseen(other.entries().repartition(self.buckets, "digest"))
        )

    def _decide(self, docs: DataFrame) -> DataFrame:
        digests = materialize(_compute_digests(docs))
        return skew_safe_join(digests, self._add(digests), ["digest"])

    def _add(self, digests: DataFrame) -> DataFrame:
        """Append new digests, and return every distinct digest in the batch with its ``group_size`` and ``keeper``."""
        groups = digests.groupBy("digest").agg(
            F.max("document").alias("keeper"), F.count("*").alias("group_size")
        )
        with Scratch(digests.sparkSession, "delivery") as scratch:
            groups = scratch.table(groups).repartition(self.buckets, "digest")
            self._entries.append(self.unseen(groups.select("digest", "keeper")))
            return materialize(
                groups.drop("keeper").join(self.entries().hint("merge"), "digest")
            )


def _compute_digests(docs: DataFrame) -> DataFrame:
    digest_udf = make_row_udf(
        lambda text: hashlib.sha256(text.lower()).digest(), "binary"
    )
    return docs.select(
        document(), digest_udf(text_or_empty().cast("binary")).alias("digest")
    )
