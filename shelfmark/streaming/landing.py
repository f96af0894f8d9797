"""Stream files from a landing directory and apply each micro-batch to a warehouse exactly once.

Files must be published by an atomic rename, each to a new path: Spark never rereads a path and ignores zero-byte
files. All files from one download land together in one directory. Micro-batches are not rate-limited, so a file or
download is never split across batches.

Late rows must not be dropped, so a watermark could never evict anything from a state store. The jobs keep their state
in warehouse tables instead, where a micro-batch reads only the affected months and batch jobs can also query it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.schema import Table
from shelfmark.session import STRICT_READ_OPTIONS, create_literal_df
from shelfmark.storage.paths import Location
from shelfmark.storage.warehouse import Draft, Warehouse, retry_on_conflict
from shelfmark.streaming.arrivals import ArrivalBatch, inspect_arrivals

REFUSED_FILES = Table(
    "refused_files", {"job": "string", "path": "string", "reason": "string"}
)

_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default, Spark ignores files modified more than a week before the newest file it has seen.
_UNLIMITED_FILE_AGE = "100000d"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingZone:
    """A landing directory and the checkpoint location for the streams that read it.

    Without a trigger ``interval`` such as ``"10 minutes"``, a stream processes the available files and stops, which
    suits scheduled runs.
    """

    spark: SparkSession
    folder: str | PathLike | Location
    checkpoints: str | PathLike | Location
    interval: str | None = None

    def follow(
        self,
        job: str,
        metadata_columns: Sequence[str],
        batch_handler: Callable[[ArrivalBatch, str, int], None],
    ) -> StreamingQuery:
        """Start a stream that calls ``batch_handler`` with each micro-batch's validated files, stream ID and batch ID.

        The source only lists file paths. A fixed row schema would read a renamed column as null and permanently fail
        the stream on a type change, so each file is validated against the price schema separately.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            arrivals = inspect_arrivals(
                self.spark,
                [row.file_path for row in batch_df.collect()],
                metadata_columns,
            )
            for file in arrivals.refused:
                logger.warning("%s refuses %s: %s", job, file.path, file.refusal)
            batch_handler(
                arrivals,
                self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_id,
            )

        reader = self.spark.readStream.format("binaryFile").options(
            **STRICT_READ_OPTIONS, maxFileAge=_UNLIMITED_FILE_AGE
        )
        files_df = reader.schema(_BINARY_FILE_DDL).load(
            str(self.folder), recursiveFileLookup=True
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = files_df.select("_metadata.file_path").writeStream.trigger(**trigger)
        return (
            writer.option("checkpointLocation", f"{self.checkpoints}/{job}")
            .foreachBatch(process_batch)
            .start()
        )

    def feed_files_into(
        self,
        warehouse: Warehouse,
        metadata_columns: Sequence[str],
        job: str,
        update: Callable[[Draft, ArrivalBatch], None],
    ) -> StreamingQuery:
        """Apply each micro-batch to a warehouse exactly once and record rejected files in ``REFUSED_FILES``."""

        def apply_update(arrivals: ArrivalBatch, draft: Draft) -> None:
            update(draft, arrivals)
            if arrivals.refused:
                draft.append(REFUSED_FILES, build_rejected_file_rows(arrivals, job))

        def handle_batch(arrivals: ArrivalBatch, stream_id: str, batch_id: int) -> None:
            apply_once(
                warehouse, job, stream_id, batch_id, partial(apply_update, arrivals)
            )

        return self.follow(job, metadata_columns, handle_batch)

    def feed_into(
        self,
        warehouse: Warehouse,
        metadata_columns: Sequence[str],
        job: str,
        update: Callable[[Draft, DataFrame], None],
    ) -> StreamingQuery:
        """Like :meth:`feed_files_into`, for an update that needs only the conformed rows."""
        return self.feed_files_into(
            warehouse,
            metadata_columns,
            job,
            lambda draft, arrivals: update(draft, arrivals.rows),
        )


def build_rejected_file_rows(arrivals: ArrivalBatch, job: str) -> DataFrame:
    """Return a micro-batch's rejected files as a DataFrame with the ``REFUSED_FILES`` schema."""
    rejections = [(job, file.path, file.refusal) for file in arrivals.refused]
    return create_literal_df(arrivals.rows.sparkSession, rejections, REFUSED_FILES.ddl)


@retry_on_conflict
def apply_once(
    warehouse: Warehouse,
    job: str,
    stream_id: str,
    batch_id: int,
    change: Callable[[Draft], None],
) -> None:
    """Commit a change atomically with its batch ID, skipping committed batches that Spark replays after a failure."""
    last_batch_key = f"last_batch:{job}:{stream_id}"
    with warehouse.draft(job) as draft:
        if batch_id > draft.notes.get(last_batch_key, -1):
            change(draft)
            draft.notes[last_batch_key] = batch_id
            draft.publish()
