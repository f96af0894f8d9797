"""Read and write WARC archives with per-record compression and a shared dictionary.

Pages share a lot of content, but each record must be readable independently. A Zstandard dictionary, trained on the
records and stored in a skippable frame at the start of each file, recovers most of the lost compression ratio.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from os import PathLike
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.documents import text_or_empty
from shelfmark.llm.tables import sample_by_hash
from shelfmark.llm.tasks import (
    MAX_BATCH_ROWS,
    arrow_schema,
    batch_of,
    iter_rows,
    get_shuffle_partitions,
)
from shelfmark.llm.warc_format import (
    BLANK_LINE,
    IDENTICAL_PAYLOAD_PROFILE,
    decompress_records,
    build_dictionary_frame,
    format_record,
    parse_record,
)
from shelfmark.operators.joins import skew_safe_join
from shelfmark.session import strict_reader
from shelfmark.storage.paths import Location
from shelfmark.storage.scratch import Scratch, materialize

ARCHIVE_BYTES = 64 * 2**20
HEADER_BYTES = 400
COMPRESSION_LEVEL = 6

# Dictionary training limits: the maximum number of sampled records, and the maximum bytes taken from each.
SAMPLE_RECORDS = 2000
SAMPLE_BYTES = 16 * 1024
DICTIONARY_BYTES = 112 * 1024
MIN_SAMPLES = 32

URI_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
MANIFEST = "_manifest"
MANIFEST_SCHEMA = "archive string, records bigint, bytes bigint"
FRAME_SCHEMA = "archive bigint, page_id bigint, frame binary"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_record string, "
    "declared_digest string, payload binary, archive string, offset bigint, frame_bytes bigint"
)


def write_archives(
    pages: DataFrame,
    path: str | PathLike | Location,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder and return its manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls first)
    becomes a ``response``, and the rest become ``revisit`` records that reference it. Null ``html`` is treated as
    empty. A missing ``url`` becomes ``about:blank``, and invalid URI characters are percent-encoded. Rows that match
    on all three columns produce identical records. Pages are never truncated, and other columns are ignored. Empty
    input produces a manifest with no files.

    Pages are hash-partitioned into files of up to roughly ``archive_bytes`` before compression. Each file gets its
    final name only once it is complete, and a retried task writes identical bytes. The manifest is written last.
    Executors write through pyarrow, which must support the target file system.
    """
    spark = pages.sparkSession
    folder = Location(pages.sparkSession, path)
    if folder.exists():
        raise FileExistsError(str(folder))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page = F.struct(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
    )
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        page.alias("page"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )

    with Scratch(spark, "warc") as scratch:
        payload_size = F.max(F.length("payload")).alias("size")
        copy_count = F.count("*").alias("copies")
        payload_stats = scratch.table(
            captures.groupBy("digest").agg(
                F.min("page").alias("original"), payload_size, copy_count
            )
        )
        record_count, payload_bytes = (
            payload_stats.agg(F.sum("copies"), F.sum("size")).fillna(0).first()
        )
        duplicates = payload_stats.filter(
            (F.col("copies") > 1) & (F.col("size") >= min_revisit_bytes)
        )
        with_originals = skew_safe_join(
            captures,
            scratch.table(duplicates.select("digest", "original")),
            ["digest"],
            "left",
        )
        dictionary = _train_dictionary(captures, record_count, date)

        min_archives = math.ceil(
            (payload_bytes + record_count * HEADER_BYTES) / archive_bytes
        )
        num_archives = max(
            min_archives,
            min(
                get_shuffle_partitions(spark), math.ceil(record_count / MAX_BATCH_ROWS)
            ),
            1,
        )
        archive_id = F.pmod(F.xxhash64("page", "digest"), F.lit(num_archives))
        bucketed = with_originals.select(
            archive_id.alias("archive"), *captures.columns, "original"
        )
        compress = partial(
            _compress_batches,
            date=date,
            dictionary=dictionary,
            batch=partial(batch_of, arrow_schema(FRAME_SCHEMA)),
        )
        frames = bucketed.mapInArrow(compress, FRAME_SCHEMA)
        frames = frames.repartitionById(num_archives, F.col("archive").cast("int"))
        folder.make_folder()
        make_manifest_batch = partial(batch_of, arrow_schema(MANIFEST_SCHEMA))
        write = partial(
            _write_files,
            address=folder.address,
            dictionary=dictionary,
            batch=make_manifest_batch,
        )
        manifest = frames.sortWithinPartitions(*frames.columns).mapInArrow(
            write, MANIFEST_SCHEMA
        )
        manifest.write.parquet(str(folder / MANIFEST / "files"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, path: str | PathLike | Location) -> DataFrame:
    """Read the ``records`` and ``bytes`` of each ``archive`` in a folder. An incomplete write has no manifest."""
    return (
        strict_reader(spark)
        .schema(MANIFEST_SCHEMA)
        .parquet(str(Location(spark, path) / MANIFEST / "files"))
    )


def read_archives(spark: SparkSession, path: str | PathLike | Location) -> DataFrame:
    """Read a folder's ``.warc.zst`` files into one row per record, including its frame offset and size.

    Only responses have a ``payload``; see :func:`resolve_revisits`. A corrupt or truncated file raises an error. If
    the folder has a manifest, so does a listed file that is missing or has the wrong size.
    """
    files = (
        strict_reader(spark)
        .format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(str(path))
    )
    files = files.select(F.substring_index("path", "/", -1), "length", "content").toDF(
        "archive", "bytes", "content"
    )
    if (Location(spark, path) / MANIFEST).exists():
        mismatch = (
            read_manifest(spark, path)
            .join(files.drop("content"), ["archive", "bytes"], "left_anti")
            .first()
        )
        if mismatch:
            raise OSError(
                f"{mismatch.archive} in {path} is missing, or has not the {mismatch.bytes} bytes that were written"
            )
    return files.drop("bytes").mapInArrow(
        partial(_read_record_batches, schema=arrow_schema(RECORD_SCHEMA)), RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate each revisit's ``columns`` from its response, and add that response's page id as ``refers_to``.

    ``columns`` can include ``payload``, but prefer passing only columns derived from it. Unmatched revisits get nulls.
    """
    records = materialize(records)
    responses = records.filter(F.col("record_type") == "response").dropDuplicates(
        ["record_id"]
    )
    responses = responses.select("record_id", "page_id", *columns).toDF(
        "refers_to_record", "refers_to", *columns
    )
    is_revisit = F.col("record_type") == "revisit"
    revisits = skew_safe_join(
        records.filter(is_revisit).drop(*columns),
        responses,
        ["refers_to_record"],
        "left",
    )
    return records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _train_dictionary(captures: DataFrame, record_count: int, date: str) -> bytes:
    """Train a Zstandard dictionary on a hash-based sample, repeating the sample if it is too small for the trainer."""
    truncated = captures.select(
        "page", "digest", F.substring("payload", 1, SAMPLE_BYTES)
    )
    sampled = sample_by_hash(truncated, record_count, SAMPLE_RECORDS, "page", "digest")
    samples = [
        _build_record(page.asDict(), digest, bytes(payload), None, date)
        for page, digest, payload in sampled.collect()
    ]
    if not samples:
        return b""
    samples *= math.ceil(MIN_SAMPLES / len(samples))
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=200, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


def _build_record(
    page: dict, digest: str, payload: bytes, original_page: dict | None, date: str
) -> bytes:
    is_revisit = original_page not in (None, page)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_page, digest, date)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original_page)
        fields["WARC-Refers-To-Date"] = date
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return format_record(
        fields, http_header + BLANK_LINE + (b"" if is_revisit else payload)
    )


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", URI_SAFE_CHARACTERS)


def _record_id(page: dict, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((page['page_id'], page['url'], digest, date))).urn}>"


def _compress_batches(
    batches: Iterator, date: str, dictionary: bytes, batch: Callable
) -> Iterator:
    """Compress records map-side, so that only compressed frames are shuffled to the writers."""
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    for input_batch in batches:
        frames = [
            compressor.compress(_build_record(*capture, date))
            for _, *capture in iter_rows([input_batch])
        ]
        yield batch(
            archive=input_batch["archive"],
            page_id=input_batch["page"].field("page_id"),
            frame=frames,
        )


def _write_files(
    batches: Iterator, address: str, dictionary: bytes, batch: Callable
) -> Iterator:
    file_system, folder = FileSystem.from_uri(
        quote(address.replace("s3a://", "s3://", 1), "/:@")
    )
    for archive_id, frames in groupby(iter_rows(batches), itemgetter(0)):
        file_name = f"pages-{archive_id:06d}.warc.zst"
        temp_path = f"{folder}/.attempt-{uuid.uuid4().hex}"
        record_count = 0
        with file_system.open_output_stream(temp_path, compression=None) as file:
            bytes_written = file.write(build_dictionary_frame(dictionary))
            for _, _, frame in frames:
                bytes_written += file.write(frame)
                record_count += 1
        file_system.move(temp_path, f"{folder}/{file_name}")
        yield batch(archive=[file_name], records=[record_count], bytes=[bytes_written])


def _read_record_batches(
    batches: Iterator, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for archive_name, content in iter_rows(batches):
        for frames in batched(decompress_records(content), MAX_BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(
                [_record_to_row(archive_name, *frame) for frame in frames], schema
            )


def _record_to_row(
    archive_name: str, offset: int, frame_bytes: int, record: bytes
) -> dict:
    fields, block = parse_record(record)
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "declared_digest": fields.get("warc-payload-digest"),
        "payload": (
            block.partition(BLANK_LINE)[2]
            if fields["warc-type"] == "response"
            else None
        ),
        "archive": archive_name,
        "offset": offset,
        "frame_bytes": frame_bytes,
    }
