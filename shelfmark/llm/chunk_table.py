"""Tokenize a corpus through a lookup table of its distinct chunks, so that each is segmented only once.

A *chunk* is a span of text whose boundaries no token crosses, usually a word. Encoding has three steps.

1. Documents are read in *blocks*. Each block dictionary-encodes its texts as lists of chunk indices (``slots``).
2. Its distinct chunks are hash-partitioned into *shards*. A shard segments each new chunk and caches the token ids.
3. The token ids are shuffled back to the block, and joined to each text's chunk indices by position.

So the most common word is shuffled once per block rather than once per occurrence, and texts are never shuffled. All
chunks that one block sends to one shard are serialized as a single compressed *payload*.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.documents import doc_id, text_or_empty
from shelfmark.llm.tables import BucketedFolder
from shelfmark.llm.tasks import (
    arrow_schema,
    batch_of,
    iter_rows,
    broadcast_with_class,
    get_shuffle_partitions,
    slice_batches,
)
from shelfmark.storage.scratch import scratch_folder

BLOCK_BYTES = 16_000_000

# A shard's cache is reset once it exceeds this size, which costs time but does not affect results.
SHARD_BYTES = 200_000_000
ENTRY_BYTES = 150

BLOCK_SCHEMA = (
    "block bigint, doc_ids array<bigint>, slots binary, shard int, chunks binary"
)
ENCODED_CHUNKS_SCHEMA = "block bigint, shard int, ids binary"


class Segmenter(Protocol):
    """A tokenizer that encodes a text by concatenating the token ids of its chunks."""

    def split(self, texts: pa.StringArray) -> pa.ListArray: ...

    def segment(self, chunks: list[str]) -> Iterable[list[int]]: ...


def encode_by_chunks(
    docs: DataFrame,
    segmenter: Segmenter,
    columns: str = "ids array<int>",
    postprocess: Callable[
        [Segmenter, pa.ListArray], list[pa.Array]
    ] = lambda segmenter, ids: [ids],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row of ``docs``. Null text is treated as empty.

    ``postprocess`` can convert the ids into other ``columns`` within the same task. The lookup table has one shard per
    shuffle partition. The segmenter is broadcast; its size depends on the vocabulary, not on the corpus.
    """
    spark = docs.sparkSession
    segmenter_bc = broadcast_with_class(spark, segmenter)
    num_shards = get_shuffle_partitions(spark)
    result_ddl = f"doc_id bigint, {columns}"
    result_schema = arrow_schema(result_ddl)
    make_block_batch, make_encoded_batch = (
        partial(batch_of, arrow_schema(ddl))
        for ddl in (BLOCK_SCHEMA, ENCODED_CHUNKS_SCHEMA)
    )

    def read_blocks(batches):
        return _build_blocks(
            slice_batches(batches),
            segmenter_bc.value,
            num_shards,
            block_bytes,
            make_block_batch,
        )

    def encode_payloads(batches):
        return _encode_shard_chunks(
            iter_rows(batches), segmenter_bc.value, make_encoded_batch
        )

    def join_ids(texts, encoded_chunks):
        parts = (
            [doc_ids, *postprocess(segmenter_bc.value, ids)]
            for doc_ids, ids in _assemble_token_ids(texts, encoded_chunks)
        )
        return pa.Table.from_batches(
            pa.record_batch(part, result_schema) for part in parts
        )

    folder = BucketedFolder(
        scratch_folder(spark, "blocks"), BLOCK_SCHEMA, "block", num_shards
    )
    folder.append(
        docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
            read_blocks, BLOCK_SCHEMA
        )
    )
    payloads = (
        folder.read()
        .filter(F.col("shard").isNotNull())
        .select("shard", "block", "chunks")
    )
    encoded_chunks = (
        payloads.repartition(num_shards, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(encode_payloads, ENCODED_CHUNKS_SCHEMA)
    )
    texts = (
        folder.read()
        .filter(F.col("shard").isNull())
        .select("block", "doc_ids", "slots")
    )
    return (
        texts.groupBy("block")
        .cogroup(encoded_chunks.groupBy("block"))
        .applyInArrow(join_ids, result_ddl)
    )


def _build_blocks(
    input_batches: Iterator,
    segmenter: Segmenter,
    num_shards: int,
    block_bytes: int,
    batch: Callable,
) -> Iterator:
    for block in count(TaskContext.get().partitionId() << 32):
        doc_ids, texts, size = [], [], 0
        for input_batch in input_batches:
            doc_ids.append(input_batch["doc_id"].to_pylist())
            texts.append(segmenter.split(input_batch["text"]))
            if (size := size + input_batch.nbytes) >= block_bytes:
                break
        if not texts:
            return
        packed_indices, payloads = _index_chunks(texts, num_shards)
        yield batch(
            block=[block] * len(packed_indices), doc_ids=doc_ids, slots=packed_indices
        )
        yield batch(
            block=[block] * len(payloads),
            shard=list(payloads),
            chunks=list(payloads.values()),
        )


def _index_chunks(
    texts: list[pa.ListArray], num_shards: int
) -> tuple[list[bytes], dict[int, bytes]]:
    """Return the texts as packed chunk indices, and each shard's payload. Indices refer to the concatenated payloads."""
    encoded = (
        pa.chunked_array([part.flatten() for part in texts])
        .dictionary_encode()
        .combine_chunks()
    )
    hashes = map(
        zlib.crc32, encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    shard_ids = np.fromiter(hashes, np.int64) % num_shards
    order = np.argsort(shard_ids, kind="stable")
    chunk_indices = np.argsort(order).astype(np.int32)[encoded.indices.to_numpy()]
    lengths = [part.value_lengths().to_numpy() for part in texts]
    packed_indices = list(
        map(
            _pack,
            lengths,
            np.split(chunk_indices, np.cumsum([part.sum() for part in lengths])),
        )
    )

    used_shards, starts = np.unique(shard_ids[order], return_index=True)
    payloads = {}
    for shard, members in zip(
        used_shards.tolist(), np.split(order, starts[1:]), strict=False
    ):
        _, offsets, data = encoded.dictionary.take(members).buffers()
        bounds = np.frombuffer(offsets, np.int32, len(members) + 1)
        payloads[shard] = _pack(
            np.diff(bounds), np.frombuffer(data, np.uint8, bounds[-1])
        )
    return packed_indices, payloads


def _encode_shard_chunks(
    payloads: Iterator[tuple], segmenter: Segmenter, batch: Callable
) -> Iterator:
    """Yield the packed token ids for each payload of chunks. The input must be sorted by shard."""
    cache, cache_bytes, current_shard = {}, 0, None
    for shard, block, payload in payloads:
        if shard != current_shard or cache_bytes > SHARD_BYTES:
            cache, cache_bytes, current_shard = {}, 0, shard
        chunks = (
            as_bytes(_unpack(payload, np.uint8))
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        uncached = [chunk for chunk in chunks if chunk not in cache]
        for chunk, ids in zip(uncached, segmenter.segment(uncached), strict=True):
            cache[chunk] = array("i", ids).tobytes()
            cache_bytes += len(chunk) + 4 * len(ids) + ENTRY_BYTES
        encoded = [cache[chunk] for chunk in chunks]
        packed_ids = _pack(
            np.fromiter(map(len, encoded), np.int32) // 4,
            np.frombuffer(b"".join(encoded), np.int32),
        )
        yield batch(block=[block], shard=[shard], ids=[packed_ids])


def _assemble_token_ids(
    texts: pa.Table, encoded_chunks: pa.Table
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    shard_token_ids = (
        _unpack(payload, np.int32)
        for payload in encoded_chunks.sort_by("shard")["ids"].to_pylist()
    )
    lookup = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *shard_token_ids])
    for _, doc_ids, packed in iter_rows(texts.to_batches()):
        indices = _unpack(packed, np.int32)
        chunks = lookup.take(indices.values)
        yield pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(
            chunks.offsets.take(indices.offsets), chunks.values
        )


def _pack(lengths: np.ndarray, values: np.ndarray) -> bytes:
    """Compress lists of numbers, first grouping bytes of equal significance (byte shuffle) to improve compression."""
    header, body = (
        zstandard.compress(
            numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
        )
        for numbers in (lengths, values)
    )
    return len(header).to_bytes(4) + header + body


def _unpack(packed: bytes, value_type: type) -> pa.ListArray:
    body_offset = 4 + int.from_bytes(packed[:4])
    lengths, values = (
        np.frombuffer(zstandard.decompress(part), np.uint8)
        .reshape(np.dtype(dtype).itemsize, -1)
        .T.ravel()
        .view(dtype)
        for part, dtype in (
            (packed[4:body_offset], np.int32),
            (packed[body_offset:], value_type),
        )
    )
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]), values)


def as_bytes(lists: pa.ListArray) -> pa.BinaryArray:
    """Reinterpret each list of numbers as a binary value, without copying the data."""
    offsets = pa.py_buffer(lists.offsets.to_numpy() * lists.type.value_type.byte_width)
    return pa.Array.from_buffers(
        pa.binary(), len(lists), [None, offsets, lists.values.buffers()[1]]
    )
