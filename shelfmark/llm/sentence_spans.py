"""Substring deduplication over sliding windows of sentences, called spans (after Raffel et al., JMLR 2020).

Spans are deduplicated in two stages: map-side within each batch of documents, and then across the corpus in a single
shuffle by digest. Only the first occurrence in a batch is shuffled by digest, which limits skew: a passage that
appears in every document sends its task just one row per batch of thousands of documents.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfmark.llm.documents import (
    document,
    restore_columns,
    text_or_empty,
    join_removals,
)
from shelfmark.llm.tasks import (
    MAX_BATCH_ROWS,
    arrow_schema,
    batch_of,
    make_row_udf,
    iter_rows,
)
from shelfmark.storage.scratch import materialize

# A sentence ends at a line break, at a CJK sentence terminator, or at terminal punctuation followed by whitespace.
SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*\s+|[。！？\n]\s*""")

# At this digest size, the probability of any collision among a trillion spans is below one in 100,000.
DIGEST_BYTES = 12

HASHED_SPANS_SCHEMA = "doc_id bigint, content bigint, spans array<struct<digest binary, start int, stop int>>"


@dataclass(frozen=True)
class SpanSize:
    """Span length settings. By default, a span contains ``sentences`` sentences.

    A span is extended until it has ``min_words`` words; the default accepts sentences of any length. It ends early
    once it has ``enough_words`` words, so that a passage made of a few long sentences is still detected.
    """

    sentences: int = 3
    min_words: int = 1
    enough_words: int = 35

    def __post_init__(self) -> None:
        if self.sentences < 1 or self.enough_words < max(self.min_words, 1):
            raise ValueError(
                "a span needs a sentence, and enough_words must be positive and at least min_words"
            )


def remove_repeated_spans(docs: DataFrame, size: SpanSize = SpanSize()) -> DataFrame:
    """Remove sentences covered by a span that already occurs earlier in the corpus, keeping all rows.

    Spans start and end at every sentence, so a duplicate passage containing at least one span is removed in full.
    Spans are compared word for word, ignoring whitespace differences. Occurrences are ordered by ``doc_id`` (nulls
    first), then by position in the text. The remaining text is preserved, including the line break between the
    neighbours of a removed passage. ``removed_sentences`` and ``removed_chars`` report how much was removed.

    Null and empty texts are unchanged. Duplicate rows count as one document and are all returned. Texts are never
    truncated, and input columns named like an output column are overwritten. Empty input produces empty output.
    """
    removals = materialize(
        _collect_sentences_to_remove(find_duplicate_spans(hash_spans(docs, size)))
    )
    joined = join_removals(docs, removals)
    cleaned_text = make_row_udf(_remove_sentences, "string")(
        F.when(F.col("cut").isNotNull(), F.col("text")), "cut"
    )
    outputs = {
        "text": F.col("rest"),
        "removed_sentences": F.coalesce(F.array_size("cut"), F.lit(0)).cast("bigint"),
        "removed_chars": F.coalesce(F.length("text") - F.length("rest"), F.lit(0)).cast(
            "bigint"
        ),
    }
    return restore_columns(
        joined.withColumn("rest", F.coalesce(cleaned_text, "text")), docs, outputs
    )


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so that concatenating them restores the text."""
    bounds = [0, *(match.end() for match in SENTENCE_END.finditer(text)), len(text)]
    return [text[start:stop] for start, stop in pairwise(bounds) if start < stop]


def hash_spans(docs: DataFrame, size: SpanSize = SpanSize()) -> DataFrame:
    """Return each span's ``start``, ``stop`` and ``digest``. The digest is null if already seen in the same batch."""
    texts = docs.select(document(), text_or_empty().alias("text")).select(
        "document.*", "text"
    )
    hash_batches = partial(
        _hash_batches,
        size=size,
        batch=partial(batch_of, arrow_schema(HASHED_SPANS_SCHEMA)),
    )
    return texts.mapInArrow(hash_batches, HASHED_SPANS_SCHEMA).select(
        "doc_id", "content", F.inline("spans")
    )


def find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return duplicates from :func:`hash_spans`. Null digests are known duplicates and are partitioned by document."""
    is_known_duplicate = F.col("digest").isNull()
    digest_window = Window.partitionBy(
        "digest", F.when(is_known_duplicate, F.hash("doc_id", "content"))
    )
    rank = F.rank().over(digest_window.orderBy("doc_id", "content", "start", "stop"))
    return (
        spans.withColumn("turn", rank)
        .filter(is_known_duplicate | (F.col("turn") > 1))
        .drop("digest", "turn")
    )


def _collect_sentences_to_remove(spans: DataFrame) -> DataFrame:
    """Collect each document's sentence indices to remove into ``cut``, whose size is bounded by the text length."""
    bounds = F.collect_set(F.struct("start", "stop"))
    indices = F.flatten(
        F.transform(bounds, lambda span: F.sequence(span["start"], span["stop"] - 1))
    )
    return spans.groupBy(F.struct("doc_id", "content").alias("document")).agg(
        F.array_distinct(indices).alias("cut")
    )


def _hash_batches(batches: Iterator, size: SpanSize, batch: Callable) -> Iterator:
    for texts in batches:
        seen: set[bytes] = set()
        for indices in batched(_sorted_document_indices(texts), MAX_BATCH_ROWS):
            spans = [
                list(
                    _mask_seen_digests(
                        _extract_spans(texts["text"][i].as_py(), size), seen
                    )
                )
                for i in indices
            ]
            keys = texts.drop_columns("text").take(list(indices))
            yield batch(doc_id=keys["doc_id"], content=keys["content"], spans=spans)


def _sorted_document_indices(texts: pa.RecordBatch) -> list[int]:
    """Return one row index per distinct document, sorted by document key with null ids first."""
    keys = enumerate(iter_rows([texts.drop_columns("text")]))
    index_by_key = {
        (doc_id is not None, doc_id, content): index
        for index, (doc_id, content) in keys
    }
    return [index_by_key[key] for key in sorted(index_by_key)]


def _mask_seen_digests(spans: Iterable[tuple], seen: set[bytes]) -> Iterator[tuple]:
    for digest, start, stop in spans:
        yield None if digest in seen else digest, start, stop
        seen.add(digest)


def _extract_spans(text: str, size: SpanSize) -> list[tuple[bytes, int, int]]:
    sentences = [sentence.split() for sentence in split_sentences(text)]
    normalized = [" ".join(words).encode() for words in sentences]
    return [
        (xxh3_128_digest(b" ".join(normalized[start:stop]))[:DIGEST_BYTES], start, stop)
        for start, stop in _iter_span_bounds(
            [0, *accumulate(map(len, sentences))], size
        )
        if normalized[start]
    ]


def _iter_span_bounds(
    word_offsets: list[int], size: SpanSize
) -> Iterator[tuple[int, int]]:
    """Yield the bounds of the shortest span starting at each sentence and the shortest span ending at each.

    Most spans are both. The second kind is found by extending the first up to just before the end of the next span.
    """
    stops = []
    for start, offset in enumerate(word_offsets):
        min_stop = bisect_left(word_offsets, offset + size.min_words)
        max_stop = bisect_left(word_offsets, offset + size.enough_words)
        stops.append(min(max(start + size.sentences, min_stop), max_stop))
    for start, (stop, next_stop) in enumerate(pairwise(stops)):
        if stop < len(word_offsets):
            for end in range(stop, max(stop + 1, next_stop)):
                yield start, end


def _remove_sentences(text: str | None, numbers: list[int] | None) -> str | None:
    if text is None:
        return None
    sentences = split_sentences(text)
    removed_indices = set(numbers)
    retained = []
    for index, sentence in enumerate(sentences):
        if index not in removed_indices:
            retained.append(sentence)
        elif retained and "\n" in sentence and "\n" not in retained[-1]:
            retained[-1] = retained[-1].rstrip() + sentence[len(sentence.rstrip()) :]
    return (
        "".join(retained).rstrip()
        if len(sentences) - 1 in removed_indices
        else "".join(retained)
    )
