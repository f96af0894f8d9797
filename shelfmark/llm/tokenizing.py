"""Corpus tokenization with SentencePiece models and ``tokenizers`` files, segmenting each distinct word once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfmark.llm.chunk_table import BLOCK_BYTES, as_bytes, encode_by_chunks
from shelfmark.llm.documents import restore_columns, stash_columns
from shelfmark.llm.tasks import make_row_udf, broadcast_with_class
from shelfmark.storage.paths import Location

WORD_START_MARKER = "▁"
MARKED_WORD = re.compile(r" +[^ ]*")


def encode_pieces(
    docs: DataFrame, model_path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and the SentencePiece token ``ids`` of its full text, without BOS or EOS tokens.

    The model must mark the start of every word, and no piece may cross a word boundary; other models are rejected.
    Null and empty texts produce no tokens. Each input row yields one output row regardless of its ``doc_id``, and
    other columns are ignored. Texts may be of any length, and empty input produces empty output.
    """
    return encode_by_chunks(
        docs, _load_piece_model(docs.sparkSession, model_path), block_bytes=block_bytes
    )


def encode_and_decode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Combine :func:`encode_pieces` and :func:`decode_pieces` in one task to show each ``text`` as a model sees it."""

    def with_decoded_text(model: PieceModel, ids: pa.ListArray) -> list[pa.Array]:
        return [ids, pa.array(map(model.decode, _iter_id_lists(ids)), pa.string())]

    return encode_by_chunks(
        docs,
        _load_piece_model(docs.sparkSession, model_path),
        "ids array<int>, text string",
        with_decoded_text,
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, overwriting any existing ``text`` column. Null ids decode to null."""
    model = broadcast_with_class(
        encoded.sparkSession, PieceModel(_read(encoded.sparkSession, model_path))
    )
    decode_udf = make_row_udf(
        lambda ids: model.value.decode(ids), "string", unpack=_iter_id_lists
    )
    return restore_columns(
        stash_columns(encoded, ids=F.col("ids")), encoded, {"text": decode_udf("ids")}
    )


def encode_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode like :func:`encode_pieces`, but with a ``tokenizers`` file, returning binary ``ids`` ready for packing.

    The ids are little-endian 32-bit integers, as training data loaders expect. No special tokens are added.
    """
    tokenizer = TokenizerFile(_read(docs.sparkSession, tokenizer_path))
    return encode_by_chunks(
        docs, tokenizer, "ids binary", lambda _, ids: [as_bytes(ids)]
    )


class VocabularyFile:
    """A serialized vocabulary. Only the raw bytes are sent to executors, and each Python worker loads them once."""

    def __init__(self, content: bytes):
        self.content = content

    def __getstate__(self) -> dict:
        return {"content": self.content}


class PieceModel(VocabularyFile):
    """A SentencePiece model. Each chunk is a word with its leading word-start markers, represented as spaces."""

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def require_word_pieces(self) -> None:
        pieces = self.processor.id_to_piece(
            list(range(self.processor.get_piece_size()))
        )
        if multiword_pieces := [
            piece
            for piece in pieces
            if WORD_START_MARKER in piece.lstrip(WORD_START_MARKER)
        ]:
            raise ValueError(
                f"the model has pieces that reach across words, such as {multiword_pieces[0]!r}"
            )
        if (
            WORD_START_MARKER not in pieces
            or self.processor.normalize("a b")
            != f"{WORD_START_MARKER}a{WORD_START_MARKER}b"
        ):
            raise ValueError("the model does not mark the start of every word")

    def decode(self, ids: list[int] | None) -> str | None:
        if ids is None:
            return None
        return self.processor.decode(ids) if ids else ""

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        normalized = (
            self.processor.normalize(text).replace(WORD_START_MARKER, " ")
            for text in texts.to_pylist()
        )
        return pa.array(
            list(map(MARKED_WORD.findall, normalized)), pa.list_(pa.string())
        )

    def segment(self, chunks: list[str]) -> list[list[int]]:
        """Encode each chunk without its first marker, because the processor prepends one to any non-empty text."""
        marker_ids = [self.processor.piece_to_id(WORD_START_MARKER)]
        words = [chunk[1:] for chunk in chunks]
        return (
            [ids or marker_ids for ids in self.processor.encode(words, num_threads=1)]
            if words
            else []
        )


class TokenizerFile(VocabularyFile):
    """A ``tokenizers`` tokenizer. Chunks are words if the tokenizer discards whitespace, and full texts otherwise."""

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def drops_white_space(self) -> bool:
        sample_text = " One  two,\n\n3\t\v\ffour's \r\n(five) "
        text_ids, *ids_per_word = self.segment([sample_text, *sample_text.split()])
        return text_ids == list(chain.from_iterable(ids_per_word))

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        if self.drops_white_space:
            return pc.ascii_split_whitespace(texts)
        return pa.ListArray.from_arrays(range(len(texts) + 1), texts)

    def segment(self, chunks: list[str]) -> Iterator[list[int]]:
        for batch in batched(chunks, 1024):
            yield from (
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )


def _load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    model = PieceModel(_read(spark, path))
    model.require_word_pieces()
    return model


def _iter_id_lists(column: pa.ListArray) -> Iterator[list[int] | None]:
    """Iterate over id lists via NumPy, which converts each list in bulk and avoids an Arrow scalar per id."""
    return (ids.values.to_numpy().tolist() if ids.is_valid else None for ids in column)


def _read(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from the driver's local disk, falling back to any file system Spark can access."""
    if os.path.isfile(path):
        with open(path, "rb") as file:
            return file.read()
    return Location(spark, path).read_bytes()
