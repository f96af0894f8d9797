"""Serialize and parse WARC 1.1 records and ``.warc.zst`` files, following the IIPC Zstandard specification."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping

import zstandard

VERSION = b"WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# A skippable frame starts with a magic number and its size. DICTIONARY_MAGIC identifies the dictionary frame.
SKIPPABLE_HEADER = "<II"
DICTIONARY_MAGIC = 0x184D2A5D

READ_BYTES = 16 * 1024


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header ``fields`` whose value is ``None``."""
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return (
        b"\r\n".join([VERSION, *lines, b"Content-Length: %d" % len(block)])
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields, keyed by lowercase name, and its content block."""
    header, _, rest = record.partition(BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = int(fields.get("content-length", len(rest)))
    if not version.startswith("WARC/") or rest[content_length:] != BLANK_LINE:
        raise ValueError("not a whole WARC record")
    return fields, rest[:content_length]


def build_dictionary_frame(dictionary: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(dictionary)) + dictionary


def decompress_records(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed record for each record frame in an archive."""
    offset, dictionary = 0, b""
    if archive.startswith(build_dictionary_frame(b"")[:4]):
        header_size = struct.calcsize(SKIPPABLE_HEADER)
        offset = header_size + struct.unpack_from(SKIPPABLE_HEADER, archive)[1]
        dictionary = archive[header_size:offset]
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = zstandard.decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    while offset != len(archive):
        frame_decoder = decompressor.decompressobj()
        chunks = []
        end = offset
        while not frame_decoder.eof:
            if not (data := archive[end : end + READ_BYTES]):
                raise ValueError("the archive ends in the middle of a frame")
            chunks.append(frame_decoder.decompress(data))
            end += len(data) - len(frame_decoder.unused_data)
        yield offset, end - offset, b"".join(chunks)
        offset = end
