import hashlib
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard

from shelfmark.llm import queries
from shelfmark.llm.warc import (
    COMPRESSION_LEVEL,
    read_archives,
    resolve_revisits,
    write_archives,
)
from shelfmark.llm.warc_format import (
    decompress_records,
    build_dictionary_frame,
    format_record,
    parse_record,
)
from shelfmark.session import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_input_rows,
    count_by_columns,
    with_colliding_columns,
)
from tests.support import collect_multiset

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


def make_pages_df(spark, rows):
    return create_literal_df(spark, rows, "page_id bigint, url string, html string")


def test_input_pages_round_trip(spark, folder):
    assert collect_multiset(queries.warc_round_trip(spark, folder)) == Counter(
        (
            page_id,
            len(html.encode()),
            hashlib.sha256(html.encode()).hexdigest(),
            "response",
            None,
        )
        for page_id, html in read_input_rows(folder, "pages", "page_id", "html")
    )


def test_duplicates_of_at_least_100_bytes_become_revisits_of_min_page_id(
    spark, tmp_path
):
    large, small = "é" * 50, "é" * 49 + "e"
    rows = [
        (7, "a", large),
        (3, None, large),
        (5, "a", large),
        (1, "b", small),
        (2, "b", small),
        (8, "c", None),
    ]
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    result = queries.warc_round_trip(spark, str(tmp_path)).collect()
    assert {
        row.page_id: (row.record_type, row.refers_to, row.payload_bytes)
        for row in result
    } == {
        **dict.fromkeys([1, 2], ("response", None, 99)),
        **dict.fromkeys([5, 7], ("revisit", 3, 100)),
        3: ("response", None, 100),
        8: ("response", None, 0),
    }
    digests = Counter(
        (page_id, hashlib.sha256((html or "").encode()).hexdigest())
        for page_id, _, html in rows
    )
    assert count_by_columns(result, "page_id", "payload_digest") == digests


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic URLs and a page body that simulate WARC header injection.
    urls = [
        None,
        "",
        "http://a.test/é ü\r\nWARC-Type: revisit",
        "http://a.test/?q=1%202",
    ]
    forged = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
    rows = [
        (page_id, urls[page_id % 4], html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, None, forged),
        (None, None, forged),
        (50, None, forged),
        (50, None, forged),
        (50, None, "other"),
    ]
    write_archives(
        with_colliding_columns(make_pages_df(spark, rows), "page", "payload"),
        tmp_path / "my archives",
    )
    result = resolve_revisits(
        read_archives(spark, tmp_path / "my archives"), "payload"
    ).collect()
    assert count_by_columns(result, "page_id", "payload") == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    assert [row.page_id for row in result if row.record_type == "revisit"] == [50, 50]
    escaped_url = "http://a.test/%C3%A9%20%C3%BC%0D%0AWARC-Type:%20revisit"
    assert {row.url for row in result} == {"about:blank", escaped_url, urls[-1]}


def test_each_record_decompresses_independently_with_leading_dictionary(
    spark, folder, tmp_path
):
    pages = queries.read_table(spark, folder, "pages")
    manifest = write_archives(
        pages, tmp_path / "archives", CAPTURED_AT, archive_bytes=300_000
    ).collect()
    files = {
        row.archive: (tmp_path / "archives" / row.archive).read_bytes()
        for row in manifest
    }
    assert len(files) > 2 and [row.bytes for row in manifest] == list(
        map(len, files.values())
    )
    records = read_archives(spark, tmp_path / "archives").collect()
    size_without_dictionary = 0
    for row in records:
        magic, size = struct.unpack_from("<II", files[row.archive])
        dictionary = zstandard.ZstdCompressionDict(files[row.archive][8 : 8 + size])
        frame = files[row.archive][row.offset : row.offset + row.frame_bytes]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) and record.endswith(row.payload + b"\r\n\r\n")
        assert b"\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n" in record
        size_without_dictionary += len(zstandard.compress(record, COMPRESSION_LEVEL))
    assert len(records) == sum(row.records for row in manifest) == pages.count()
    assert sum(row.frame_bytes for row in records) < 0.8 * size_without_dictionary


def test_output_is_deterministic_and_existing_output_path_is_rejected(spark, tmp_path):
    pages = make_pages_df(
        spark,
        [
            (page_id, f"http://a.test/{page_id}", f"<p>{page_id}</p>")
            for page_id in range(600)
        ],
    )
    for name, num_partitions in (("one", 1), ("other", 5)):
        write_archives(pages.repartition(num_partitions), tmp_path / name, CAPTURED_AT)
    first, second = (
        {file.read_bytes() for file in (tmp_path / name).glob("*.zst")}
        for name in ("one", "other")
    )
    assert first and first == second
    with pytest.raises(FileExistsError):
        write_archives(pages, tmp_path / "one")


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_writes_archives_with_too_few_pages_to_train_dictionary(spark, tmp_path, rows):
    write_archives(make_pages_df(spark, rows), tmp_path / "archives")
    assert resolve_revisits(
        read_archives(spark, tmp_path / "archives"), "payload"
    ).count() == len(rows)


def test_raises_when_archive_is_missing_or_truncated_at_record_boundary(
    spark, tmp_path
):
    pages = make_pages_df(
        spark,
        [
            (page_id, f"http://a.test/{page_id}", f"<p>{page_id}</p>")
            for page_id in range(600)
        ],
    )
    write_archives(pages, tmp_path / "archives")
    last_record = (
        read_archives(spark, tmp_path / "archives")
        .orderBy("offset", ascending=False)
        .first()
    )
    archive_path = tmp_path / "archives" / last_record.archive
    archive_path.write_bytes(archive_path.read_bytes()[: last_record.offset])
    with pytest.raises(OSError, match=last_record.archive):
        read_archives(spark, tmp_path / "archives")
    archive_path.unlink()
    with pytest.raises(OSError, match=last_record.archive):
        read_archives(spark, tmp_path / "archives")


def test_raises_on_truncated_frame_or_record():
    record = format_record({"WARC-Type": "resource"}, b"block")
    archive = build_dictionary_frame(b"") + zstandard.compress(record)
    assert [decompressed for *_, decompressed in decompress_records(archive)] == [
        record
    ]
    with pytest.raises(ValueError, match="middle of a frame"):
        list(decompress_records(archive[:-1]))
    with pytest.raises(ValueError, match="not a whole"):
        parse_record(record[:-5])
