import math
import os
from collections import Counter
from datetime import datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from shelfmark.schema import DOWNLOADED_FILE, TEXT_FILE, TYPED_FILE
from shelfmark.streaming import validation
from shelfmark.streaming.landing import REFUSED_FILES, LandingZone
from shelfmark.streaming.validation import (
    ACCEPTED,
    REJECTED,
    read_validated,
    start_text_validation,
)
from tests.exports import write_table
from tests.support import day, make_price_row, collect_multiset

A = ("2022-01-05", 1, 1)
B = ("2022-01-05", 2, 1)
C = ("2022-01-06", 1, 1)

_file_numbers = count()


def timestamp_at_hour(hour):
    return datetime(2022, 2, 1, hour)


@pytest.fixture
def landing(spark, tmp_path):
    (tmp_path / "landing é").mkdir()
    return LandingZone(spark, tmp_path / "landing é", tmp_path / "checkpoints")


def write_landing_file(landing, fetch_hour, rows):
    timestamped_rows = [
        (timestamp_at_hour(fetch_hour), day("2022-01"), day(date_str), *rest)
        for date_str, *rest in rows
    ]
    path = landing.folder / f"{next(_file_numbers)}.parquet"
    write_table(path, timestamped_rows, DOWNLOADED_FILE.types)
    return path


def write_raw_landing_file(landing, fetch_hour, rows, column_types=TYPED_FILE.types):
    """Write a raw source file to a directory named after its download timestamp."""
    path = (
        landing.folder
        / f"{timestamp_at_hour(fetch_hour):%Y%m%dT%H%M%S}"
        / "feed_2022-01.parquet"
    )
    path.parent.mkdir()
    write_table(path, rows, column_types)
    return path


def write_all_landing_layouts(landing):
    """Write three valid files with rising prices for one key and four invalid ones. Return rejection reasons by URI."""
    key = (day(A[0]), 1, 1)
    key_types = dict(list(TYPED_FILE.types.items())[:3])
    write_raw_landing_file(landing, 1, [(*key, 1.0)], {**key_types, "amount": "double"})
    write_raw_landing_file(landing, 2, [(A[0], "1", "1", "2")], TEXT_FILE.types)
    missing_column = write_raw_landing_file(landing, 3, [key], key_types)
    extra_column = write_raw_landing_file(
        landing, 4, [(*key, 4.0, "kg")], {**TYPED_FILE.types, "unit": "string"}
    )
    # Simulate a truncated download.
    (truncated := write_raw_landing_file(landing, 5, [])).write_bytes(b"PAR1")
    write_raw_landing_file(landing, 6, [(*key, 6.0)])
    write_table(
        no_timestamp := landing.folder / "prices.parquet",
        [(None, None, None, 7.0)],
        TYPED_FILE.types,
    )
    rejection_reasons = {
        missing_column: "bad_layout",
        extra_column: "bad_layout",
        truncated: "unreadable",
        no_timestamp: "unstamped",
    }
    return {f"file:{path}": reason for path, reason in rejection_reasons.items()}


def test_text_validation_accepts_supported_schemas_and_rejects_invalid_files(
    spark, landing, tmp_path
):
    rejection_reasons = write_all_landing_layouts(landing)
    start_text_validation(landing, tmp_path).awaitTermination()
    assert sorted(
        row.price for row in read_validated(spark, tmp_path, ACCEPTED).collect()
    ) == [1, 2, 6]
    assert (
        dict(read_validated(spark, tmp_path, REFUSED_FILES).drop("job").collect())
        == rejection_reasons
    )


def test_partially_failed_text_batch_recovers_without_duplicates(
    spark, landing, tmp_path, monkeypatch
):
    original_write_once = validation._write_once

    def write_accepted_or_fail(output_dir, batch, table, df):
        if table is not ACCEPTED:
            raise ConnectionError
        original_write_once(output_dir, batch, table, df)

    write_table(
        landing.folder / "text_2022-01.parquet",
        [(A[0], "1", "1", "1"), (None,) * 4],
        TEXT_FILE.types,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(validation, "_write_once", write_accepted_or_fail)
        start_text_validation(landing, tmp_path).awaitTermination()
    start_text_validation(landing, tmp_path).awaitTermination()
    assert [
        read_validated(spark, tmp_path, table).count() for table in (ACCEPTED, REJECTED)
    ] == [1, 1]


def test_text_rows_are_routed_to_accepted_or_rejected_exactly_once(
    spark, landing, tmp_path
):
    # The second row is intentionally malformed.
    rows = [(" 2022-01-05", "007", "", "1.005"), ("2022-01-05", "7", "1", "1,50")]
    for month in ("2022-01", "2022-02"):
        write_table(landing.folder / f"text_{month}.parquet", rows, TEXT_FILE.types)
        start_text_validation(landing, tmp_path).awaitTermination()
    sources = [
        (f"text_{month}.parquet", day(month)) for month in ("2022-01", "2022-02")
    ]
    accepted, rejected = (
        collect_multiset(read_validated(spark, tmp_path, table))
        for table in (ACCEPTED, REJECTED)
    )
    assert accepted == Counter(
        (*source, *make_price_row("2022-01-05", "007", "", 1.01)) for source in sources
    )
    assert rejected == Counter((*source, *rows[1], "bad_price") for source in sources)
