from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from shelfmark.audits.feed_files import build_month_manifest
from shelfmark.errors import LoadRefused, UnreadableFile
from shelfmark.schema import PRICES, TEXT_FILE, TYPED_FILE
from shelfmark.session import create_literal_df
from shelfmark.sources.export import PRICE_FEED
from shelfmark.sources.feed import MonthlyFeed, read_file
from shelfmark.sources.layout import write_monthly_files
from tests.exports import write_table
from tests.support import day, make_price_row, write_feed_file, collect_multiset


def test_lists_only_matching_feed_files_in_date_range(feed):
    for month in ("2021-12", "2022-01", "2022-03", "2022-04"):
        write_feed_file(feed, month, [])
    for name in (
        "other_2022-02.parquet",
        "feed_2022-13.parquet",
        "feed_2022-02.csv",
        "feed_0000-01.parquet",
    ):
        Path(str(feed.folder), name).touch()
    assert [
        file.month for file in feed.files(day("2022-01-31"), day("2022-03-01"))
    ] == [day("2022-01"), day("2022-03")]


def test_raises_on_missing_feed_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        MonthlyFeed(spark, tmp_path / "typo").files()


def test_columns_are_mapped_by_position_regardless_of_name_and_type(feed):
    write_feed_file(feed, "2022-01", [("2022-01-05", 1, 10, 1.5)])
    swapped_schema = {
        "price": "string",
        "item_code": "string",
        "premise_code": "int",
        "date": "string",
    }
    write_table(
        feed.path_of(day("2022-02")), [("2022-02-05", "02", 20, "2.5")], swapped_schema
    )
    edge_case_schema = {
        "seen.at": "timestamp_ntz",
        "file_month": "bigint",
        "it`em": "bigint",
        "file_url": "bigint",
    }
    write_table(
        feed.path_of(day("2022-03")),
        [(datetime(2022, 3, 5, 9), 3, 30, 4)],
        edge_case_schema,
    )
    assert collect_multiset(feed.read().select("file_url", *PRICES.columns)) == Counter(
        [
            ("feed_2022-01.parquet", *make_price_row("2022-01-05", 1, 10, 1.5)),
            ("feed_2022-02.parquet", *make_price_row("2022-02-05", "02", 20, 2.5)),
            ("feed_2022-03.parquet", *make_price_row("2022-03-05", 3, 30, 4)),
        ]
    )


@pytest.mark.parametrize(
    "folder", ["plain", "with space and é", "copy_of_feed_1999-09.parquet"]
)
def test_rows_include_source_metadata_for_single_and_multipart_files(
    spark, tmp_path, folder
):
    feed = MonthlyFeed(spark, tmp_path / folder, prefix="shelf_prices")
    multipart_rows = [
        (day(month), day("2022-06-01"), 1, item, 1.0)
        for item, month in enumerate(["2022-01", "2022-02"])
    ]
    write_monthly_files(create_literal_df(spark, multipart_rows, PRICE_FEED.ddl), feed)
    write_feed_file(feed, "2022-03", [("2022-06-01", 1, 2, 1.0)])
    assert collect_multiset(
        feed.read().select("item_code", "file_month", "file_url")
    ) == Counter(
        (str(item), day(month), f"shelf_prices_{month}.parquet")
        for item, month in enumerate(["2022-01", "2022-02", "2022-03"])
    )


def test_write_monthly_files_does_not_overwrite_existing_file(spark, feed):
    write_feed_file(feed, "2022-01", [("2022-01-01", 1, 1, 1.0)])
    with pytest.raises(FileExistsError):
        write_monthly_files(
            create_literal_df(
                spark, [(day("2022-01"), None, 2, 2, 2.0)], PRICE_FEED.ddl
            ),
            feed,
        )
    assert [path.name for path in Path(str(feed.folder)).iterdir()] == [
        "feed_2022-01.parquet"
    ]


@pytest.mark.parametrize("width", [3, 5])
def test_rejects_file_without_exactly_four_columns(feed, width):
    write_table(
        feed.path_of(day("2022-01")),
        [],
        {f"column_{n}": "string" for n in range(width)},
    )
    with pytest.raises(LoadRefused) as exc_info:
        feed.read()
    assert (exc_info.value.month, exc_info.value.problems) == (
        day("2022-01"),
        {"column_count": width},
    )


def write_feed_parts(feed, month, *parts):
    folder = Path(str(feed.path_of(day(month))))
    folder.mkdir(parents=True)
    for part_index, (row, types) in enumerate(parts):
        write_table(folder / f"part {part_index}.parquet", [row], types)
    return feed.path_of(day(month))


def test_each_part_file_is_read_with_its_own_schema(feed):
    january = day("2022-01")
    renamed_schema = {
        "date": "date",
        "premise_code": "bigint",
        "item_code": "bigint",
        "amount": "double",
    }
    parts = [
        ((january, 1, 1, 1.0), TYPED_FILE.types),
        ((january, 2, 1, 2.0), renamed_schema),
    ]
    path = write_feed_parts(
        feed, "2022-01", *parts, ((str(january), "3", "1", "3"), TEXT_FILE.types)
    )
    write_feed_file(feed, "2022-02", [("2022-01", 4, 1, 4.0)])
    expected_months = {1: january, 2: january, 3: january, 4: day("2022-02")}
    assert dict(feed.read().select("price", "file_month").collect()) == expected_months
    assert collect_multiset(read_file(path).select(PRICES.columns)) == Counter(
        make_price_row("2022-01", n, 1, n) for n in (1, 2, 3)
    )


def test_rejects_file_when_one_part_is_missing_price_column(feed):
    key = (day("2022-01"), 1, 1)
    key_types = dict(list(TYPED_FILE.types.items())[:3])
    write_feed_parts(feed, "2022-01", ((*key, 1.0), TYPED_FILE.types), (key, key_types))
    with pytest.raises(LoadRefused, match="column_count: 3"):
        feed.read()


def test_manifest_distinguishes_missing_from_unreadable_files(feed):
    write_feed_file(
        feed,
        "2022-01",
        [("2022-02-01", 1, 1, 1.0), ("2022-01-09", 1, 1, 1.0), (None, 1, 1, 1.0)],
    )
    assert collect_multiset(
        build_month_manifest(feed, day("2022-01-15"), day("2022-02-01"))
    ) == Counter(
        [
            ("2022-01", "feed_2022-01.parquet", True, 3, 2, "2022-01-09,2022-02-01"),
            ("2022-02", "feed_2022-02.parquet", False, 0, 0, ""),
        ]
    )
    # Simulate a truncated download.
    Path(str(feed.path_of(day("2022-02")))).write_bytes(b"PAR1 and then nothing")
    with pytest.raises(UnreadableFile, match="feed_2022-02"):
        build_month_manifest(feed, day("2022-01"), day("2022-02"))
