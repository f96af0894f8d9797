"""Generators for small test exports. All values are synthetic, and many are intentionally invalid."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from shelfmark.schema import LOAD_LOG
from shelfmark.sources.export import (
    FEED_TEXT,
    FEED_VERSIONS,
    KEYLESS_PRICE,
    LOG_WRITES,
    PRICE_FEED,
    STORED_PRICE,
)

TABLES = (
    PRICE_FEED,
    FEED_VERSIONS,
    FEED_TEXT,
    STORED_PRICE,
    KEYLESS_PRICE,
    LOAD_LOG,
    LOG_WRITES,
)

ARROW_TYPES = {
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(10,2)": pa.decimal128(10, 2),
}

PREMISES = [9, 10, 42, -7, 2**63 - 1]
STORED_PREMISES = [
    *map(str, PREMISES),
    "042",
    "42 ",
    "",
    "É",
    "Ａ",
    "\U0001f6d2",
    "x" * 3000,
]
ITEMS = [1, 2]
VALID_PRICES = [
    None,
    0.0,
    -1.0,
    0.01,
    1.005,
    2.5,
    2.675,
    7.5,
    80.0,
    99999999.99,
    -99999999.99,
]
INVALID_PRICES = [math.nan, math.inf, -math.inf, 99999999.995, -1e8, 1e300]
STORED_PRICES = [
    None,
    *map(
        Decimal,
        ["0", "-1", "0.01", "1.01", "2.5", "2.5", "2.68", "7.5", "1500", "99999999.99"],
    ),
]
VALID_DATE_STRINGS = [
    "2022-11-17",
    " 2022-11-17 ",
    "2023-03-01",
    "2023-03-02",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
]
INVALID_DATE_STRINGS = [
    None,
    "",
    "0000-01-01",
    "2023-02-29",
    "2023-13-01",
    "2023-3-1",
    "2023-03-01\n",
    "２０２３-03-01",
]
VALID_AMOUNTS = [
    None,
    "2.5",
    " +2.50 ",
    "2.495",
    "-0.004",
    "7",
    "0" * 60 + "7.5",
    "99999999.994" + "9" * 200,
]
INVALID_AMOUNTS = [
    "",
    " ",
    "1e2",
    ".5",
    "5.",
    "1,5",
    "NaN",
    "\t1",
    "1\n",
    "１",
    "99999999.995",
    "-100000000",
    "9" * 80,
]


def write_table(path, rows, column_types):
    """Write tuples as one Parquet file with the given column names and Spark types."""
    schema = pa.schema(
        {name: ARROW_TYPES[spark_type] for name, spark_type in column_types.items()}
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(column_types, row, strict=True)) for row in rows], schema
        ),
        str(path),
    )


def read_table(export_dir, table):
    """Read an export table as a list of tuples, without Spark."""
    columns = pq.read_table(
        f"{export_dir}/{table.name}.parquet", columns=table.columns
    ).columns
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def write_export(export_dir, rows_by_table):
    for table in TABLES:
        write_table(
            export_dir / f"{table.name}.parquet",
            rows_by_table.get(table.name, []),
            table.types,
        )
    return str(export_dir)


def make_edge_case_tables(seed):
    """Generate tables with low-cardinality keys, so keys often collide across files, versions and stored prices.

    The files from January 2022 to June 2023 are loadable, so loads have data to process; the first and last are not.
    """
    rng = random.Random(seed)
    choice = rng.choice
    months = [
        date(2021, 12, 1),
        *(date(2022, m, 1) for m in (1, 2, 9, 11, 12)),
        date(2023, 6, 1),
        date(2023, 7, 1),
    ]
    days = [
        month.replace(day=day)
        for month in months
        for day in (1, 15, 16, 17, 20, 21, 28)
    ]

    def make_file_rows(month, add_noise=True, add_conflicts=False):
        dates = [day for day in days if day.replace(day=1) == month] + (
            rng.sample(days, 3) if add_noise else []
        )
        prices = {
            (choice(dates), choice(PREMISES), choice(ITEMS)): choice(VALID_PRICES)
            for _ in range(70)
        }
        rows = [(*key, price) for key, price in prices.items()]
        if add_noise:
            rows += rng.choices(rows, k=10)
        if add_conflicts:
            rows += [
                (*choice(rows)[:3], choice(VALID_PRICES + INVALID_PRICES))
                for _ in range(choice([1, 2, 25]))
            ]
        return rows

    def make_null_key_rows(month):
        return [
            (
                choice([None, month]),
                choice([None, 9]),
                choice([None, 1]),
                choice([1.0, math.nan]),
            )
            for _ in range(12)
        ]

    def make_log_entry():
        timestamp = datetime(2022, 3, 13, 2, 30) + timedelta(
            microseconds=rng.randrange(10**9)
        )
        return (
            choice([None, timestamp]),
            choice([None, "", "old.parquet"]),
            choice([None, -1, 0, *range(10, 20)]),
        )

    feed_rows = [
        (month, *row)
        for month in months[1:-1]
        for row in make_file_rows(month, add_noise=month.month != 2)
    ]
    for month in (months[0], months[-1]):
        feed_rows += [
            (month, *row)
            for _ in range(2)
            for row in make_file_rows(month, add_conflicts=True)
            + make_null_key_rows(month)
        ]
    fetch_times = [datetime(2022, 11, 17, 0, 0, 0, 1)]
    fetch_times += [datetime(2022, 11, 20) + timedelta(hours=100 * i) for i in range(8)]
    version_rows = [
        (fetched_at, month, *row)
        for i, fetched_at in enumerate(fetch_times)
        for month in rng.sample(months[4:6], choice([1, 2]))
        for row in make_file_rows(month, add_conflicts=i in (1, 2, 5, 6))
    ]
    version_rows += [
        (fetch_times[3], months[3], None, 9, 1, 1.0),
        (fetch_times[4], months[4], date(2022, 11, 28), None, 1, 1.0),
    ]
    stored_days = [
        day
        for day in days
        if date(2022, 1, 1) <= day <= date(2022, 11, 17) and day.month != 2
    ]
    stored_prices = {
        (choice(stored_days), choice(STORED_PREMISES), str(choice(ITEMS))): choice(
            STORED_PRICES
        )
        for _ in range(450)
    }
    for day, pair in zip(
        stored_days, [("c", "b"), ("b", "10"), ("9", "10"), ("z", "y")], strict=False
    ):
        stored_prices |= {
            (day, f"twin {code}", str(item)): Decimal(item)
            for code in pair
            for item in range(1, 6)
        }
    return {
        PRICE_FEED.name: feed_rows,
        FEED_VERSIONS.name: version_rows,
        FEED_TEXT.name: [
            (
                choice(months[4:7]),
                choice(VALID_DATE_STRINGS * 5 + INVALID_DATE_STRINGS),
                choice([None, *STORED_PREMISES]),
                choice(["1"] * 9 + [None]),
                choice(VALID_AMOUNTS * 5 + INVALID_AMOUNTS),
            )
            for _ in range(900)
        ],
        STORED_PRICE.name: [(*key, price) for key, price in stored_prices.items()],
        KEYLESS_PRICE.name: [
            (
                choice([None, *days[:9]]),
                choice([None, *STORED_PREMISES]),
                choice([None, "1", "1", ""]),
                choice(STORED_PRICES[:3]),
            )
            for _ in range(500)
        ],
        LOAD_LOG.name: [
            (day, *make_log_entry()) for day in [date(2022, 2, 2), *stored_days[2:]]
        ],
        LOG_WRITES.name: [
            (write_id, choice([None, *days[:20]]), *make_log_entry())
            for write_id in [-(2**63), *rng.sample(range(999), 80)]
        ],
    }


def make_invalid_tables(seed):
    """Generate the edge-case tables plus an invalid price in the appended file and conflicting prices for a pending key."""
    tables = make_edge_case_tables(seed)
    tables[PRICE_FEED.name] += [
        (date(2022, 2, 1), date(2022, 2, 2), 1, 1, math.inf),
        (date(2023, 6, 1), date(2023, 6, 2), 1, 1, 1.0),
        (date(2023, 6, 1), date(2023, 6, 2), 1, 1, 2.0),
    ]
    return tables
