"""Test helpers for building rows, writing files and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import date
from decimal import Decimal

import duckdb
from shelfmark.schema import PRICES, TYPED_FILE
from shelfmark.session import create_literal_df
from tests.exports import TABLES, write_table

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def day(date_str):
    """Parse ``YYYY-MM-DD`` as a date, or ``YYYY-MM`` as the first day of that month."""
    return (
        None
        if date_str is None
        else date.fromisoformat(date_str if len(date_str) > 7 else f"{date_str}-01")
    )


def make_price_row(date_str, premise_code, item_code, price):
    """Build a row that matches the price table schema."""
    codes = (None if code is None else str(code) for code in (premise_code, item_code))
    return day(date_str), *codes, None if price is None else Decimal(str(price))


def make_prices_df(spark, rows):
    return create_literal_df(spark, [make_price_row(*row) for row in rows], PRICES.ddl)


def write_feed_file(feed, month, rows):
    """Write a monthly feed file with the ``TYPED_FILE`` schema. Dates are passed as strings."""
    path = feed.path_of(day(month))
    write_table(
        path, [(day(date_str), *rest) for date_str, *rest in rows], TYPED_FILE.types
    )
    return path


def collect_multiset(df):
    """Collect the rows of a DataFrame into a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(folder, statement, table_names=tuple(table.name for table in TABLES)):
    """Run a DuckDB statement against an export and return its schema (as Spark dtypes) and rows."""
    with duckdb.connect() as connection:
        for name in table_names:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.sql(statement)
        types = (
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a tolerance for floating-point rounding."""

    def sort_key(row):
        return [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right

    assert len(actual) == len(expected)
    if Counter(actual) == Counter(expected):
        return
    pairs = zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    )
    assert [
        (left, right)
        for left, right in pairs
        if not all(map(values_match, left, right))
    ][:3] == []
