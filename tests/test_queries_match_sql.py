"""Test that every query with a reference SQL statement returns exactly the same result as that statement."""

from importlib import import_module
from inspect import getmembers, isfunction

import pytest

from tests.support import assert_same_rows, run_sql

PACKAGES = (
    "sources",
    "operators",
    "plans",
    "audits",
    "maintenance",
    "streaming",
    "analytics",
    "models",
)


def generate_cases(export, packages):
    for package in packages:
        queries, statements = (
            import_module(f"shelfmark.{package}.{module}")
            for module in ("queries", "sql")
        )
        for name, query in getmembers(queries, isfunction):
            if (
                query.__module__ == queries.__name__
                and not name.startswith("_")
                and hasattr(statements, name.upper())
            ):
                yield pytest.param(
                    export,
                    query,
                    getattr(statements, name.upper()),
                    id=f"{export}-{name}",
                )


CASES = [
    case
    for export in ("sf0.01", "awkward", "empty")
    for case in generate_cases(export, PACKAGES)
]


@pytest.mark.parametrize(
    ("export", "query", "statement"), [*CASES, *generate_cases("refusing", ["plans"])]
)
def test_query_matches_reference_sql(result, exports, export, statement):
    expected_columns, expected_rows = run_sql(exports[export], statement)
    assert result.columns == expected_columns
    assert_same_rows(result.rows, expected_rows)
