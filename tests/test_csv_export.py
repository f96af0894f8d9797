import csv

import pytest
from shelfmark.maintenance import queries
from shelfmark.maintenance.csv_export import export_price_files, read_manifest
from shelfmark.maintenance.sql import MONTHLY_EXPORT_FIGURES
from tests.support import assert_same_rows, run_sql

# Synthetic codes that CSV writers commonly mishandle.
EDGE_CASE_CODES = [
    "",
    " 42 ",
    "042",
    "a,b",
    'say "so"',
    '""',
    "back\\slash\\",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#1",
    "e\u0301",
    "null",
]
PRICES = [None, "0.00", "-99999999.90"] * 5


@pytest.mark.parametrize("export", ["sf0.001", "awkward", "empty"])
def test_manifest_stats_match_stored_table(spark, exports, export):
    columns, expected = run_sql(exports[export], MONTHLY_EXPORT_FIGURES)
    manifest = queries.export_price_files(spark, exports[export])
    assert manifest.dtypes == [*columns, ("file_count", "bigint")]
    assert_same_rows(manifest.collect(), [(*stats, 1) for stats in expected])
