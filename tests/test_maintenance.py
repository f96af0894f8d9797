import math
from datetime import datetime

import duckdb
import pytest
from shelfmark.errors import VerificationFailed
from shelfmark.maintenance.compaction import verify_same_rows
from shelfmark.maintenance.corrections import merge_corrections, replace_months
from shelfmark.maintenance.respelling import unify_code_spellings
from tests.support import (
    day,
    make_prices_df,
)

EARLIER = datetime(2022, 4, 1)
NOW = datetime(2022, 5, 1)
JANUARY = ("2022-01-10", 1, 1, 1.0)
FEBRUARY = ("2022-02-10", 1, 1, 2.0)
MARCH = ("2022-03-10", 1, 1, 3.0)


@pytest.mark.parametrize(
    "altered", [("2022-01-01", 7, None, 1.01), ("2022-01-01", None, 7, 1.0)]
)
def test_verification_detects_changed_value_or_null_in_different_column(spark, altered):
    with pytest.raises(VerificationFailed):
        verify_same_rows(
            make_prices_df(spark, [("2022-01-01", 7, None, 1.0)]),
            make_prices_df(spark, [altered]),
        )
