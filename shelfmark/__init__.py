"""Load monthly shelf-price files into a keyed Spark warehouse with a load log, then audit and analyse them."""

from shelfmark.errors import LoadRefused
from shelfmark.plans.append import append_file
from shelfmark.plans.backfill import backfill
from shelfmark.plans.catch_up import catch_up
from shelfmark.plans.lenient import load_leniently
from shelfmark.schema import LOAD_LOG, PRICES
from shelfmark.session import get_session
from shelfmark.sources.feed import MonthlyFeed

__all__ = [
    "LOAD_LOG",
    "PRICES",
    "LoadRefused",
    "MonthlyFeed",
    "append_file",
    "backfill",
    "catch_up",
    "get_session",
    "load_leniently",
]
