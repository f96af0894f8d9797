"""Schemas for the price table and the load log, and constants shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

SERIES_KEY = ("premise_code", "item_code")
KEY = ("date", *SERIES_KEY)
VERSION_COLUMNS = ("fetched_at", "file_month")

# Key order for joins and windows. Sorts compare the first column fastest, and premise_code has much higher
# cardinality than date.
JOIN_KEY = [*SERIES_KEY, "date"]

PRICE_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"

KEY_TYPES = {"date": "date", "premise_code": "string", "item_code": "string"}
VERSION_TYPES = {"fetched_at": "timestamp_ntz", "file_month": "date"}
RAW_TYPES = {
    "raw_date": "string",
    "raw_premise": "string",
    "raw_item": "string",
    "raw_price": "string",
}

# Default start date for a backfill, and for a catch-up when the load log is empty.
DEFAULT_START = date(2022, 1, 1)
DEFAULT_PREFIX = "feed"


@dataclass(frozen=True)
class Table:
    """A table schema. If ``dated_by`` is set, the table is partitioned by the month of that column.

    Every data file also contains the ``optional`` columns, which are null unless the writing job populates them.
    """

    name: str
    types: Mapping[str, str]
    dated_by: str | None = None
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def including(self, *columns: str) -> Table:
        """Return a copy of the schema with the given optional columns, for jobs that read or write them."""
        return replace(
            self,
            types={
                **self.types,
                **{column: self.optional[column] for column in columns},
            },
        )


# The optional columns record a price's source file version and how many rows deduplication merged into it.
PRICES = Table(
    "price",
    {**KEY_TYPES, "price": PRICE_TYPE},
    dated_by="date",
    optional={**VERSION_TYPES, "copies": "bigint"},
)
PRICES_WITH_OPTIONAL_COLUMNS = PRICES.including(*PRICES.optional)

# large_count holds counts that overflow records_loaded; action records the most recent repair action.
LOAD_LOG = Table(
    "data_processing_log",
    {
        "processed_date": "date",
        "processed_at": "timestamp_ntz",
        "file_url": "string",
        "records_loaded": "int",
    },
    optional={"large_count": "bigint", "action": "string"},
)

# Every file processed by the streaming catch-up, with its rejection reason or load statistics.
LANDED_FILES = Table(
    "landed_files",
    {
        "path": "string",
        **VERSION_TYPES,
        "refusal": "string",
        "last_date": "date",
        "records_loaded": "bigint",
        "days_logged": "bigint",
        "price_sum": TOTAL_TYPE,
    },
)

# The usual schemas of feed files. A download may also include its fetch time and file month.
TYPED_FILE = Table(
    "typed_file",
    {
        "date": "date",
        "premise_code": "bigint",
        "item_code": "bigint",
        "price": "double",
    },
)
TEXT_FILE = Table(
    "text_file",
    {"day_text": "string", "premise": "string", "item": "string", "amount": "string"},
)
DOWNLOADED_FILE = Table("downloaded_file", {**VERSION_TYPES, **TYPED_FILE.types})

# Warehouse property indicating whether the price table enforces its primary key. Defaults to true when unset.
KEYED_PROPERTY = "price_is_keyed"
