"""Append a single file to the price table without deduplicating it or updating the load log."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.errors import LoadRefused
from shelfmark.functions.prices import has_null_key
from shelfmark.operators.keys import flag_stored, collect_months
from shelfmark.schema import KEY, KEYED_PROPERTY, PRICES
from shelfmark.sources.conform import filter_complete_keys
from shelfmark.sources.feed import read_file
from shelfmark.storage.paths import Location
from shelfmark.storage.warehouse import Draft, Warehouse, retry_on_conflict


@dataclass(frozen=True)
class FileValidationResult:
    """Counts from validating a file against the price table. Key checks are skipped for a keyless table."""

    file_rows: int = 0
    invalid_date_rows: int = 0
    invalid_price_rows: int = 0
    null_key_rows: int = 0
    repeated_keys: int = 0
    stored_keys: int = 0
    invalid_code_rows: int = 0

    @property
    def problems(self) -> dict[str, int]:
        if not self.file_rows:
            return {"missing_or_empty_file": 1}
        return {
            name: count
            for name, count in asdict(self).items()
            if count and name != "file_rows"
        }


class AppendRejectedError(LoadRefused):
    """Raised when an append fails validation; ``check`` holds all validation counts."""

    def __init__(self, file: str, validation: FileValidationResult):
        super().__init__(file, validation.problems)
        self.check = validation


@retry_on_conflict
def append_file(
    file: str | PathLike | Location, warehouse: Warehouse, keyed: bool = True
) -> FileValidationResult:
    """Atomically append all rows of a file to the price table.

    ``keyed`` controls whether a newly created table gets the primary key; an existing table keeps its setting.
    A keyless table accepts the same file repeatedly. A keyed table rejects null, duplicate and existing keys, so
    a rerun fails. Both reject a missing file and values that do not fit their types.
    """
    location = Location(warehouse.spark, file)
    if not location.exists():
        raise AppendRejectedError(location.name, FileValidationResult())
    rows = read_file(location)
    with warehouse.draft("append") as draft:
        if not draft.base.has(PRICES):
            draft.swap(PRICES, {})
            draft.notes[KEYED_PROPERTY] = keyed
        validation = validate_file(rows, draft, draft.notes.get(KEYED_PROPERTY, True))
        if validation.problems:
            raise AppendRejectedError(location.name, validation)
        draft.append(PRICES, rows)
        draft.publish()
    return validation


def validate_file(rows: DataFrame, draft: Draft, keyed: bool) -> FileValidationResult:
    """Count type and key violations in conformed rows, reading only the affected month partitions."""
    totals = rows.agg(
        F.count("*").alias("file_rows"),
        *(
            F.count_if(f"bad_{field}").alias(f"invalid_{field}_rows")
            for field in ("date", "code", "price")
        ),
        F.count_if(has_null_key() & F.lit(keyed)).alias("null_key_rows"),
        collect_months().alias("months"),
    ).first()
    validation = FileValidationResult(
        **{name: count for name, count in totals.asDict().items() if name != "months"}
    )
    if not keyed:
        return validation
    key_counts = flag_stored(
        filter_complete_keys(rows).groupBy(*KEY).count(),
        draft.consult(PRICES, totals.months),
    )
    duplicate_count, stored_count = key_counts.agg(
        F.count_if(F.col("count") > 1), F.count_if("is_stored")
    ).first()
    return replace(validation, repeated_keys=duplicate_count, stored_keys=stored_count)
