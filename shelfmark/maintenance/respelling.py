"""Normalize numeric codes in the price table and deduplicate keys that differ only in formatting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.spelling import normalize_code
from shelfmark.operators.joins import skew_safe_join
from shelfmark.operators.keys import (
    flag_stored,
    get_affected_months,
    validate_primary_key,
)
from shelfmark.schema import (
    JOIN_KEY,
    KEY,
    KEYED_PROPERTY,
    PRICES,
    SERIES_KEY,
    VERSION_COLUMNS,
    PRICES_WITH_OPTIONAL_COLUMNS,
    Table,
)
from shelfmark.storage.scratch import Scratch
from shelfmark.storage.warehouse import Snapshot, Warehouse, retry_on_conflict

DISPLACED_SPELLINGS = Table("displaced_spellings", PRICES.types, dated_by="date")


@retry_on_conflict
def unify_code_spellings(warehouse: Warehouse) -> Snapshot:
    """Normalize each integer code to its shortest form, so that ``'042'`` and ``'42.0'`` become ``'42'``.

    When keys collide, keep the row that was already normalized, or else the first ordered by original codes. Its
    ``copies`` column counts all rows for the key. The duplicates go to ``DISPLACED_SPELLINGS`` with their original
    values. Only affected months are rewritten, and their primary key is validated before commit. The job is idempotent.
    """
    normalized_codes = {column: normalize_code(F.col(column)) for column in SERIES_KEY}
    with warehouse.draft("unify_code_spellings") as txn, Scratch(
        warehouse.spark, "respelling"
    ) as scratch:
        if not txn.notes.get(KEYED_PROPERTY, True):
            raise ValueError("the price table has no primary key yet")
        noncanonical_df = txn.base.read(PRICES_WITH_OPTIONAL_COLUMNS).filter(
            ~_matches_spellings(normalized_codes)
        )
        normalized_df = scratch.table(
            noncanonical_df.withColumn(
                "was", F.struct(*SERIES_KEY, "price", *VERSION_COLUMNS)
            ).withColumns(normalized_codes)
        )
        months = get_affected_months(normalized_df)
        if not months:
            return txn.base
        canonical_df = txn.base.read(PRICES_WITH_OPTIONAL_COLUMNS, months).filter(
            _matches_spellings(normalized_codes)
        )
        candidates = normalized_df.groupBy(*KEY).agg(
            F.min("was").alias("first"), F.count("*").alias("claims")
        )
        candidates = scratch.table(flag_stored(candidates, canonical_df))

        txn.replace(
            PRICES_WITH_OPTIONAL_COLUMNS,
            _merge_normalized_rows(canonical_df, candidates),
            months,
        )
        duplicates = skew_safe_join(normalized_df, candidates, KEY).filter(
            F.col("is_stored") | (F.col("was") != F.col("first"))
        )
        txn.append(DISPLACED_SPELLINGS, duplicates.select("date", "was.*"))
        validate_primary_key(txn.read(PRICES, months))
        return txn.publish()


def _matches_spellings(normalized_codes: dict[str, Column]) -> Column:
    premise_matches, item_matches = (
        F.col(column) == normalized for column, normalized in normalized_codes.items()
    )
    return premise_matches & item_matches


def _merge_normalized_rows(canonical_df: DataFrame, candidates: DataFrame) -> DataFrame:
    joined_df = canonical_df.join(candidates.select(*KEY, "claims"), JOIN_KEY, "left")
    existing_df = joined_df.withColumn(
        "copies", F.coalesce(F.col("claims") + 1, "copies")
    ).drop("claims")
    value_columns = (f"first.{column}" for column in ("price", *VERSION_COLUMNS))
    return existing_df.unionByName(
        candidates.filter(~F.col("is_stored")).select(
            *KEY, *value_columns, F.col("claims").alias("copies")
        )
    )
