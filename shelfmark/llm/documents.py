"""Document keys, and helpers that prevent name collisions between input columns and an operator's working columns.

A corpus has an integer ``doc_id`` and a ``text``. Ids should be unique and non-null, but this is not required: a
*document* is identified by its id and text together, so rows that match on both get the same result, and rows that
share only the id are handled separately. Documents are ordered by id, nulls first, then by a hash of the text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DOCUMENT_TYPE = "struct<doc_id: bigint, content: bigint>"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document(*extra_cols: Column) -> Column:
    """Build the document key. It is never null, and duplicate texts with different ids spread across partitions.

    The key is cast to the exact type of a stored key, so that downstream steps can reuse the partitioning of a join on it.
    """
    return (
        F.struct(doc_id(), F.xxhash64(text_or_empty(), *extra_cols))
        .cast(DOCUMENT_TYPE)
        .alias("document")
    )


def stash_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Add ``working_cols``, and give the input columns temporary names to avoid collisions."""
    return rows.select("*", *working_cols.values()).toDF(
        *stashed_column_names(rows), *working_cols
    )


def stashed_column_names(rows: DataFrame) -> list[str]:
    return [f"given_{position}" for position in range(len(rows.columns))]


def restore_columns(
    result: DataFrame, rows: DataFrame, outputs: Mapping[str, Column]
) -> DataFrame:
    """Undo ``stash_columns(rows)`` and add the ``outputs``. An output replaces any input column of the same name."""
    pending = dict(outputs)
    columns = []
    for stashed_name, name in zip(
        stashed_column_names(rows), rows.columns, strict=True
    ):
        if name.lower() in pending:
            columns.append(pending.pop(name.lower()).alias(name.lower()))
        elif name.lower() not in outputs:
            columns.append(F.col(stashed_name).alias(name))
    return result.select(
        *columns, *(column.alias(name) for name, column in pending.items())
    )


def columns_by_name(*names: str) -> dict[str, Column]:
    """Build the ``outputs`` mapping for :func:`restore_columns` from existing column names."""
    return {name.rpartition(".")[2]: F.col(name) for name in names}


def join_removals(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Stash the input columns, keep ``text`` as a working column, and left join ``removals`` on ``document``.

    Removals are never broadcast: they grow with the corpus, and their arrays are far larger in memory than on disk.
    """
    return stash_columns(docs, document=document(), text=F.col("text")).join(
        removals.hint("merge"), "document", "left"
    )


def select_retained_documents(docs: DataFrame, retained_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``document`` in ``retained_keys``, choosing arbitrarily among duplicates."""
    retained = stash_columns(docs, document=document()).join(
        retained_keys.select("document"), "document", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    return restore_columns(
        retained.withColumn("copy", row_number).filter(F.col("copy") == 1), docs, {}
    )
