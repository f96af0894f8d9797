"""Import tables from another database into a new warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from shelfmark.operators.keys import validate_primary_key
from shelfmark.schema import KEYED_PROPERTY, LOAD_LOG, PRICES
from shelfmark.session import run_concurrently
from shelfmark.storage.warehouse import Snapshot, Warehouse


def import_tables(
    warehouse: Warehouse,
    prices: DataFrame | None = None,
    log: DataFrame | None = None,
    keyed: bool = True,
    verify: bool = True,
) -> Snapshot:
    """Import an existing price table and load log, unchanged, as the first version of an empty warehouse.

    Primary keys are validated before the commit; disable ``verify`` if the source enforced them. A price table that
    fails validation can be imported with ``keyed=False`` and then deduplicated with
    :func:`~shelfmark.maintenance.migration.add_primary_key`.
    """
    source_tables = [
        (table, df)
        for table, df in ((PRICES, prices), (LOAD_LOG, log))
        if df is not None
    ]
    with warehouse.draft("import") as draft:
        if draft.base.version:
            raise FileExistsError(f"{warehouse.root} already holds tables")
        run_concurrently(
            warehouse.spark,
            (partial(draft.append, table, df) for table, df in source_tables),
        )
        if verify:
            validate_primary_key(draft.read(LOAD_LOG), ["processed_date"])
        if verify and keyed:
            validate_primary_key(draft.read(PRICES))
        if prices is not None:
            draft.notes[KEYED_PROPERTY] = keyed
        return draft.commit()
