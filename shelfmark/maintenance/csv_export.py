"""Export the price table as monthly CSV files with a manifest, for consumers without Spark.

Each export is published to a new numbered folder with a single rename, so the latest export is always complete::

    export-000002/year_month=2022-01/part-*.csv
    export-000002/manifest.csv
"""

from __future__ import annotations

from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.periods import year_month
from shelfmark.functions.prices import price_sum
from shelfmark.maintenance.compaction import verify_same_rows
from shelfmark.schema import PRICES, SERIES_KEY, TOTAL_TYPE, Table
from shelfmark.session import strict_reader
from shelfmark.storage.paths import Location, OwnedFolder, unique_name
from shelfmark.storage.warehouse import Warehouse

MANIFEST = Table(
    "manifest.csv",
    {
        "year_month": "string",
        **dict.fromkeys(["row_count", "null_prices"], "bigint"),
        "price_sum": TOTAL_TYPE,
        **dict.fromkeys(
            ["premise_count", "item_count", "code_bytes", "file_count"], "bigint"
        ),
    },
)

EXPORT_PREFIX = "export-"

# Use RFC 4180 quoting. Spark's defaults would escape with backslashes and trim whitespace from the codes.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_price_files(
    warehouse: Warehouse, destination: str | PathLike | Location
) -> Location:
    """Export a snapshot of the price table and return the published folder under ``destination``.

    The files are read back and verified against the source rows before publishing. If any step fails, nothing is
    published and earlier exports are unaffected.
    """
    destination, prices = Location(warehouse.spark, destination), warehouse.read(PRICES)
    with OwnedFolder(destination, "_writing") as staging_path:
        data_path = staging_path / "files"
        manifest_path = staging_path / "manifest"
        string_rows = prices.select(
            *(F.col(name).cast("string") for name in PRICES.columns), year_month("date")
        )
        by_month = string_rows.toDF(*PRICES.columns, "year_month").hint(
            "rebalance", "year_month"
        )
        by_month.write.options(**CSV_OPTIONS).partitionBy("year_month").csv(
            str(data_path)
        )
        exported = read_exported_prices(data_path)
        verify_same_rows(prices, exported.select(PRICES.columns))

        _manifest(exported).repartition(1).sortWithinPartitions(
            "year_month"
        ).write.options(**CSV_OPTIONS).csv(str(manifest_path))
        (part_file,) = manifest_path.names()
        (manifest_path / part_file).rename_to(data_path / MANIFEST.name)
        last_export_number = max(
            (
                int(name.removeprefix(EXPORT_PREFIX))
                for name in destination.names(EXPORT_PREFIX)
            ),
            default=0,
        )
        export_path = destination / f"{EXPORT_PREFIX}{last_export_number + 1:06d}"
        data_path.rename_to(export_path)
    return export_path


def read_exported_prices(export_path: Location) -> DataFrame:
    """Read an export's CSV files, adding each row's source file name as ``file``."""
    # Set nullValue to a unique sentinel; otherwise Spark also reads a quoted empty code as null.
    reader = strict_reader(export_path.spark).options(
        **CSV_OPTIONS, nullValue=unique_name("null"), multiLine=True
    )
    string_schema = ", ".join(f"{name} string" for name in PRICES.columns)
    rows = reader.csv(
        str(export_path),
        string_schema,
        mode="FAILFAST",
        pathGlobFilter="part-*",
        recursiveFileLookup=True,
    )
    typed_columns = (
        F.col(name).try_cast(data_type) for name, data_type in PRICES.types.items()
    )
    return rows.select(*typed_columns, F.col("_metadata.file_name").alias("file"))


def read_manifest(export_path: Location) -> DataFrame:
    """Read an export's manifest, which has one row of summary statistics per month."""
    return (
        strict_reader(export_path.spark)
        .options(**CSV_OPTIONS)
        .csv(str(export_path / MANIFEST.name), MANIFEST.ddl)
    )


def _manifest(exported: DataFrame) -> DataFrame:
    premise_bytes, item_bytes = (
        F.zeroifnull(F.sum(F.octet_length(column))) for column in SERIES_KEY
    )
    return exported.groupBy(year_month("date").alias("year_month")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("price").isNull()).alias("null_prices"),
        price_sum().alias("price_sum"),
        F.count_distinct("premise_code").alias("premise_count"),
        F.count_distinct("item_code").alias("item_count"),
        (premise_bytes + item_bytes).alias("code_bytes"),
        F.count_distinct("file").alias("file_count"),
    )
