"""Validate the schema of each landed file and read the valid files as one table.

A download is a folder named after its fetch timestamp that holds the publisher's unmodified files::

    20230620T120000/feed_2023-06.parquet

Columns are mapped by position, as in a batch load. A file with any other path must include ``fetched_at`` and
``file_month`` as its first two columns if the stream requires them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.functions.prices import has_null_key
from shelfmark.schema import PRICES, RAW_TYPES, VERSION_COLUMNS, VERSION_TYPES, Table
from shelfmark.session import create_literal_df, strict_reader, union_all
from shelfmark.sources.conform import conform
from shelfmark.sources.feed import FILE_NAME
from shelfmark.sources.footers import read_schemas

# Reasons for rejecting a file before row-level validation.
UNREADABLE = "unreadable"
BAD_LAYOUT = "bad_layout"
UNSTAMPED = "unstamped"

DOWNLOAD_NAME = re.compile(r"[0-9]{8}T[0-9]{6}([.][0-9]{1,6})?")

_ORIGIN_TABLE = Table("origin", {"path": "string", **VERSION_TYPES})


@dataclass(frozen=True)
class LandedFile:
    """A file with the schemas of its ``parts``, the version parsed from its path, and any rejection reason."""

    path: str
    parts: Mapping[str, StructType | None]
    fetched_at: datetime | None
    file_month: date | None
    refusal: str | None = None


@dataclass(frozen=True)
class ArrivalBatch:
    """A micro-batch's files, and the conformed ``rows`` of the accepted ones with their path and version columns."""

    files: list[LandedFile]
    rows: DataFrame

    @property
    def refused(self) -> list[LandedFile]:
        return [file for file in self.files if file.refusal]


def inspect_arrivals(
    spark: SparkSession, uris: Sequence[str], version_columns: Sequence[str]
) -> ArrivalBatch:
    """Group landed parts into files and validate them.

    A file is rejected if it is unreadable, does not have four data columns or lacks any of ``version_columns``.
    """
    parts_by_path = defaultdict(dict)
    for uri, schema in read_schemas(spark, uris).items():
        folder = unquote(uri).rpartition("/")[0]
        parts_by_path[
            folder if FILE_NAME.fullmatch(folder.rpartition("/")[2]) else unquote(uri)
        ][uri] = schema
    files = [
        _inspect_file(path, parts_by_path[path], version_columns)
        for path in sorted(parts_by_path)
    ]
    embedded_version_files = [
        file
        for file in files
        if not file.refusal
        and any(map(_get_embedded_version_columns, file.parts.values()))
    ]
    if version_columns and embedded_version_files:
        null_version_df = (
            _read(spark, embedded_version_files)
            .filter(has_null_key(version_columns))
            .select("path")
            .distinct()
        )
        null_version_paths = {row.path for row in null_version_df.collect()}
        files = [
            (
                replace(file, refusal=UNSTAMPED)
                if file.path in null_version_paths
                else file
            )
            for file in files
        ]
    return ArrivalBatch(
        files, _read(spark, [file for file in files if not file.refusal])
    )


def _inspect_file(
    path: str, parts: Mapping[str, StructType | None], version_columns: Sequence[str]
) -> LandedFile:
    *_, folder, name = path.split("/")
    name_match = FILE_NAME.fullmatch(name)
    fetched_at = None
    with suppress(ValueError):
        fetched_at = (
            datetime.fromisoformat(folder) if DOWNLOAD_NAME.fullmatch(folder) else None
        )
    file = LandedFile(
        path,
        parts,
        fetched_at,
        name_match and date.fromisoformat(f"{name_match['month']}-01"),
    )
    if None in parts.values():
        return replace(file, refusal=UNREADABLE)
    if any(
        len(schema) - len(_get_embedded_version_columns(schema)) != len(RAW_TYPES)
        for schema in parts.values()
    ):
        return replace(file, refusal=BAD_LAYOUT)
    if not all(getattr(file, column) for column in version_columns) and not all(
        map(_get_embedded_version_columns, parts.values())
    ):
        return replace(file, refusal=UNSTAMPED)
    return file


def _get_embedded_version_columns(schema: StructType) -> Sequence[str]:
    leading_fields = [
        (field.name, field.dataType.simpleString())
        for field in schema[: len(VERSION_COLUMNS)]
    ]
    return VERSION_COLUMNS if leading_fields == list(VERSION_TYPES.items()) else ()


def _read(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    """Read files with one scan per schema, joining path metadata from a lookup table with one row per part file."""
    parts_by_schema = defaultdict(list)
    for file in files:
        for uri, schema in file.parts.items():
            parts_by_schema[schema].append(
                (uri, file.path, file.fetched_at, file.file_month)
            )
    scans = []
    for schema, parts in parts_by_schema.items():
        embedded_columns = _get_embedded_version_columns(schema)
        df = (
            strict_reader(spark)
            .schema(schema)
            .parquet(*(unquote(uri) for uri, *_ in parts))
        )
        df = df.select("*", "_metadata.file_path").toDF(
            *embedded_columns, *RAW_TYPES, "uri"
        )
        scans.append(
            df.join(
                create_literal_df(
                    spark, parts, f"uri string, {_ORIGIN_TABLE.ddl}"
                ).drop(*embedded_columns),
                "uri",
            ).drop("uri")
        )
    empty_df = create_literal_df(spark, [], f"{PRICES.ddl}, {_ORIGIN_TABLE.ddl}")
    return union_all(
        conform(scan, _ORIGIN_TABLE.columns) for scan in scans or [empty_df]
    )
