"""Read a folder of monthly Parquet files named ``<prefix>_YYYY-MM.parquet``.

A monthly file may itself be a folder of part files, when the month is too large for a single writer.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import chain
from os import PathLike
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.errors import LoadRefused, UnreadableFile
from shelfmark.functions.periods import calendar_months, file_name
from shelfmark.schema import DEFAULT_PREFIX, PRICES, RAW_TYPES
from shelfmark.session import (
    create_literal_df,
    run_concurrently,
    strict_reader,
    union_all,
)
from shelfmark.sources.conform import conform
from shelfmark.sources.footers import read_schemas
from shelfmark.storage.paths import Location

FILE_NAME = re.compile(
    r"(?P<prefix>.+)_(?P<month>(?!0000)[0-9]{4}-(0[1-9]|1[0-2]))\.parquet"
)
ORIGIN_COLUMNS = ("file_url", "file_month")

_MONTH_IN_PATH = re.compile(rb".*_(?P<month>[0-9]{4}-[0-9]{2})\.parquet(/[^/]+)?")
_MONTH_LENGTH = len("YYYY-MM")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedFile:
    """A monthly file discovered in a feed folder."""

    location: Location
    prefix: str
    month: date


class MonthlyFeed:
    """One publisher's files in a folder. A missing month falls back to the first of ``mirrors`` that has it.

    The log identifies a file by its base name, or by its full source URI if ``full_addresses`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | PathLike | Location,
        prefix: str = DEFAULT_PREFIX,
        mirrors: Sequence[str | PathLike | Location] = (),
        full_addresses: bool = False,
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.prefix = prefix
        self.mirrors = [Location(spark, mirror) for mirror in mirrors]
        self.full_addresses = full_addresses

    def path_of(self, month: date) -> Location:
        """Return the path of a month's file in the primary folder, whether or not it exists."""
        return self.folder / f"{self.prefix}_{month.year:04d}-{month.month:02d}.parquet"

    def url_of(self, file: FeedFile) -> str:
        """Return the name or URI that identifies a file in the log."""
        return file.location.address if self.full_addresses else file.location.name

    def files(self, start: date = date.min, end: date = date.max) -> list[FeedFile]:
        """List the files from the month of ``start`` through ``end``, oldest first. Missing months are skipped."""
        folders = reversed([self.folder, *self.mirrors])
        files_by_month = {
            file.month: file
            for folder in folders
            for file in find_files(folder, self.prefix)
        }
        matching_files = [
            files_by_month[month]
            for month in sorted(files_by_month)
            if start.replace(day=1) <= month <= end
        ]
        if matching_files:
            logger.info("found %s", ", ".join(map(self.url_of, matching_files)))
        else:
            logger.warning(
                "%s has no %s_YYYY-MM.parquet from %s through %s",
                self.folder,
                self.prefix,
                start,
                end,
            )
        return matching_files

    def read(self, start: date = date.min, end: date = date.max) -> DataFrame:
        """Read and conform the files in a date range; see :func:`read_files`."""
        return read_files(self.spark, self.files(start, end))

    def expected_files(self, start: date, end: date) -> DataFrame:
        """Return one row per month in a range: ``file_month``, ``file_url`` and whether the file is ``present``."""
        present_months = [file.month for file in self.files(start, end)]
        return calendar_months(self.spark, start, end).select(
            "file_month",
            file_name("file_month", self.prefix).alias("file_url"),
            F.col("file_month").isin(present_months).alias("present"),
        )


def find_files(folder: Location, prefix: str | None = None) -> list[FeedFile]:
    """List a folder's monthly files, optionally by prefix. A missing folder is an error, not an empty feed."""
    if not folder.exists():
        raise FileNotFoundError(f"there is no feed folder at {folder}")
    return [
        FeedFile(
            folder / name, match["prefix"], date.fromisoformat(f"{match['month']}-01")
        )
        for name in folder.names()
        if (match := FILE_NAME.fullmatch(name)) and prefix in (None, match["prefix"])
    ]


def read_file(file: Location) -> DataFrame:
    """Read and conform one Parquet file, regardless of its name."""
    (schema_groups,) = _group_paths_by_schema(file.spark, [file], [None])
    return union_all(
        conform(strict_reader(file.spark).schema(schema).parquet(*paths))
        for schema, paths in schema_groups
    )


def read_files(spark: SparkSession, files: Sequence[FeedFile]) -> DataFrame:
    """Read and conform monthly files, tagging each row with its source ``file_url`` and ``file_month``.

    Files and part files are grouped by schema, so the plan has one scan per schema regardless of the number of
    months. A file is rejected if any of its parts does not have exactly four columns.
    """
    if not files:
        return conform(
            create_literal_df(
                spark, [], f"{PRICES.ddl}, file_url string, file_month date"
            ),
            ORIGIN_COLUMNS,
        )
    paths_by_scan = defaultdict(list)
    groups_per_file = _group_paths_by_schema(
        spark, [file.location for file in files], [file.month for file in files]
    )
    for file, schema_groups in zip(files, groups_per_file, strict=True):
        for schema, paths in schema_groups:
            paths_by_scan[
                schema, file.prefix, file.location.path.rpartition("_")[0]
            ] += paths
    return union_all(
        _scan_files(spark, paths, schema, prefix)
        for (schema, prefix, _), paths in paths_by_scan.items()
    )


def _scan_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType, prefix: str
) -> DataFrame:
    """Read files that share a schema and the same path prefix before the month."""
    df = strict_reader(spark).schema(schema).parquet(*paths)
    months = {
        _MONTH_IN_PATH.fullmatch(path.encode())["month"].decode() for path in paths
    }
    month = F.lit(*months) if len(months) == 1 else _extract_month_from_path(df)
    file_url = F.concat(F.lit(f"{prefix}_"), month, F.lit(".parquet"))
    return conform(
        df.select("*", file_url, month.cast("date")).toDF(*RAW_TYPES, *ORIGIN_COLUMNS),
        ORIGIN_COLUMNS,
    )


def _extract_month_from_path(df: DataFrame) -> Column:
    """Extract the month at an offset sampled from one path; a per-row search would cost more than the scan."""
    path = F.col("_metadata.file_path")
    sample = df.select(path).first()
    offset = (
        _MONTH_IN_PATH.fullmatch(sample[0].encode()).start("month") if sample else 0
    )
    return F.substring(path.cast("binary"), offset + 1, _MONTH_LENGTH).cast("string")


def _group_paths_by_schema(
    spark: SparkSession, files: Sequence[Location], months: Sequence[date | None]
) -> Iterator[list[tuple[StructType, list[str]]]]:
    """Yield each file's ``(schema, paths)`` groups. Parts are listed individually only if their schemas differ."""
    reader = strict_reader(spark).schema(PRICES.ddl)
    part_uris = run_concurrently(
        spark,
        (lambda file=file: reader.parquet(str(file)).inputFiles() for file in files),
    )
    schemas = read_schemas(spark, list(chain.from_iterable(part_uris)))
    for file, month, uris in zip(files, months, part_uris, strict=True):
        paths_by_schema = defaultdict(list)
        for uri in uris:
            paths_by_schema[schemas[uri]].append(unquote(uri))
        if not paths_by_schema or None in paths_by_schema:
            raise UnreadableFile(f"{file} is not readable as Parquet")
        if invalid_column_counts := {len(schema) for schema in paths_by_schema} - {
            len(RAW_TYPES)
        }:
            raise LoadRefused(
                file.name, {"column_count": min(invalid_column_counts)}, month=month
            )
        yield [
            (schema, paths if len(paths_by_schema) > 1 else [str(file)])
            for schema, paths in paths_by_schema.items()
        ]
