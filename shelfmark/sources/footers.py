"""Discover the schemas of many Parquet files from their footers.

A scan applies one schema to all its files and reads missing columns as null. The executors therefore read every
footer before files are scanned together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyarrow.parquet import read_schema
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shelfmark.session import create_literal_df, run_concurrently, strict_reader

FOOTERS_PER_TASK = 200


def read_schemas(
    spark: SparkSession, uris: Sequence[str]
) -> dict[str, StructType | None]:
    """Map each file URI to its schema, or to None if the file is not readable as Parquet.

    Spark infers the schema once per distinct footer schema, and separately for each file that pyarrow cannot open.
    """

    def read_fingerprint(uri: str) -> str:
        try:
            file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            return repr(
                [
                    (field.name, str(field.type))
                    for field in read_schema(path, filesystem=file_system)
                ]
            )
        except (OSError, pa.ArrowException):
            return uri

    def add_fingerprints(batches):
        return (
            batch.append_column(
                "layout", list(map(read_fingerprint, batch["uri"].to_pylist()))
            )
            for batch in batches
        )

    files_df = create_literal_df(
        spark, [(uri,) for uri in uris], "uri string"
    ).coalesce(len(uris) // FOOTERS_PER_TASK + 1)
    uris_by_fingerprint = defaultdict(list)
    for uri, fingerprint in files_df.mapInArrow(
        add_fingerprints, "uri string, layout string"
    ).collect():
        uris_by_fingerprint[fingerprint].append(uri)
    schemas = run_concurrently(
        spark,
        (
            partial(_infer_schema, spark, group[0])
            for group in uris_by_fingerprint.values()
        ),
    )
    return {
        uri: schema
        for group, schema in zip(uris_by_fingerprint.values(), schemas, strict=True)
        for uri in group
    }


def _infer_schema(spark: SparkSession, uri: str) -> StructType | None:
    try:
        return strict_reader(spark).parquet(unquote(uri)).schema
    except (Py4JJavaError, PySparkException):
        return None
