"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from shelfmark.session import strict_reader
from shelfmark.storage.paths import Location, OwnedFolder, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Scratch:
    """The intermediate tables of one job. When used as a context manager, it deletes them on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self.folder = scratch_folder(spark, label)
        self._tables: dict[DataFrame, Location] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.folder.remove()

    def table(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame and read it back to truncate its lineage and give Spark accurate size statistics."""
        target = self.folder / unique_name("rows")
        df.write.parquet(str(target))
        materialized_df = (
            strict_reader(df.sparkSession).schema(df.schema).parquet(str(target))
        )
        self._tables[materialized_df] = target
        return materialized_df

    def release(self, df: DataFrame) -> None:
        """Delete a scratch table. It must not be read afterwards."""
        self.folder.remove_part(self._tables.pop(df))

    def replace(self, previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
        """Materialize the next state of an iteration and release the previous one."""
        materialized_df = self.table(next_df)
        self.release(previous_df)
        return materialized_df


def scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Create a folder under ``spark.checkpoint.dir``, kept until the application ends because results are lazy."""
    folder = OwnedFolder(Location(spark, _shared_folder(spark)), label)
    folder.remove_at_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table that is kept until the application ends, so lazy results can read it."""
    return Scratch(df.sparkSession, "table").table(df)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )
