"""Paths on any file system that Spark supports. Handles only names and small metadata files, never table data."""

from __future__ import annotations

import json
import uuid
from functools import cached_property
from os import PathLike
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder. It can be read, created and renamed, but not deleted: see :class:`OwnedFolder`."""

    def __init__(self, spark: SparkSession, path: str | PathLike | Location):
        self.spark = spark
        self.path = str(path).rstrip("/")
        if not self.path:
            raise ValueError("a path must name a file or folder below the root")

    def __str__(self) -> str:
        return self.path

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.path!r})"

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def address(self) -> str:
        """The fully qualified URI, such as ``hdfs://host/feed``."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def names(self, prefix: str = "") -> list[str]:
        """List the non-hidden entries that start with ``prefix``. Return an empty list if the folder is missing."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"{prefix}*"
        )
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path, glob_filter)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def partitions(self, column: str) -> dict[str, Location]:
        """Return the ``column=value`` partition folders, keyed by partition value."""
        return {
            name.partition("=")[2]: self / name for name in self.names(f"{column}=")
        }

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create {self}")

    def rename_to(self, target: Location) -> None:
        """Rename this file or folder. The target must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self} to {target}")

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, content: Any) -> None:
        """Write a small JSON file to a temporary path and rename it, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.partial")
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=1, sort_keys=True).encode())
        finally:
            stream.close()
        temp_file.rename_to(self)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Location):
    """A uniquely named folder created by this run. It is the only kind of path that a job ever deletes."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, parent / unique_name(label))
        self.make_folder()

    def __enter__(self) -> OwnedFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_part(self, child: Location) -> None:
        """Delete a file or subfolder that this run wrote inside the folder."""
        if not child.path.startswith(
            f"{self.path}/"
        ) or ".." in child.path.removeprefix(self.path).split("/"):
            raise ValueError(f"{child} is not inside {self}")
        self._fs.delete(child._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the Spark application ends."""
        self._fs.deleteOnExit(self._hadoop_path)


def unique_name(label: str) -> str:
    """Append a random suffix to ``label`` to avoid collisions between runs."""
    return f"{label}-{uuid.uuid4().hex[:16]}"
