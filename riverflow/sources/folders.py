"""Folder operations on any Hadoop-compatible file system, and a commit log for publishing data atomically."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._locate()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def n_bytes(self) -> int | None:
        """Return the total size in bytes of all files under the folder, or ``None`` if it does not exist."""
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else None

    def temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        fs, path = child._locate()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return child

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically by renaming a temporary file. The target must not already exist."""
        fs, target_path = (self / name)._locate()
        _, temp_path = (self / f"_draft-{uuid.uuid4().hex}")._locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class CommitLog:
    """A log of versioned commit records that identify the complete, current data under a folder.

    Data is written to a new subfolder and becomes visible only once a commit references it. Readers
    therefore never see partial writes, and replacing a result leaves the previous version's data intact.
    """

    def __init__(self, folder: Folder) -> None:
        self._records = folder / "_commits"
        self._version = 0

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

    def latest(self) -> dict[str, Any] | None:
        """Return the latest commit record, including its ``version``, or ``None`` if there are no commits."""
        # List the folder only until a version is known; after that, checking for the next version is enough.
        if not self._version:
            stems = (name.removesuffix(".json") for name in self._records.names())
            self._version = max(
                (int(stem) for stem in stems if stem.isdigit()), default=0
            )
        while (self._records / self._name(self._version + 1)).exists():
            self._version += 1
        return (
            json.loads(self._records.read_text(self._name(self._version)))
            if self._version
            else None
        )

    def commit(
        self, record: dict[str, Any], after: dict[str, Any] | None
    ) -> dict[str, Any]:
        """Commit ``record`` as the version following ``after``. Fails if another writer has committed that version."""
        record = {**record, "version": after["version"] + 1 if after else 1}
        self._records.publish_text(
            self._name(record["version"]), json.dumps(record, indent=1)
        )
        return record
