"""List directories and store small metadata files on any file system that Spark supports."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(path)
        self._files = root_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._root = self._files.makeQualified(root_path)

    @property
    def path(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._root.toString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def new_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._hadoop_path(self._root, f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory is missing."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def size(self) -> int:
        """Return the total bytes of all files under the directory, or 0 if it is missing."""
        if not self._files.exists(self._root):
            return 0
        return self._files.getContentSummary(self._root).getLength()

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._root, name))

    def count(self, pattern: str) -> int:
        """Count the paths under the directory that match a glob pattern."""
        return len(self._files.globStatus(self._hadoop_path(self._root, pattern)) or ())

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a new text file atomically. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._hadoop_path(self._root, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source_name: str, target_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        source, target = (
            self._hadoop_path(self._root, name) for name in (source_name, target_name)
        )
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(
                f"another writer has already added {target.toString()}"
            )


def _entry_name(sequence_number: int) -> str:
    return f"{sequence_number:08d}.json"


class Journal:
    """An append-only log of JSON files numbered from 1. The latest entry is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._last_seen = 0

    def __len__(self) -> int:
        """Count entries by exponential search. Numbers are contiguous, so no listing is needed."""
        last_number, step = self._last_seen, 1
        while step:
            if self._folder.has(_entry_name(last_number + step)):
                last_number += step
                step *= 2
            else:
                step //= 2
        self._last_seen = last_number
        return last_number

    def latest(self) -> dict | None:
        sequence_number = len(self)
        return (
            json.loads(self._folder.read_text(_entry_name(sequence_number)))
            if sequence_number
            else None
        )

    def add(self, sequence_number: int, entry: dict) -> None:
        self._folder.add_text(_entry_name(sequence_number), json.dumps(entry))
