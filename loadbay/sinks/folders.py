"""Folder operations and small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from loadbay.errors import ConcurrentWriteError


class Folder:
    """A folder on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._to_hadoop = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._to_hadoop(self.path).getFileSystem(hadoop_conf)
        self._own_children: set[str] = set()

    def full_path(self) -> str:
        """Return the normalised, fully qualified path."""
        return self._files.makeQualified(self._to_hadoop(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the relative path ``name``."""
        return self._files.exists(self._child(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return sorted entry names, excluding hidden ones that start with ``_`` or ``.``."""
        if not self.has(subfolder):
            return []
        entries = self._files.listStatus(self._child(subfolder))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> tuple[int, int]:
        """Return the file count and total size in bytes under ``name``."""
        summary = self._files.getContentSummary(self._child(name))
        return summary.getFileCount(), summary.getLength()

    def read_record(self, name: str) -> dict[str, Any]:
        """Read a JSON record written by ``publish_record``."""
        return json.loads(self.read_text(name))

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_record(self, name: str, record: dict[str, Any]) -> None:
        """Atomically create a small JSON file, failing if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise ConcurrentWriteError(
                f"{self.path}/{name} was published by another writer"
            )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._to_hadoop(self.path))

    def move_in(self, source: str, name: str) -> None:
        """Move a folder on the same file system into this one as ``name``, which must not exist."""
        if self.has(name) or not self._files.rename(
            self._to_hadoop(source), self._child(name)
        ):
            raise OSError(f"cannot move {source} to {self.path}/{name}")

    def new_child(self, prefix: str) -> str:
        """Reserve and return a unique subfolder name."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own_children.add(name)
        return name

    def remove_if_own(self, name: str) -> bool:
        """Delete ``name`` only if it is, or is inside, a subfolder reserved by this instance."""
        if name.split("/")[0] not in self._own_children:
            return False
        return self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._to_hadoop(f"{self.path}/{name}")
