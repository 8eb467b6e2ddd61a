"""Versioned Parquet tables with atomic commits.

An in-place overwrite is unsafe to interrupt and cannot commit load progress together with the
data. Instead, every change is written to a new folder, and a small numbered commit file then
lists the folders that make up the table::

    <table>/data/write=<id>/<partition column>=<value>/part-*.parquet
    <table>/versions/0000000001.json

A failure before the commit file exists leaves the previous version intact. A table supports only
one writer at a time.
"""

import bisect
from collections.abc import Callable, Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.errors import StaleFilesError
from loadbay.sinks.folders import Folder
from loadbay.sources.tables import empty_dataframe

Partition = str | None
Mark = str | int | list | dict | None
Check = Callable[[DataFrame], None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class VersionedTable:
    """A table with a declared schema, optionally partitioned by one column.

    Partitions are identified by their string value; an unpartitioned table has the single partition
    ``None``. Each write accepts an optional ``mark``, the high-water mark of the load, and some
    accept a ``check``, which validates the new files before the commit and aborts it by raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        write_options: Mapping[str, int] | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._write_options = write_options or {}
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")
        self.version = _find_latest_version(self._versions)
        latest_commit = (
            self._versions.read_record(_commit_file_name(self.version))
            if self.version
            else {}
        )
        self.mark: Mark = latest_commit.get("mark")
        self._folders: list[str] = latest_commit.get("folders", [])
        self._retired: list[str] = []
        self.last_added: list[str] = []

    def read(
        self, partitions: Collection[Partition] | None = None, **options: str
    ) -> DataFrame:
        """Read the current version, optionally limited to ``partitions``."""
        return self.read_folders(self.folders(partitions), **options)

    def folders(self, partitions: Collection[Partition] | None = None) -> list[str]:
        """List the current version's folders, optionally limited to ``partitions``."""
        selected_partitions = (
            self.partitions() if partitions is None else set(partitions)
        )
        return [
            folder
            for folder in self._folders
            if partition_of(folder) in selected_partitions
        ]

    def read_folders(self, folders: Collection[str], **options: str) -> DataFrame:
        """Read the given data folders."""
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(
            basePath=self._data.path, **options
        )
        paths = [f"{self._data.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(*self.schema.names)

    def partitions(self) -> set[Partition]:
        """Return the partitions that contain data."""
        return {partition_of(folder) for folder in self._folders}

    def size(self, partition: Partition) -> tuple[int, int]:
        """Return a partition's data file count and total size in bytes."""
        sizes = self.folder_sizes(partition).values()
        return sum(num_files for num_files, _ in sizes), sum(
            num_bytes for _, num_bytes in sizes
        )

    def folder_sizes(self, partition: Partition) -> dict[str, tuple[int, int]]:
        """Return the file count and byte size of each folder in a partition, smallest first."""
        sizes = {
            folder: self._data.size(folder) for folder in self.folders([partition])
        }
        return dict(sorted(sizes.items(), key=lambda entry: entry[1][1]))

    def has_reached(self, mark: Mark) -> bool:
        """Return whether the table's high-water mark is at or past ``mark``."""
        return mark is not None and self.mark is not None and self.mark >= mark

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance the rows so that each partition is written as a few evenly sized files."""
        return df.select(*self.schema.names).hint("rebalance", self.partition_by)

    def append(self, df: DataFrame, mark: Mark = None) -> None:
        """Append rows without modifying existing files."""
        self.replace_folders(df, [], mark)

    def overwrite(
        self, df: DataFrame, mark: Mark = None, check: Check | None = None
    ) -> None:
        """Overwrite the entire table with ``df``, which may be derived from the table itself."""
        self.replace_folders(df, self._folders, mark, check)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        mark: Mark = None,
        check: Check | None = None,
    ) -> None:
        """Atomically clear ``partitions`` and append ``df``. Other files are left unchanged."""
        self.replace_folders(df, self.folders(partitions), mark, check)

    def replace_folders(
        self,
        df: DataFrame,
        folders: list[str],
        mark: Mark = None,
        check: Check | None = None,
    ) -> None:
        """Atomically remove ``folders`` from the table and append ``df``."""
        write_id = self._data.new_child(f"write={self.version + 1}-")
        typed_columns = [
            F.col(field.name).cast(field.dataType) for field in self.schema
        ]
        writer = df.select(*typed_columns).write.options(**self._write_options)
        writer.parquet(f"{self._data.path}/{write_id}", partitionBy=self.partition_by)
        added_folders = self._written_by(write_id)
        if check:
            check(self.read_folders(added_folders))
        self._publish(added_folders, folders, mark)
        if not added_folders:
            self._data.remove_if_own(write_id)

    def drop_folders(self, folders: list[str]) -> None:
        """Remove folders from the table in a metadata-only commit."""
        self._publish([], folders, None)

    def set_mark(self, mark: Mark) -> None:
        """Commit a new high-water mark without changing any data."""
        self._publish([], [], mark)

    def purge_own_retired(self) -> None:
        """Delete the folders that this instance wrote and later replaced."""
        active_write_ids = {_get_write_id(folder) for folder in self._folders}
        while self._retired:
            folder = self._retired.pop()
            self._data.remove_if_own(
                folder
                if _get_write_id(folder) in active_write_ids
                else _get_write_id(folder)
            )

    def leftover_folders(self) -> list[str]:
        """List folders from old versions and aborted writes, for the table's owner to delete."""
        active_folders = set(self._folders)
        all_folders = []
        for write_id in self._data.names():
            all_folders += (
                [write_id]
                if self._data.has(f"{write_id}/_temporary")
                else self._written_by(write_id)
            )
        return [
            f"{self._data.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def require_no_leftovers(self, operation: str) -> None:
        """Purge this instance's replaced folders, and raise if any stale files remain."""
        self.purge_own_retired()
        if stale_folders := self.leftover_folders():
            raise StaleFilesError(operation, stale_folders)

    def _publish(
        self, added_folders: list[str], removed_folders: list[str], mark: Mark
    ) -> None:
        version = self.version + 1
        mark = self.mark if mark is None else mark
        folders = sorted(
            set(self._folders).difference(removed_folders).union(added_folders)
        )
        self._versions.publish_record(
            _commit_file_name(version),
            {"version": version, "mark": mark, "folders": folders},
        )
        self._retired += removed_folders
        self.last_added = added_folders
        self.version, self.mark, self._folders = version, mark, folders

    def _written_by(self, write_id: str) -> list[str]:
        if self.partition_by is None:
            return [write_id]
        return [f"{write_id}/{partition}" for partition in self._data.names(write_id)]


def partitions_in(df: DataFrame, column: str) -> set[Partition]:
    """Return the distinct partition values in ``df``, collecting only one row per partition."""
    partitions_df = df.select(column).distinct().select(F.col(column).cast("string"))
    return {row[0] for row in partitions_df.collect()}


def is_in_partitions(column: str, partitions: Collection[Partition]) -> Column:
    """Build a filter for rows that belong to any of the given partitions."""
    non_null_values = [partition for partition in partitions if partition is not None]
    matches_non_null = F.col(column).cast("string").isin(non_null_values)
    return F.when(F.isnull(column), None in partitions).otherwise(matches_non_null)


def partition_of(folder: str) -> Partition:
    """Parse the partition value from a data folder's relative path."""
    _, _, subfolder = folder.partition("/")
    _, _, value = subfolder.partition("=")
    return None if value in ("", _NULL_PARTITION) else unquote(value)


def _find_latest_version(commit_log: Folder) -> int:
    """Find the latest version by exponential search, as streams create too many commits to list."""
    upper_bound = 1
    while commit_log.has(_commit_file_name(upper_bound)):
        upper_bound *= 2
    candidates = range(1, upper_bound)
    return bisect.bisect(
        candidates,
        False,
        key=lambda version: not commit_log.has(_commit_file_name(version)),
    )


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _get_write_id(folder: str) -> str:
    return folder.partition("/")[0]
