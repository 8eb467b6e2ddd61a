"""Base classes for streaming jobs with a file source, a checkpoint and a queryable result."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import timedelta
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from loadbay.errors import CheckFailed, JobError
from loadbay.session import is_single_machine, preferring
from loadbay.sinks.compaction import compact_small_folders
from loadbay.sinks.folders import Folder
from loadbay.sinks.versioned import VersionedTable
from loadbay.sinks.workspace import new_scratch_path
from loadbay.sources.schemas import ARRIVAL_COLUMNS, ID_COLUMNS, SCHEMAS
from loadbay.sources.tables import empty_dataframe

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Keep state on the executors' disks instead of the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_SETTING: (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, Spark's default checkpoint file manager spawns several processes per file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
_POLL_INTERVAL_SECONDS = 1

_log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming query over the Parquet files that arrive under ``<inbox_dir>/<feed>``.

    The checkpoint and output are both stored in ``<target_dir>/<name>``. A new instance with the
    same directories resumes from the checkpoint.
    """

    name: ClassVar[str]
    feeds: ClassVar[Mapping[str, Sequence[str]]]
    """Input feeds, mapped to the columns that the job needs from each."""
    lateness = timedelta(hours=1)
    """Allowed lateness relative to the latest arrival, for jobs whose state expires."""

    def __init__(
        self,
        spark: SparkSession,
        target_dir: str | None = None,
        inbox_dir: str | None = None,
        max_files_per_batch: int | None = None,
        lateness: timedelta | None = None,
    ):
        self.spark = spark
        self.folder = f"{target_dir or new_scratch_path(spark, 'stream')}/{self.name}"
        self.inbox_dir = inbox_dir or f"{self.folder}/inbox"
        self.output_dir = f"{self.folder}/output"
        self.checkpoint_dir = f"{self.folder}/checkpoint"
        self.max_files_per_batch = max_files_per_batch
        self.lateness = self.lateness if lateness is None else lateness
        self.rows_quarantined = 0

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the query's stream writer with its sink configured."""

    @abstractmethod
    def written(self) -> DataFrame:
        """Return the output of all committed batches."""

    def result(self) -> DataFrame:
        """Return the result for all input processed so far, without affecting the stream."""
        return self.written()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if omitted, with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer()
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(**trigger)
        )
        settings = _stream_settings(self.spark, keeps_running=bool(interval))
        if Folder(self.spark, self.folder).full_path().startswith("file:"):
            settings |= _LOCAL_CHECKPOINT_SETTINGS
        with preferring(self.spark, settings):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available input files, then raise if any rows were quarantined as late."""
        self.run()
        self.require_none_late()

    def run(self, interval: str | None = None) -> None:
        """Run the query until it terminates, checking completed batches for late rows."""
        with self.running(interval) as query:
            while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
                self.review_batches(query)

    @contextmanager
    def running(self, interval: str | None) -> Iterator[StreamingQuery]:
        """Run the query within a ``with`` block, then check its final batches for late rows."""
        query = self.start(interval)
        try:
            yield query
            self.review_batches(query)
        finally:
            query.stop()

    def review_batches(self, query: StreamingQuery) -> None:
        """Quarantine rows that Spark dropped from completed batches. No-op without a watermark."""

    @cached_property
    def late_rows(self) -> Mapping[str, VersionedTable]:
        """Quarantine table for each feed, holding late rows and their ``batch_id``."""
        tables = {}
        for feed, columns in self.feeds.items():
            feed_schema = StructType.fromDDL(SCHEMAS[feed])
            schema = StructType([feed_schema[name] for name in columns]).add(
                "batch_id", "long"
            )
            tables[feed] = VersionedTable(
                self.spark, f"{self.folder}/late/{feed}", schema.toDDL()
            )
        return tables

    def quarantine(self, feed: str, late_df: DataFrame, batch_id: int) -> None:
        """Write, count and log a batch's late rows, unless they are already quarantined."""
        table = self.late_rows[feed]
        if not table.has_reached(batch_id) and (count := late_df.count()):
            table.purge_own_retired()
            table.append(late_df.withColumn("batch_id", F.lit(batch_id)), mark=batch_id)
            self.rows_quarantined += count
            _log.warning(
                "%s, batch %d: %d late rows of %s", self.name, batch_id, count, feed
            )
            compact_small_folders(table)

    def require_none_late(self) -> None:
        """Raise if any rows have been quarantined since the previous call."""
        count, self.rows_quarantined = self.rows_quarantined, 0
        if count:
            raise CheckFailed(
                f"{self.name} dropped {count} rows as late; see {self.folder}/late"
            )

    def has_run(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(Folder(self.spark, self.checkpoint_dir).names("commits"))

    def inbox(self, feed: str) -> Folder:
        """Return a feed's input directory, creating it if needed."""
        folder = Folder(self.spark, f"{self.inbox_dir}/{feed}")
        folder.create()
        return folder

    def read_stream(self, feed: str) -> DataFrame:
        """Read a feed's files as a stream using its declared schema.

        Spark reads a missing column as null. Distinct rows with null IDs or arrival times would
        be treated as duplicates, so a null in either column fails the query.
        """
        required_columns = {
            column: F.coalesce(
                column, F.raise_error(f"a row of {feed} lacks its {column}")
            )
            for column in (ID_COLUMNS[feed], ARRIVAL_COLUMNS[feed])
        }
        reader = self.spark.readStream.schema(SCHEMAS[feed]).option(
            "recursiveFileLookup", True
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return (
            reader.parquet(self.inbox(feed).path)
            .withColumns(required_columns)
            .select(*self.feeds[feed])
        )

    def read_state(self, operator: str, **options: str) -> DataFrame:
        """Read an operator's state (``key`` and ``value``) as of the last committed batch."""
        operators = self.spark.read.format("state-metadata").load(self.checkpoint_dir)
        operator_id = (
            operators.filter(F.col("operatorName") == operator).first().operatorId
        )
        reader = self.spark.read.format("statestore").options(
            operatorId=operator_id, **options
        )
        return reader.load(self.checkpoint_dir)


class AppendJob(StreamJob):
    """A job that appends to Spark's file sink, which commits each batch exactly once."""

    partition_by: ClassVar[Sequence[str]] = ()

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame of finalised rows."""

    def writer(self) -> DataStreamWriter:
        sink = self.rows().writeStream.format("parquet").option("path", self.output_dir)
        return sink.partitionBy(*self.partition_by)

    def written(self) -> DataFrame:
        schema = self.rows().schema
        if not self.has_run():
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.output_dir)
            .select(*schema.names)
        )


class BufferingJob(StreamJob):
    """A job that buffers rows in state until they are final. Its result includes buffered rows."""

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        if " " in self.folder or "%" in self.folder:
            raise JobError(
                f"{self.folder}: Spark cannot read state from a path with spaces or %"
            )

    @abstractmethod
    def unfinished(self) -> DataFrame:
        """Return the buffered rows that would remain to be written if the input ended now."""

    def result(self) -> DataFrame:
        if not self.has_run():
            return self.written()
        return self.written().unionByName(self.unfinished(), allowMissingColumns=True)


def state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions for a new stream.

    Every batch commits each partition, so Spark's default of 200 is far too high on one machine.
    """
    if is_single_machine(spark) and spark.conf.get(_PARTITIONS_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_PARTITIONS_SETTING))


def _stream_settings(spark: SparkSession, keeps_running: bool) -> dict[str, str]:
    settings = {
        _PARTITIONS_SETTING: str(state_partitions(spark)),
        # Merge sessions before the shuffle to reduce skew from high-volume customers.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    if spark.conf.get(_STATE_STORE_SETTING, None) is None:
        settings |= _ROCKSDB_STATE_SETTINGS
    if keeps_running:
        # Changelog checkpointing speeds up batches at the cost of slower restarts.
        settings[
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        ] = "true"
    return settings
