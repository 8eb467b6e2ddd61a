"""Event streaming jobs with watermark-based state eviction.

Spark drops rows that arrive behind the watermark and reports only their count. The checkpoint
records each batch's input files and watermark, so these late rows can be recovered and
quarantined, even if the job was restarted in the meantime.
"""

import json
from datetime import timedelta
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadbay.sinks.folders import Folder
from loadbay.sources.schemas import SCHEMAS
from loadbay.streaming.job import AppendJob
from loadbay.streaming.watermarks import deduplicate_stream, from_event_time

_FEED = "event_feed"


class WatermarkedJob(AppendJob):
    """Base class for jobs that process deduplicated events with a watermark on ``time_column``."""

    time_column: ClassVar[str]
    time_spread: ClassVar[timedelta] = timedelta(0)
    """How far out of order ``time_column`` can be among events that arrive in order."""

    def counts(self) -> Column:
        """Return the predicate that selects the events relevant to this job."""
        return F.lit(True)

    def distinct_events(self) -> DataFrame:
        """Return the filtered, deduplicated event stream with an ``event_time`` column."""
        events_df = self.read_stream(_FEED).filter(self.counts())
        return deduplicate_stream(
            events_df, "event_id", self.time_column, self.time_spread + self.lateness
        )

    def review_batches(self, query: StreamingQuery) -> None:
        checkpoint = Folder(self.spark, self.checkpoint_dir)
        quarantine_table = self.late_rows[_FEED]
        committed_ids = sorted(map(int, checkpoint.names("commits")))
        if not (
            unreviewed_ids := [
                commit_id
                for commit_id in committed_ids
                if not quarantine_table.has_reached(commit_id)
            ]
        ):
            return
        ids_without_late_rows = {
            progress.batchId
            for progress in query.recentProgress
            if progress.numInputRows
            and not any(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
        }
        for batch_id in unreviewed_ids:
            if batch_id not in ids_without_late_rows and batch_id - 1 in committed_ids:
                self.quarantine(_FEED, self._dropped_in(checkpoint, batch_id), batch_id)
        quarantine_table.set_mark(unreviewed_ids[-1])

    def _dropped_in(self, checkpoint: Folder, batch_id: int) -> DataFrame:
        """Return a batch's late rows: those at or before the previous batch's watermark."""
        watermark_ms, previous_log_offset = _read_batch_offsets(
            checkpoint, batch_id - 1
        )
        _, log_offset = _read_batch_offsets(checkpoint, batch_id)
        input_files = (
            self._files_of(checkpoint, log_offset)
            if log_offset != previous_log_offset
            else []
        )
        events_df = self.spark.read.schema(SCHEMAS[_FEED]).parquet(*input_files)
        cutoff = from_event_time(F.timestamp_millis(F.lit(watermark_ms)))
        return events_df.filter(self.counts() & (F.col(self.time_column) <= cutoff))

    def _files_of(self, checkpoint: Folder, log_offset: int) -> list[str]:
        """Return the input files recorded at an offset of the file source log.

        Spark periodically writes a compacted log file, which also includes all earlier entries.
        """
        log_name = f"sources/0/{log_offset}"
        log_path = f"{checkpoint.path}/{log_name if checkpoint.has(log_name) else f'{log_name}.compact'}"
        entries_df = self.spark.read.schema("path string, batchId bigint").json(
            log_path
        )
        return [
            unquote(row.path)
            for row in entries_df.filter(F.col("batchId") == log_offset).collect()
        ]


def _read_batch_offsets(checkpoint: Folder, batch_id: int) -> tuple[int, int]:
    """Return a batch's watermark in milliseconds and its end offset in the file source log."""
    _, metadata_json, offset_json = checkpoint.read_text(
        f"offsets/{batch_id}"
    ).splitlines()
    return (
        json.loads(metadata_json)["batchWatermarkMs"],
        json.loads(offset_json)["logOffset"],
    )
