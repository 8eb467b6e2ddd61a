"""Event-time and watermark helpers for streams with ``timestamp_ntz`` columns."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.dates import timestamp_to_ntz, ntz_to_timestamp

# Spark's watermark starts at the Unix epoch and drops older rows, such as those from a reset clock.
# To keep them, event time is shifted forward by exactly 2000 years. Progress reports show the shift.
_EVENT_TIME_OFFSET = timedelta(days=730_485)


def with_event_time(
    stream_df: DataFrame,
    time_column: str,
    lateness: timedelta,
    output_column: str = "event_time",
) -> DataFrame:
    """Add a watermarked event-time column derived from the timezone-naive ``time_column``."""
    event_time_df = stream_df.withColumn(
        output_column, ntz_to_timestamp(F.col(time_column) + F.lit(_EVENT_TIME_OFFSET))
    )
    return event_time_df.withWatermark(output_column, format_duration(lateness))


def from_event_time(event_time: Column) -> Column:
    """Convert a shifted event time or window boundary back to the original ``timestamp_ntz``."""
    return timestamp_to_ntz(event_time) - F.lit(_EVENT_TIME_OFFSET)


def deduplicate_stream(
    stream_df: DataFrame, key_column: str, time_column: str, lateness: timedelta
) -> DataFrame:
    """Keep the first row per key and add an ``event_time`` column.

    Duplicates must have the same ``time_column`` value. A key's state is evicted once the stream's
    event time has advanced ``lateness`` past that value.
    """
    watermarked_df = with_event_time(
        deduplicate_within_chunks(stream_df, key_column), time_column, lateness
    )
    return watermarked_df.dropDuplicates([key_column, "event_time"])


def deduplicate_within_chunks(stream_df: DataFrame, key_column: str) -> DataFrame:
    """Deduplicate by key within each Arrow record batch, without a shuffle or state.

    Spark's streaming deduplication does no map-side reduction, so all duplicates of a hot key
    would otherwise be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch[key_column]), batch[key_column])
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks and windows."""
    return f"{duration.total_seconds()} seconds"
