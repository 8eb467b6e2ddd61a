"""Streaming deduplication of payment messages retried by the sender."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadbay.functions.dates import truncate_to_date, timestamp_ntz_literal
from loadbay.operators.joins import filter_to_batch_keys
from loadbay.sinks.compaction import compact_small_folders
from loadbay.sinks.versioned import VersionedTable
from loadbay.sinks.workspace import cached
from loadbay.streaming.job import StreamJob
from loadbay.streaming.replay import replay

_ONE_DAY = timedelta(days=1)
_MESSAGES_SCHEMA = (
    "message_id bigint, order_id bigint, received_at timestamp_ntz, payload string"
)
_SEEN_PAYLOADS_SCHEMA = "digest string, received_at timestamp_ntz, day date"


def stream_drop_resent_payments(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Drop each message whose payload was last received at most a day earlier."""
    return replay(PaymentDeduplicationJob(spark, target_dir), source_dir)


class PaymentDeduplicationJob(StreamJob):
    """Deduplicate messages by payload, using a one-day window that resets on every duplicate.

    Spark's built-in deduplication cannot reset the window. A session window could, but would delay
    the first message until the session closes. Instead, the job tracks recent payloads in a state
    table and emits each message in the batch in which it arrives.
    """

    name = "first_sent_payments"
    feeds = {"payment_messages": ("message_id", "order_id", "received_at", "payload")}

    @cached_property
    def passed(self) -> VersionedTable:
        """The deduplicated messages. The table's mark is the last batch ID."""
        return VersionedTable(self.spark, self.output_dir, _MESSAGES_SCHEMA)

    @cached_property
    def recent(self) -> VersionedTable:
        """Payload arrival times for today and yesterday. The table's mark is the last batch ID."""
        return VersionedTable(
            self.spark, f"{self.folder}/recent", _SEEN_PAYLOADS_SCHEMA, "day"
        )

    def writer(self) -> DataStreamWriter:
        # Fall back to the message ID so that null payloads are never treated as duplicates.
        digest = F.coalesce(F.sha2("payload", 256), F.col("message_id").cast("string"))
        messages_df = self.read_stream("payment_messages").withColumn("digest", digest)
        return messages_df.writeStream.foreachBatch(self.apply_batch)

    def written(self) -> DataFrame:
        return self.passed.read()

    def apply_batch(self, messages_df: DataFrame, batch_id: int) -> None:
        """Append non-duplicates, then update the state. A retry skips writes already committed."""
        if self.recent.has_reached(batch_id) or messages_df.isEmpty():
            return
        self.passed.purge_own_retired()
        self.recent.purge_own_retired()
        seen_df = self.recent.read()
        if self.recent.partitions():
            seen_df = filter_to_batch_keys(seen_df, messages_df, ["digest"])
        with cached(
            _aggregate_payloads_by_day(
                messages_df.unionByName(seen_df, allowMissingColumns=True)
            )
        ) as daily_df:
            if not self.passed.has_reached(batch_id):
                self.passed.append(
                    daily_df.filter("passes").select("first.*"), mark=batch_id
                )
            self._remember(daily_df.filter("is_news"), batch_id)
        compact_small_folders(self.passed)
        compact_small_folders(self.recent)

    def _remember(self, arrivals_df: DataFrame, batch_id: int) -> None:
        """Store arrivals still within the deduplication window and drop expired partitions."""
        max_received_at, max_day = arrivals_df.agg(
            F.max("received_at").cast("string"), F.max("day")
        ).first()
        expired_partitions = [
            day for day in self.recent.partitions() if day < str(max_day - _ONE_DAY)
        ]
        recent_df = arrivals_df.filter(
            F.col("received_at")
            >= timestamp_ntz_literal(max_received_at) - F.lit(_ONE_DAY)
        )
        self.recent.replace_partitions(recent_df, expired_partitions, mark=batch_id)


def _aggregate_payloads_by_day(arrivals_df: DataFrame) -> DataFrame:
    """Return the ``first`` message, its ``passes`` flag and the last arrival per payload and day.

    Only a day's first message can be a non-duplicate, so partial aggregation reduces a hot payload
    to a few rows before the shuffle. Rows from earlier batches have a null ``message_id``, and
    ``is_news`` is false for groups that contain only such rows.
    """
    is_new = F.isnotnull("message_id").alias("is_new")
    first_message = F.min(
        F.struct(is_new, "received_at", "message_id", "order_id", "payload")
    )
    daily_df = arrivals_df.groupBy(
        "digest", truncate_to_date("received_at").alias("day")
    ).agg(
        first_message.alias("first"),
        F.max("received_at").alias("received_at"),
        F.bool_or(is_new).alias("is_news"),
    )
    previous_received_at = F.lag("received_at").over(
        Window.partitionBy("digest").orderBy("day")
    )
    is_outside_window = F.col("first.received_at") - previous_received_at > F.lit(
        _ONE_DAY
    )
    should_emit = F.col("first.is_new") & F.coalesce(is_outside_window, F.lit(True))
    return daily_df.withColumn("passes", should_emit)
