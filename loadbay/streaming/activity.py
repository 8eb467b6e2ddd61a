"""Streaming jobs that aggregate events by hour, session and customer."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadbay.functions.money import MONEY_TOTAL_TYPE, null_to_zero
from loadbay.plans.customers.sessions import SESSION_GAP
from loadbay.sinks.keyed import KeyedTable
from loadbay.streaming.job import BufferingJob, StreamJob
from loadbay.streaming.landing import MAX_CLOCK_LEAD, MAX_DELAY, ON_TIME, route_event
from loadbay.streaming.replay import replay
from loadbay.streaming.watermarked import WatermarkedJob
from loadbay.streaming.watermarks import format_duration, from_event_time

# The watermark is driven by the device clock that is furthest ahead, and must stay strictly
# behind the most delayed event that is still on time.
EVENT_LATENESS = MAX_DELAY + MAX_CLOCK_LEAD + timedelta(seconds=1)

_TIMING_COLUMNS = ("event_id", "event_ts", "received_at")
_LAST_EVENTS_SCHEMA = """
    customer_id bigint, event_id bigint, event_ts timestamp_ntz, event_type string,
    product_id bigint, amount decimal(12,2), first_event_ts timestamp_ntz
"""
# Order matters: the leading columns are the sort key that determines the latest event.
_EVENT_VALUE_COLUMNS = ("event_ts", "event_id", "event_type", "product_id", "amount")


def stream_hourly_totals(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count and sum deduplicated on-time events by event-time hour and event type."""
    return replay(HourlyTotalsJob(spark, target_dir), source_dir)


def stream_sessions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Sessionise each customer's deduplicated on-time events with a 30-minute inactivity gap."""
    return replay(SessionsJob(spark, target_dir), source_dir)


def stream_upsert_last_event(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each customer's latest event and first event timestamp."""
    return replay(LastEventsJob(spark, target_dir), source_dir)


class OnTimeJob(BufferingJob, WatermarkedJob):
    """Base class for jobs that process only on-time events. Others never advance the watermark."""

    time_column = "event_ts"
    time_spread = EVENT_LATENESS
    lateness = timedelta(0)

    def counts(self) -> Column:
        return route_event() == ON_TIME


class HourlyTotalsJob(OnTimeJob):
    """Write each hourly window once it closes. Open windows are read from the state store."""

    name = "hourly_totals"
    feeds = {"event_feed": (*_TIMING_COLUMNS, "event_type", "amount")}

    def rows(self) -> DataFrame:
        events = self.distinct_events()
        hourly_window = F.window("event_time", "1 hour")
        return self._describe(
            events.groupBy(hourly_window, "event_type").agg(*_count_and_sum())
        )

    def unfinished(self) -> DataFrame:
        return self._describe(
            self.read_state("stateStoreSave").select("key.*", "value.*")
        )

    @staticmethod
    def _describe(hourly_totals: DataFrame) -> DataFrame:
        return hourly_totals.select(
            from_event_time(F.col("window.start")).alias("window_start"),
            from_event_time(F.col("window.end")).alias("window_end"),
            "event_type",
            *_event_totals(),
        )


class SessionsJob(OnTimeJob):
    """Write each session once it closes. Open sessions are read from the state store."""

    name = "sessions"
    feeds = {"event_feed": (*_TIMING_COLUMNS, "customer_id", "amount")}

    def counts(self) -> Column:
        return super().counts() & F.isnotnull("customer_id")

    def rows(self) -> DataFrame:
        events = self.distinct_events()
        session_window = F.session_window("event_time", format_duration(SESSION_GAP))
        return self._describe(
            events.groupBy("customer_id", session_window).agg(*_count_and_sum())
        )

    def unfinished(self) -> DataFrame:
        return self._describe(
            self.read_state("sessionWindowStateStoreSaveExec").select("value.*")
        )

    @staticmethod
    def _describe(sessions: DataFrame) -> DataFrame:
        window = F.col("session_window")
        return sessions.select(
            "customer_id",
            from_event_time(window["start"]).alias("session_start"),
            (from_event_time(window["end"]) - F.lit(SESSION_GAP)).alias("session_end"),
            *_event_totals(),
        )


class LastEventsJob(StreamJob):
    """Upsert the customers in each batch without reading or rewriting other customers' rows."""

    name = "last_events"
    feeds = {"event_feed": ("customer_id", *_EVENT_VALUE_COLUMNS)}

    @cached_property
    def table(self) -> KeyedTable:
        """Output table with one row per customer. Its ``mark`` is the last committed batch ID."""
        path = self.output_dir
        return KeyedTable(
            self.spark,
            path,
            _LAST_EVENTS_SCHEMA,
            "customer_id",
            _aggregate_customer_events,
        )

    def writer(self) -> DataStreamWriter:
        events = self.read_stream("event_feed").dropna(
            subset=["customer_id", "event_ts"]
        )
        return events.writeStream.foreachBatch(self.apply_batch)

    def written(self) -> DataFrame:
        return self.table.read()

    def apply_batch(self, events: DataFrame, batch_id: int) -> None:
        """Idempotently upsert the batch's latest event for each customer."""
        if not self.table.has_reached(batch_id):
            self.table.upsert(
                events.withColumn("first_event_ts", F.col("event_ts")), batch_id
            )


def _aggregate_customer_events(events: DataFrame) -> DataFrame:
    customers = events.groupBy("customer_id").agg(
        F.max(F.struct(*_EVENT_VALUE_COLUMNS)).alias("latest"),
        F.min("first_event_ts").alias("first_event_ts"),
    )
    return customers.select("customer_id", "latest.*", "first_event_ts")


def _count_and_sum() -> list[Column]:
    """Return aggregates named as in the state store, so open and closed windows share columns."""
    return [F.count("*").alias("count"), F.sum("amount").alias("sum")]


def _event_totals() -> list[Column]:
    return [
        F.col("count").alias("event_count"),
        null_to_zero("sum").cast(MONEY_TOTAL_TYPE).alias("amount"),
    ]
