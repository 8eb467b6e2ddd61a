"""Streaming join of new orders with their payment messages.

Spark's stream-stream join pins each order to one state partition, regardless of skew. Pending rows
are therefore stored in a table and matched with each micro-batch in a regular batch join, where
adaptive query execution can split hot keys at runtime.
"""

from contextlib import ExitStack
from datetime import timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadbay.functions.dates import timestamp_ntz_literal, time_bucket_index
from loadbay.operators.joins import (
    join_null_safe,
    join_dimension,
    filter_to_batch_keys,
    anti_join,
)
from loadbay.plans.current import INSERT
from loadbay.sinks.compaction import compact_small_folders
from loadbay.sinks.versioned import VersionedTable
from loadbay.sinks.workspace import cached
from loadbay.sources.schemas import ARRIVAL_COLUMNS
from loadbay.sources.tables import row_group_skip_options
from loadbay.streaming.job import StreamJob
from loadbay.streaming.replay import replay

# A message matches a new order if it arrives at most this long before or after the order.
PAYMENT_WINDOW_BEFORE = timedelta(hours=1)
PAYMENT_WINDOW_AFTER = timedelta(hours=24)

# Time bucket size for the range join. Limits the messages compared with a recurring order ID.
_PERIOD = timedelta(days=3)
_ORDER_COLUMNS = ("change_id", "order_id", "arrived_at", "total")
_MESSAGE_COLUMNS = ("message_id", "order_id", "received_at")
_MATCHES_SCHEMA = """
    change_id bigint, message_id bigint, order_id bigint, arrived_at timestamp_ntz,
    total decimal(12,2), received_at timestamp_ntz
"""


def stream_match_payments(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Join new orders to the messages in their payment window, keeping unmatched orders."""
    return replay(PaymentMatchesJob(spark, target_dir), source_dir)


class _Progress(NamedTuple):
    """The last committed batch ID and each feed's latest arrival time as of that batch."""

    batch_id: int = -1
    arrived_at: str = "0001-01-01"
    received_at: str = "0001-01-01"


class PaymentMatchesJob(StreamJob):
    """Write matches immediately, and unmatched orders once both feeds pass their payment window."""

    name = "payment_matches"
    feeds = {
        "order_changes": (*_ORDER_COLUMNS, "op"),
        "payment_messages": _MESSAGE_COLUMNS,
    }

    @cached_property
    def table(self) -> VersionedTable:
        """Table of matches and expired unpaid orders. Its ``mark`` is the last batch ID."""
        return VersionedTable(self.spark, self.output_dir, _MATCHES_SCHEMA)

    @cached_property
    def waiting(self) -> VersionedTable:
        """State table of pending orders and messages, partitioned by match deadline date."""
        schema = f"{_MATCHES_SCHEMA}, last_day date"
        return VersionedTable(self.spark, f"{self.folder}/waiting", schema, "last_day")

    def writer(self) -> DataStreamWriter:
        orders = self.read_stream("order_changes").filter(F.col("op") == INSERT)
        messages = self.read_stream("payment_messages").filter(F.isnotnull("order_id"))
        combined_df = orders.unionByName(messages, allowMissingColumns=True)
        return combined_df.writeStream.foreachBatch(self.apply_batch)

    def written(self) -> DataFrame:
        return self.table.read()

    def result(self) -> DataFrame:
        pending_orders = _filter_unmatched(
            self.held(), self._recent_pairs(self._progress())
        )
        return self.written().union(pending_orders)

    def held(self) -> DataFrame:
        """Return the pending orders and messages that a future row could still match."""
        pending_df = self.waiting.read().drop("last_day")
        return pending_df.filter(_match_deadline() >= self._horizon(self._progress()))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append finalised rows, then update the state table. A retry skips committed steps."""
        before = self._progress()
        if before.batch_id >= batch_id:
            return
        self.table.purge_own_retired()
        self.waiting.purge_own_retired()
        with ExitStack() as cache_stack:
            with cached(batch_df):
                after = self._take_stock(batch_df, before, batch_id)
                is_on_time = F.coalesce("arrived_at", "received_at") >= self._horizon(
                    before
                )
                new_df = (
                    batch_df.filter(is_on_time)
                    .select(*self.table.schema.names)
                    .distinct()
                )
                pending_df = self.held()
                if self.waiting.partitions():
                    pending_df = _cache_eagerly(
                        filter_to_batch_keys(pending_df, batch_df, ["order_id"]),
                        cache_stack,
                    )
                new_df = _cache_eagerly(
                    anti_join(new_df, pending_df, ["change_id", "message_id"]),
                    cache_stack,
                )
            if not self.table.has_reached(batch_id):
                matches = _cache_eagerly(
                    paired(new_df, new_df.union(pending_df)), cache_stack
                )
                if self.waiting.partitions():
                    matches = matches.union(
                        _cache_eagerly(paired(pending_df, new_df), cache_stack)
                    )
                unpaid_orders = self._expired_unpaid(new_df, matches, before, after)
                self.table.append(matches.union(unpaid_orders), batch_id)
            self._keep_waiting(new_df, after)
        compact_small_folders(self.table)
        compact_small_folders(self.waiting)

    def _take_stock(
        self, batch_df: DataFrame, before: _Progress, batch_id: int
    ) -> _Progress:
        """Quarantine the batch's late rows and return the updated progress."""
        agg_exprs = []
        for feed in self.feeds:
            arrival_column = ARRIVAL_COLUMNS[feed]
            latest_arrival = F.greatest(
                F.max(arrival_column),
                timestamp_ntz_literal(getattr(before, arrival_column)),
            ).cast("string")
            agg_exprs.append(
                F.struct(latest_arrival, F.min(arrival_column) < self._horizon(before))
            )
        feed_stats = batch_df.agg(*agg_exprs).first()
        for feed, (_, has_late_rows) in zip(self.feeds, feed_stats):
            if has_late_rows:
                is_late = F.col(ARRIVAL_COLUMNS[feed]) < self._horizon(before)
                self.quarantine(feed, batch_df.filter(is_late), batch_id)
        return _Progress(
            batch_id, *(latest_arrival for latest_arrival, _ in feed_stats)
        )

    def _expired_unpaid(
        self, new_df: DataFrame, matches: DataFrame, before: _Progress, after: _Progress
    ) -> DataFrame:
        """Return orders whose payment window closes in this batch with no existing or new match."""
        expiring_df = (
            self.held().union(new_df).filter(_match_deadline() < self._horizon(after))
        )
        return _filter_unmatched(expiring_df, self._recent_pairs(before).union(matches))

    def _keep_waiting(self, new_df: DataFrame, after: _Progress) -> None:
        """Add rows that can still match to the state table and drop its expired partitions."""
        watermark = self._horizon(after)
        (watermark_date,) = (
            self.spark.range(1).select(watermark.cast("date").cast("string")).first()
        )
        expired_partitions = [
            day for day in self.waiting.partitions() if day < watermark_date
        ]
        pending_df = new_df.filter(_match_deadline() >= watermark).withColumn(
            "last_day", _match_deadline()
        )
        self.waiting.replace_partitions(
            pending_df, expired_partitions, mark=list(after)
        )

    def _progress(self) -> _Progress:
        return _Progress(*self.waiting.mark or ())

    def _horizon(self, progress: _Progress) -> Column:
        """Return the watermark: the slower feed's latest arrival minus the allowed lateness."""
        slower_feed_ts = F.least(
            timestamp_ntz_literal(progress.arrived_at),
            timestamp_ntz_literal(progress.received_at),
        )
        return slower_feed_ts - F.lit(self.lateness)

    def _recent_pairs(self, progress: _Progress) -> DataFrame:
        """Read a superset of the stored matches for orders still pending as of ``progress``."""
        slower_feed_ts = min(progress.arrived_at, progress.received_at)
        skip_options = row_group_skip_options(
            self.spark,
            "arrived_at",
            slower_feed_ts,
            self.lateness + PAYMENT_WINDOW_AFTER,
        )
        return self.table.read(**skip_options)


def paired(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Inner join ``orders`` to ``messages`` on order ID within the payment window."""
    first_bucket, last_bucket = (
        time_bucket_index(F.col("received_at") + F.lit(offset), _PERIOD)
        for offset in (-PAYMENT_WINDOW_AFTER, PAYMENT_WINDOW_BEFORE)
    )
    order_bucket = time_bucket_index(F.col("arrived_at"), _PERIOD).alias("period")
    candidate_buckets = F.explode(F.sequence(first_bucket, last_bucket)).alias("period")
    payment_delay = F.col("received_at") - F.col("arrived_at")
    matches = join_dimension(
        orders.filter(F.isnotnull("change_id")).select(*_ORDER_COLUMNS, order_bucket),
        messages.filter(F.isnotnull("message_id")).select(
            *_MESSAGE_COLUMNS, candidate_buckets
        ),
        ["order_id", "period"],
        "inner",
        payment_delay.between(
            F.lit(-PAYMENT_WINDOW_BEFORE), F.lit(PAYMENT_WINDOW_AFTER)
        ),
    )
    return matches.select(*orders.columns)


def _filter_unmatched(df: DataFrame, matches: DataFrame) -> DataFrame:
    orders = df.filter(F.isnotnull("change_id"))
    paid_keys = (
        matches.select("change_id").distinct().withColumn("is_paid", F.lit(True))
    )
    # Avoid an anti join: Spark would push it into each union branch and rescan the matches.
    flagged_orders = join_null_safe(orders, paid_keys, ["change_id"], "left")
    return flagged_orders.filter(F.isnull("is_paid")).drop("is_paid")


def _cache_eagerly(df: DataFrame, cache_stack: ExitStack) -> DataFrame:
    """Cache and materialise ``df``. Each scan of an unmaterialised cache would start a new job."""
    cache_stack.enter_context(cached(df)).write.format("noop").mode("overwrite").save()
    return df


def _match_deadline() -> Column:
    """Return the latest time at which a match for an order or message can arrive."""
    return F.coalesce(
        F.col("arrived_at") + F.lit(PAYMENT_WINDOW_AFTER),
        F.col("received_at") + F.lit(PAYMENT_WINDOW_BEFORE),
    )
