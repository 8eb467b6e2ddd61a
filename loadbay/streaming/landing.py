"""Streaming jobs that land, deduplicate and enrich individual events."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadbay.functions.dates import (
    truncate_to_date,
    timestamp_ntz_literal,
    truncate_to_month,
)
from loadbay.operators.joins import join_dimension, filter_to_batch_keys
from loadbay.sinks.compaction import compact_small_folders
from loadbay.sinks.versioned import VersionedTable
from loadbay.sinks.workspace import cached
from loadbay.sources.tables import read_table, row_group_skip_options
from loadbay.streaming.job import AppendJob, StreamJob
from loadbay.streaming.replay import replay
from loadbay.streaming.watermarked import WatermarkedJob

# An event is on time if its device timestamp is at most this far behind or ahead of received_at.
MAX_DELAY = timedelta(hours=2)
MAX_CLOCK_LEAD = timedelta(minutes=5)
ON_TIME = "on_time"

_EVENT_COLUMNS = (
    "event_id",
    "event_ts",
    "received_at",
    "customer_id",
    "event_type",
    "product_id",
    "amount",
    "props",
)
_PURCHASES_SCHEMA = """
    event_id bigint, event_ts timestamp_ntz, customer_id bigint, product_id bigint,
    amount decimal(12,2), product_known boolean, brand string, list_price decimal(12,2),
    category_name string, received_at timestamp_ntz, received_month date
"""


def stream_land_events(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write each input row exactly once to the ``on_time``, ``late`` or ``bad_clock`` partition."""
    return replay(EventLandingJob(spark, target_dir), source_dir)


def stream_drop_repeats(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once event stream into a table with one row per event."""
    return replay(DistinctEventsJob(spark, target_dir), source_dir)


def stream_enrich_purchases(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Deduplicate purchases and enrich them with the product's brand, list price and category."""
    return replay(
        EnrichedPurchasesJob(spark, target_dir, catalogue_dir=source_dir), source_dir
    )


def route_event() -> Column:
    """Classify an event as ``on_time``, ``late`` or ``bad_clock`` using only its own timestamps."""
    delay = F.col("received_at") - F.col("event_ts")
    return (
        F.when(delay > F.lit(MAX_DELAY), "late")
        .when(delay >= F.lit(-MAX_CLOCK_LEAD), ON_TIME)
        .otherwise("bad_clock")
    )


class EventLandingJob(AppendJob):
    """Write all three ``route=`` partitions from one query, so they are committed atomically."""

    name = "landed_events"
    feeds = {"event_feed": _EVENT_COLUMNS}
    partition_by = ("route",)

    def rows(self) -> DataFrame:
        events = self.read_stream("event_feed")
        return events.withColumns(
            {"route": route_event(), "received_date": truncate_to_date("received_at")}
        )


class DistinctEventsJob(WatermarkedJob):
    """Deduplicate with a watermark on ``received_at``, so device clock skew cannot drop events."""

    name = "distinct_events"
    feeds = {"event_feed": _EVENT_COLUMNS}
    time_column = "received_at"

    def rows(self) -> DataFrame:
        return self.distinct_events().drop("event_time")


class EnrichedPurchasesJob(StreamJob):
    """Enrich purchases and deduplicate them against the output table.

    No watermark is used because late purchases must never be dropped. Duplicates share the same
    ``received_at``, so each batch is only compared with existing rows in its own time range, and
    the query is stateless.
    """

    name = "enriched_purchases"
    feeds = {"event_feed": _EVENT_COLUMNS[:-1]}

    def __init__(self, *args, catalogue_dir: str, **kwargs):
        super().__init__(*args, **kwargs)
        self.catalogue_dir = catalogue_dir

    @cached_property
    def table(self) -> VersionedTable:
        """Purchases partitioned by month received. Its ``mark`` is the last committed batch ID."""
        return VersionedTable(
            self.spark, self.output_dir, _PURCHASES_SCHEMA, "received_month"
        )

    def writer(self) -> DataStreamWriter:
        purchases = self.read_stream("event_feed").filter(
            F.col("event_type") == "purchase"
        )
        return purchases.writeStream.foreachBatch(self.apply_batch)

    def written(self) -> DataFrame:
        return self.table.read().drop("received_at", "received_month")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Enrich and append the purchases that are not already in the table."""
        if self.table.has_reached(batch_id):
            return
        self.table.purge_own_retired()
        with cached(
            batch_df.withColumn("received_month", truncate_to_month("received_at"))
        ) as purchases:
            new_df = purchases.dropDuplicates(["event_id"])
            if self.table.version:
                new_df = new_df.join(
                    self._stored_alongside(purchases), "event_id", "left_anti"
                )
            enriched_df = join_dimension(
                new_df, self._products_of(purchases), ["product_id"]
            )
            self.table.append(
                enriched_df.fillna({"product_known": False}), mark=batch_id
            )
        compact_small_folders(self.table)

    def _stored_alongside(self, purchases: DataFrame) -> DataFrame:
        """Read existing rows in the batch's time range, pruning partitions and older row groups."""
        time_bounds = [
            agg_func("received_at").cast("string") for agg_func in (F.min, F.max)
        ]
        months = F.collect_set(F.col("received_month").cast("string"))
        min_ts, max_ts, partitions = purchases.agg(*time_bounds, months).first()
        in_range = F.col("received_at").between(
            timestamp_ntz_literal(min_ts), timestamp_ntz_literal(max_ts)
        )
        skip_options = row_group_skip_options(self.spark, "received_at", min_ts)
        return self.table.read(partitions, **skip_options).filter(in_range)

    def _products_of(self, purchases: DataFrame) -> DataFrame:
        categories = read_table(
            self.spark, self.catalogue_dir, "product_categories"
        ).select("category_id", F.col("name").alias("category_name"))
        products = read_table(self.spark, self.catalogue_dir, "product_master")
        purchased_products = filter_to_batch_keys(products, purchases, ["product_id"])
        return join_dimension(
            purchased_products, categories, ["category_id"]
        ).withColumn("product_known", F.lit(True))
