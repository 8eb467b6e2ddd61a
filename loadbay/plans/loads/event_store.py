"""Event table lifecycle management: ingestion, erasure, retention and compaction."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.money import null_to_zero, sum_or_zero
from loadbay.operators.joins import join_dimension
from loadbay.operators.reshape import union_by_name
from loadbay.plans.loads.events import (
    append_new_events,
    get_erasure_cutoffs,
    build_updated_mark,
    read_new_events,
)
from loadbay.sinks.compaction import compact
from loadbay.sinks.upsert import read_partitions_excluding
from loadbay.sinks.versioned import VersionedTable, partitions_in
from loadbay.sinks.workspace import materialise, new_scratch_path
from loadbay.sources.increments import extract_between
from loadbay.sources.schemas import SCHEMAS
from loadbay.sources.tables import read_table

_EVENTS_SCHEMA = f"{SCHEMAS['event_feed']}, received_date date"
_REMOVALS_SCHEMA = """
    received_date date, rows_erased bigint, rows_expired bigint, amount decimal(38,2),
    removal_no bigint
"""


def maintain_event_store(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_dates: Sequence[date] = (
        date(2024, 3, 15),
        date(2024, 5, 15),
        date(2024, 7, 1),
    ),
    days_kept: int = 90,
) -> DataFrame:
    """For each run date, append new events, apply erasures, roll up expired days and compact.

    The last run reads all available data; earlier runs read only what arrived before their date.
    Returns a daily report of erased, expired and stored events. Files from an earlier call are not
    deleted; a run raises ``StaleFilesError`` while any of them still contain removed events.
    """
    store = EventStore(spark, target_dir or new_scratch_path(spark, "event-store"))
    feed = read_new_events(store.events, source_dir)
    requests = read_table(spark, source_dir, "erasure_requests")
    for run_date in sorted(run_dates):
        cutoff = run_date if run_date < max(run_dates) else None
        store.run(
            extract_between(feed, "received_at", None, cutoff),
            extract_between(requests, "requested_at", None, cutoff),
            first_kept=run_date - timedelta(days=days_kept),
        )
    return store.daily_report()


class EventStore:
    """Events partitioned by day, with a log of daily counts and totals for removed events.

    Each removal is logged first, then committed under its ``removal_no``. Log entries numbered
    above the event table's mark come from an interrupted run; they are ignored and overwritten.
    """

    def __init__(self, spark: SparkSession, target_dir: str):
        base_dir = f"{target_dir}/event_store"
        self.events = VersionedTable(
            spark, f"{base_dir}/events", _EVENTS_SCHEMA, "received_date"
        )
        self.removals = VersionedTable(spark, f"{base_dir}/removals", _REMOVALS_SCHEMA)

    def run(self, feed: DataFrame, requests: DataFrame, first_kept: date) -> None:
        """Run one idempotent maintenance cycle."""
        append_new_events(self.events, feed)
        self._remove(get_erasure_cutoffs(requests), first_kept)
        compact(self.events)
        self.events.require_no_leftovers("erasure and expiry")

    def daily_report(self) -> DataFrame:
        """Return daily erased, expired and stored counts. ``amount`` excludes erased events."""
        stored = self.events.read().withColumn("rows_stored", F.lit(1))
        count_columns = ("rows_erased", "rows_expired", "rows_stored")
        return (
            union_by_name([self._removed(), stored])
            .groupBy("received_date")
            .agg(
                *[null_to_zero(F.sum(name)).alias(name) for name in count_columns],
                sum_or_zero("amount").alias("amount"),
                F.count_distinct("customer_id").alias("customers_stored"),
            )
        )

    def _remove(self, erasure_cutoffs: DataFrame, first_kept: date) -> None:
        """Delete erased and expired events and log their totals, rewriting only affected days."""
        is_erased = F.col("received_at") <= F.col("erase_until")
        is_expired = (F.col("received_date") < first_kept) & ~is_erased.eqNullSafe(True)
        by_day = join_dimension(
            self.events.read(), erasure_cutoffs, ["customer_id"]
        ).groupBy("received_date")
        removal_stats = by_day.agg(
            F.count_if(is_erased).alias("rows_erased"),
            F.count_if(is_expired).alias("rows_expired"),
            sum_or_zero(F.when(is_expired, F.col("amount"))).alias("amount"),
        )
        removal_stats = materialise(
            removal_stats.filter("rows_erased + rows_expired > 0"), "removal"
        )
        if not (affected_partitions := partitions_in(removal_stats, "received_date")):
            return
        mark = build_updated_mark(self.events, removal_no=self._last_removal() + 1)
        log_entries = removal_stats.withColumn("removal_no", F.lit(mark["removal_no"]))
        self.removals.overwrite(self._removed().union(log_entries))
        retained_partitions = [
            day for day in affected_partitions if day >= str(first_kept)
        ]
        retained_events = read_partitions_excluding(
            self.events,
            retained_partitions,
            erasure_cutoffs,
            ["customer_id"],
            is_erased,
        )
        self.events.replace_partitions(retained_events, affected_partitions, mark)

    def _removed(self) -> DataFrame:
        return self.removals.read().filter(F.col("removal_no") <= self._last_removal())

    def _last_removal(self) -> int:
        return (self.events.mark or {}).get("removal_no", 0)
