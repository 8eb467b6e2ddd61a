"""Event retention: roll up expired events into daily totals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.dates import truncate_to_date
from loadbay.functions.money import sum_or_zero
from loadbay.plans.loads.events import append_new_events, event_table, read_new_events
from loadbay.sinks.versioned import VersionedTable, partition_of
from loadbay.sinks.workspace import materialise, new_scratch_path

_DAILY_TOTALS_SCHEMA = (
    "received_date date, event_type string, event_count bigint, amount decimal(38,2)"
)
_EXPIRED_IDS_SCHEMA = "event_id bigint, received_month date"


def expire_old_events(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    months_kept: int = 3,
    as_of: date = date(2024, 7, 1),
) -> DataFrame:
    """Retain raw events for ``months_kept`` full months before ``as_of`` and roll up older ones.

    Returns totals by day and event type for the full history, with ``is_expired`` set where the raw
    events have been dropped. New events are ingested first. If expired files remain from an earlier
    run, the job raises ``StaleFilesError`` until they are deleted.
    """
    retention = EventRetention(
        spark, target_dir or new_scratch_path(spark, "retention")
    )
    append_new_events(retention.events, read_new_events(retention.events, source_dir))
    year, month = divmod(12 * as_of.year + as_of.month - 1 - months_kept, 12)
    retention.expire_before(date(year, month + 1, 1))
    return retention.daily_totals()


class EventRetention:
    """Manage the month-partitioned event table and the totals and IDs of expired events.

    Expired IDs are retained so that backfilled duplicates are not double-counted. The ``mark`` on
    the totals and IDs tables is a checkpoint listing the event folders each last processed.
    """

    def __init__(self, spark: SparkSession, target_dir: str):
        self.events = event_table(spark, target_dir, "received_month")
        self.totals = VersionedTable(
            spark, f"{target_dir}/expired_event_totals", _DAILY_TOTALS_SCHEMA
        )
        ids_dir = f"{target_dir}/expired_event_ids"
        self.ids = VersionedTable(spark, ids_dir, _EXPIRED_IDS_SCHEMA, "received_month")

    def expire_before(self, cutoff_date: date) -> None:
        """Resume any interrupted expiry, then expire the partitions before ``cutoff_date``."""
        self._expire(
            [
                folder
                for folder in self.events.folders()
                if folder in (self.totals.mark or ())
            ]
        )
        expired_months = [
            month for month in self.events.partitions() if month < str(cutoff_date)
        ]
        self._expire(self.events.folders(expired_months))
        self.events.require_no_leftovers("expiry")

    def daily_totals(self) -> DataFrame:
        """Return daily totals of all deduplicated events, both retained and expired."""
        expired = self.totals.read().withColumn("is_expired", F.lit(True))
        retained = _aggregate_daily_totals(
            _deduplicate_events(self.events.read())
        ).withColumn("is_expired", F.lit(False))
        return (
            expired.union(retained)
            .groupBy("received_date", "event_type")
            .agg(
                F.sum("event_count").alias("event_count"),
                sum_or_zero("amount").alias("amount"),
                F.bool_and("is_expired").alias("is_expired"),
            )
        )

    def _expire(self, folders: list[str]) -> None:
        """Aggregate the folders' events, record their IDs, then drop them. Each step is idempotent."""
        if not folders:
            return
        if self.ids.mark != folders:
            expired_ids = self.ids.read({partition_of(folder) for folder in folders})
            events = _deduplicate_events(self.events.read_folders(folders))
            pending_events = materialise(
                events.join(expired_ids, "event_id", "left_anti"), "expiring"
            )
            if self.totals.mark != folders:
                self.totals.append(
                    _aggregate_daily_totals(pending_events), mark=folders
                )
            self.ids.append(pending_events, mark=folders)
        self.events.drop_folders(folders)


def _deduplicate_events(events: DataFrame) -> DataFrame:
    received_date = truncate_to_date("received_at").alias("received_date")
    return events.select(
        "event_id", "received_month", received_date, "event_type", "amount"
    ).distinct()


def _aggregate_daily_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("received_date", "event_type").agg(
        F.count("*").alias("event_count"), sum_or_zero("amount").alias("amount")
    )
