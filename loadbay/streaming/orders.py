"""Streaming order totals per status, computed from change data capture (CDC) events."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadbay.functions.money import sum_or_zero
from loadbay.plans.current import DELETE, latest_changes
from loadbay.sinks.keyed import SortedKeyedTable
from loadbay.sinks.upsert import is_newer_than_stored
from loadbay.sinks.versioned import VersionedTable
from loadbay.sinks.workspace import cached
from loadbay.streaming.job import StreamJob
from loadbay.streaming.replay import replay

_ORDER_STATES_SCHEMA = (
    "order_id bigint, change_id bigint, op string, status string, total decimal(12,2)"
)
_STATUS_TOTALS_SCHEMA = "status string, order_count bigint, total decimal(38,2)"


def stream_order_status_totals(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Maintain the order count and total per status as orders are updated or deleted."""
    return replay(StatusTotalsJob(spark, target_dir), source_dir)


class StatusTotalsJob(StreamJob):
    """Incrementally aggregate order counts and totals by status.

    The latest change per order is stored, since another change can arrive at any time. Totals are
    never fully recomputed: each batch retracts the stored values of the orders it changes and
    adds their new values.
    """

    name = "status_totals"
    feeds = {"order_changes": ("order_id", "change_id", "op", "status", "total")}

    @cached_property
    def totals(self) -> VersionedTable:
        """One row per status with at least one order. The table's mark is the last batch ID."""
        return VersionedTable(self.spark, self.output_dir, _STATUS_TOTALS_SCHEMA)

    @cached_property
    def orders(self) -> SortedKeyedTable:
        """The latest change per order, including deletes. The table's mark is the last batch ID."""
        path = f"{self.folder}/orders"
        return SortedKeyedTable(
            self.spark, path, _ORDER_STATES_SCHEMA, "order_id", latest_changes
        )

    def writer(self) -> DataStreamWriter:
        return self.read_stream("order_changes").writeStream.foreachBatch(
            self.apply_batch
        )

    def written(self) -> DataFrame:
        return self.totals.read()

    def apply_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        """Update the totals, then upsert the orders. A retry skips writes already committed."""
        if self.orders.has_reached(batch_id):
            return
        self.totals.purge_own_retired()
        with cached(latest_changes(changes_df)) as latest_df:
            if not self.totals.has_reached(batch_id):
                self.totals.overwrite(self._totals_after(latest_df), mark=batch_id)
            self.orders.upsert(latest_df, mark=batch_id)

    def _totals_after(self, latest_df: DataFrame) -> DataFrame:
        state = F.struct(*latest_df.columns)
        stored_df = self.orders.read_keys(latest_df).select(
            "order_id", state.alias("stored")
        )
        updates_df = latest_df.join(stored_df, "order_id", "left").filter(
            is_newer_than_stored("change_id")
        )
        state_by_sign = F.create_map(F.lit(1), state, F.lit(-1), "stored")
        signed_states_df = updates_df.select(
            F.explode(state_by_sign).alias("sign", "state")
        )
        deltas_df = signed_states_df.filter(F.col("state.op") != DELETE).select(
            "state.status", "sign", F.col("state.total") * F.col("sign")
        )
        totals_df = (
            self.totals.read()
            .union(deltas_df)
            .groupBy("status")
            .agg(
                F.sum("order_count").alias("order_count"),
                sum_or_zero("total").alias("total"),
            )
        )
        return totals_df.filter(F.col("order_count") > 0)
