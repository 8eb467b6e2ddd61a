"""Order loads: a reconciled full load and an incremental CDC merge."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.reconcile import assert_reconciled
from loadbay.plans.current import DELETE, latest_changes
from loadbay.sinks.keyed import KeyedTable
from loadbay.sinks.outputs import load_full
from loadbay.sinks.workspace import new_scratch_path
from loadbay.sources.increments import batches_since
from loadbay.sources.tables import read_feed, read_table

_MERGED_ORDERS_SCHEMA = """
    order_id bigint, change_id bigint, changed_at timestamp_ntz, customer_id bigint,
    order_date date, status string, priority string, total decimal(12,2), freight decimal(12,2),
    currency string, op string
"""


def full_load_orders(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the orders table with a full load partitioned by year and reconcile row counts."""
    target_dir = target_dir or new_scratch_path(spark, "full-load")
    orders = read_table(spark, source_dir, "orders").withColumn(
        "order_year", F.year("o_orderdate")
    )
    partition_columns = ["order_year"]
    loaded = load_full(orders, f"{target_dir}/orders", partition_columns)
    assert_reconciled(
        orders.groupBy(partition_columns).count(),
        loaded.groupBy(partition_columns).count(),
        partition_columns,
    )
    return loaded


def merge_order_changes(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cuts: Sequence[date] = (date(2024, 3, 1), date(2024, 5, 1)),
) -> DataFrame:
    """Merge the change log into a stored order table batch by batch, and return the live orders.

    Batches are cut by arrival. A restart or a later run takes only the changes that have arrived
    after the last one merged.
    """
    table = order_table(spark, target_dir or new_scratch_path(spark, "order-merge"))
    changes = read_feed(spark, source_dir, "order_changes", since=table.mark)
    for batch, mark in batches_since(changes, "arrived_at", table.mark, cuts):
        table.upsert(batch, mark)
    return table.read().filter(F.col("op") != DELETE).drop("op")


def order_table(spark: SparkSession, target_dir: str) -> KeyedTable:
    """Return the table of each order's latest change.

    Deletes are kept as tombstones so that an older change cannot restore a deleted order.
    """
    path = f"{target_dir}/merged_orders"
    return KeyedTable(spark, path, _MERGED_ORDERS_SCHEMA, "order_id", latest_changes)
