"""Ingestion of event deliveries with schema evolution: added, renamed and retyped columns."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.money import from_cents
from loadbay.sinks.folders import Folder
from loadbay.sinks.versioned import VersionedTable
from loadbay.sources.layouts import Layout, read_delivery


def _rename_user(events: DataFrame) -> DataFrame:
    return events.withColumnRenamed("user_id", "customer_id")


def _convert_cents(events: DataFrame) -> DataFrame:
    return _rename_user(events).withColumn("amount", from_cents(F.col("amount_cents")))


_COMMON_COLUMNS_DDL = "event_id bigint, event_ts timestamp_ntz"
EVENT_LAYOUTS = (
    Layout(
        1, f"{_COMMON_COLUMNS_DDL}, user_id bigint, event_type string", _rename_user
    ),
    Layout(
        2,
        f"{_COMMON_COLUMNS_DDL}, user_id bigint, event_type string, amount_cents bigint",
        _convert_cents,
    ),
    Layout(
        3,
        f"{_COMMON_COLUMNS_DDL}, customer_id bigint, event_type string, product_id bigint,"
        " amount decimal(12,2)",
    ),
)


def append_event_deliveries(
    spark: SparkSession, deliveries: Sequence[str], table_dir: str
) -> DataFrame:
    """Upgrade each delivery to the latest schema, append it to the table, and return the table.

    The table is partitioned by a hash of the delivery path, so a delivery is skipped only if its
    partition already exists. A delivery with an undeclared schema fails the job.
    """
    schema = f"{EVENT_LAYOUTS[-1].schema}, layout int, delivery string"
    table = VersionedTable(spark, table_dir, schema, "delivery")
    for path in deliveries:
        path_hash = hashlib.sha256(Folder(spark, path).full_path().encode()).hexdigest()
        if path_hash not in table.partitions():
            events = read_delivery(spark, path, EVENT_LAYOUTS)
            table.append(events.withColumn("delivery", F.lit(path_hash)))
    return table.read().drop("delivery")
