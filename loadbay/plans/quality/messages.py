"""Data quality checks for the payment message queues."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.dates import truncate_to_month
from loadbay.functions.json_values import json_type
from loadbay.functions.money import null_to_zero
from loadbay.operators.json_objects import with_json_object
from loadbay.operators.ordered import build_ordered_groups, lag
from loadbay.sinks.workspace import materialise
from loadbay.sources.tables import read_table


def duplicate_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate payloads, comparing the full text rather than its hash."""
    messages = read_table(spark, source_dir, "payment_messages").filter(
        F.isnotnull("payload")
    )
    payload_stats = messages.groupBy("payload").agg(
        F.min("message_id").alias("first_message_id"),
        F.md5("payload").alias("payload_md5"),
        F.count("*").alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return payload_stats.filter(F.col("copies") > 1).drop("payload")


def queue_offset_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find missing offset ranges between each queue's first and last consumed offsets."""
    offsets = read_table(spark, source_dir, "payment_messages").select(
        "queue_name", "queue_offset"
    )
    offset = F.col("queue_offset")
    previous_offset = F.col("before")
    offsets_by_queue = build_ordered_groups(
        offsets.distinct(), ["queue_name"], ["queue_offset"], like=offsets
    )
    offset_pairs = offsets_by_queue.scan(before=lag(offset)).rows
    return offset_pairs.filter(previous_offset + 1 < offset).select(
        "queue_name",
        (previous_offset + 1).alias("gap_start"),
        (offset - 1).alias("gap_end"),
        (offset - 1 - previous_offset).alias("missing_count"),
    )


def payment_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count payload fields by month and JSON type, with the month each field/type was first seen."""
    messages = read_table(spark, source_dir, "payment_messages")
    parsed = with_json_object(messages, "payload", "body").filter(F.isnotnull("body"))
    explode_expr = F.posexplode_outer(F.col("body").cast("map<string, variant>"))
    fields = parsed.select(
        "received_at", explode_expr.alias("index", "member", "value")
    )
    # Count each message once: on its first field, or on the null row emitted for an empty object.
    is_first_field = null_to_zero("index") == 0
    grouped_fields = fields.groupBy(
        truncate_to_month("received_at").alias("received_month"),
        "member",
        json_type(F.col("value")).alias("json_type"),
    )
    field_counts = materialise(
        grouped_fields.agg(
            F.count("*").alias("message_count"),
            F.count_if(is_first_field).alias("opened"),
        ),
        "member-counts",
    )
    monthly_totals = field_counts.groupBy("received_month").agg(
        F.sum("opened").alias("month_messages")
    )
    first_month = F.min("received_month").over(
        Window.partitionBy("member", "json_type")
    )
    return (
        field_counts.filter(F.isnotnull("member"))
        .join(monthly_totals, "received_month")
        .drop("opened")
        .withColumn("first_month", first_month)
    )
