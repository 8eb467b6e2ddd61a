"""Flattening of event and payment JSON payloads into typed columns and child rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.json_values import json_array, json_integer, json_string
from loadbay.operators.json_objects import JsonField, expand_json, with_json_object
from loadbay.sources.tables import read_table

EVENT_PROPS = (
    JsonField("k", json_integer, "$.k"),
    JsonField("campaign", json_string, "$.campaign"),
    JsonField("device_kind", json_string, "$.device.kind"),
    JsonField("app_version", json_string, "$.device.app"),
)


def expand_event_props(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expand each event's properties into typed columns, keeping events with malformed JSON."""
    events = (
        read_table(spark, source_dir, "event_feed")
        .select("event_id", "props")
        .distinct()
    )
    return expand_json(events, "props", EVENT_PROPS).drop("props")


def flatten_payment_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode each payment message's fee array into one row per fee, including malformed fees."""
    messages = read_table(spark, source_dir, "payment_messages")
    exploded_fee = F.posexplode(json_array(F.col("body"), "$.fees")).alias(
        "index", "fee"
    )
    fees = with_json_object(messages, "payload", "body").select(
        "message_id", "order_id", exploded_fee
    )
    return fees.select(
        "message_id",
        (F.col("index") + 1).alias("fee_no"),
        "order_id",
        json_string(F.col("fee"), "$.code").alias("fee_code"),
        json_integer(F.col("fee"), "$.cents").alias("fee_cents"),
    )
