"""Ingestion of payments from JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.json_values import json_integer, json_string
from loadbay.functions.parsing import parse_zoned_time
from loadbay.functions.text import empty_to_null
from loadbay.operators.json_objects import JsonField
from loadbay.sinks.outputs import export_text_lines, load_with_quarantine
from loadbay.sinks.workspace import new_scratch_path
from loadbay.sources.lines import read_json_lines
from loadbay.sources.tables import read_table

PAYMENT_FIELDS = (
    JsonField("payment_ref", json_string, "$.payment_ref", empty_to_null, reason="ref"),
    JsonField("kind", json_string, "$.kind"),
    JsonField("amount_cents", json_integer, "$.amount_cents", reason="amount"),
    JsonField("paid_at", json_string, "$.paid_at", parse_zoned_time, reason="time"),
    JsonField("method_type", json_string, "$.method.type"),
)


def ingest_payment_json(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load payments into a typed table, quarantining malformed records and type mismatches.

    The payloads in ``payment_messages`` are exported as text files and then loaded by
    ``load_payment_files`` like any other file delivery.
    """
    target_dir = target_dir or new_scratch_path(spark, "payment-files")
    messages = read_table(spark, source_dir, "payment_messages")
    export_text_lines(messages, "payload", f"{target_dir}/payment_files")
    return load_payment_files(
        spark, f"{target_dir}/payment_files", f"{target_dir}/payments"
    )


def load_payment_files(spark: SparkSession, files: str, table_dir: str) -> DataFrame:
    """Overwrite the table and its quarantine from ``files`` and return the rows of both."""
    payments = read_json_lines(spark, files, PAYMENT_FIELDS)
    loaded, rejected = load_with_quarantine(
        payments, F.isnotnull("reject_reason"), table_dir
    )
    return loaded.unionByName(rejected)
