"""Current-state views of orders, order lines, customers and payments, shared by all jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.json_values import json_integer, json_string
from loadbay.functions.money import from_cents, null_to_zero
from loadbay.operators.json_objects import JsonField, expand_json
from loadbay.operators.ranking import latest_per_key

LINE_KEY = ("order_id", "line_no")
INSERT, DELETE = "I", "D"
CANCELLED = "CANCELLED"
UNKNOWN = "UNKNOWN"

_PAYMENT = (
    JsonField("payment_ref", json_string, "$.payment_ref"),
    JsonField("kind", json_string, "$.kind"),
    JsonField("cents", json_integer, "$.amount_cents"),
)


def latest_changes(order_changes: DataFrame) -> DataFrame:
    """Return each order's latest change by log position, including deletes."""
    return latest_per_key(order_changes, ["order_id"], ["change_id"])


def get_active_orders(order_changes: DataFrame) -> DataFrame:
    """Return each order's latest change, excluding orders where that change is a delete."""
    return latest_changes(order_changes).filter(F.col("op") != DELETE)


def amount_due() -> Column:
    """Return an order's amount due: its total, or 0 if it is cancelled or the total is null."""
    return null_to_zero(F.when(~F.col("status").eqNullSafe(CANCELLED), F.col("total")))


def current_lines(order_lines: DataFrame) -> DataFrame:
    """Return the latest version of each order line."""
    return latest_per_key(order_lines, LINE_KEY, ["version_id"])


def get_latest_customers(customer_snapshots: DataFrame) -> DataFrame:
    """Return each customer's last row from the latest snapshot they appear in."""
    return latest_per_key(
        customer_snapshots, ["customer_id"], ["snapshot_date", "row_id"]
    )


def deduplicate_customer_snapshots(customer_snapshots: DataFrame) -> DataFrame:
    """Keep the last row per customer and snapshot date."""
    return latest_per_key(
        customer_snapshots, ["customer_id", "snapshot_date"], ["row_id"]
    )


def deduplicate_payments(messages: DataFrame) -> DataFrame:
    """Keep the latest valid message per ``payment_ref``."""
    return latest_per_key(
        parse_valid_payments(messages), ["payment_ref"], ["message_id"]
    )


def parse_valid_payments(messages: DataFrame) -> DataFrame:
    """Parse messages that have an order, ``payment_ref`` and ``amount``, negating refunds."""
    kind = F.col("kind")
    sign = F.when(kind == "capture", 1).when(kind == "refund", -1).cast("tinyint")
    payments = (
        expand_json(messages.filter(F.isnotnull("order_id")), "payload", _PAYMENT)
        .withColumn("amount", from_cents(F.col("cents")) * sign)
        .select("message_id", "order_id", "received_at", "payment_ref", "amount")
    )
    return payments.filter((F.col("payment_ref") != "") & F.isnotnull("amount"))
