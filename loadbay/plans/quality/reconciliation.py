"""Reconciliation checks that compare counts and totals between tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.money import apply_discount, null_to_zero, sum_or_zero
from loadbay.operators.reconcile import reconcile
from loadbay.plans.current import (
    amount_due,
    current_lines,
    deduplicate_payments,
    get_active_orders,
)
from loadbay.sinks.outputs import load_full
from loadbay.sinks.workspace import new_scratch_path
from loadbay.sources.increments import extract_between
from loadbay.sources.tables import read_table

_ORDER_SUM_TYPE = "decimal(28,2)"


def reconcile_loaded_orders(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    copied_on: date = date(2024, 6, 15),
) -> DataFrame:
    """Reconcile current orders against a snapshot as of ``copied_on``, by order date and status."""
    target_dir = target_dir or new_scratch_path(spark, "order-copy")
    changes = read_table(spark, source_dir, "order_changes")
    snapshot = get_active_orders(
        extract_between(changes, "arrived_at", None, copied_on)
    )
    return compare_orders(
        get_active_orders(changes), load_full(snapshot, f"{target_dir}/order_copy")
    )


def compare_orders(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare the row counts and totals of two order tables by order date and status."""
    keys = ["order_date", "status"]
    metrics = [F.count("*").alias("count"), sum_or_zero("total").alias("total")]
    return reconcile(
        source.groupBy(keys).agg(*metrics), target.groupBy(keys).agg(*metrics), keys
    )


def reconcile_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each order's total against its lines, each discounted and rounded to cents."""
    orders = get_active_orders(read_table(spark, source_dir, "order_changes"))
    net_amount = F.round(apply_discount(F.col("amount"), "discount"), 2)
    line_totals = (
        current_lines(read_table(spark, source_dir, "order_lines"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            sum_or_zero(net_amount, _ORDER_SUM_TYPE).alias("lines_total"),
        )
    )
    difference = (F.col("total") - F.col("lines_total")).cast(_ORDER_SUM_TYPE)
    verdict = (
        F.when(F.isnull("change_id"), "no_order")
        .when(F.isnull("lines"), "no_lines")
        .when(F.isnull("total"), "no_total")
        .when(difference != 0, "differs")
        .otherwise("equal")
    )
    return orders.join(line_totals, "order_id", "full").select(
        "order_id",
        F.col("total").alias("order_total"),
        null_to_zero("lines").alias("line_count"),
        "lines_total",
        difference.alias("difference"),
        verdict.alias("verdict"),
    )


def reconcile_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each order's payments, net of refunds, against its amount due.

    Nothing is due for a cancelled order. Payments without an active order are flagged ``no_order``.
    """
    orders = get_active_orders(read_table(spark, source_dir, "order_changes")).select(
        "order_id", amount_due().alias("due")
    )
    payments = (
        deduplicate_payments(read_table(spark, source_dir, "payment_messages"))
        .groupBy("order_id")
        .agg(
            sum_or_zero("amount", _ORDER_SUM_TYPE).alias("paid"),
            F.count("*").alias("payment_count"),
        )
    )
    due = null_to_zero("due")
    paid = null_to_zero("paid")
    verdict = (
        F.when(F.isnull("due"), "no_order")
        .when(paid < due, "underpaid")
        .when(paid > due, "overpaid")
        .otherwise("settled")
    )
    return orders.join(payments, "order_id", "full").select(
        "order_id",
        due.alias("due"),
        paid.alias("paid"),
        null_to_zero("payment_count").alias("payment_count"),
        verdict.alias("verdict"),
    )
