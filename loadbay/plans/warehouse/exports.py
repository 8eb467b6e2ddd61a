"""Data exports for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.dates import truncate_to_month
from loadbay.functions.money import sum_or_zero
from loadbay.operators.reconcile import assert_reconciled
from loadbay.plans.current import current_lines, get_active_orders
from loadbay.sinks.outputs import export_delimited, export_json_lines
from loadbay.sinks.workspace import materialise, new_scratch_path
from loadbay.sources.tables import read_table

ORDER_DOCUMENT_SCHEMA = """
    order_id bigint, customer_id bigint, order_date date, status string, total decimal(12,2),
    line_count int,
    lines array<struct<line_no: int, product_id: bigint, quantity: int, amount: decimal(12,2)>>
"""
_CSV_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "priority",
    "total",
    "currency",
)


def export_nested_orders(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Export each active order as a JSON document with its current lines in a sorted array.

    Each document is a single row, so the format requires an order to fit in one task's memory.
    """
    target_dir = target_dir or new_scratch_path(spark, "order-documents")
    orders = get_active_orders(read_table(spark, source_dir, "order_changes"))
    line_struct = F.struct("line_no", "product_id", "quantity", "amount")
    nested_lines = (
        current_lines(read_table(spark, source_dir, "order_lines"))
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(line_struct)).alias("lines"))
    )
    lines = F.coalesce("lines", F.array())
    documents = orders.join(nested_lines, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "total",
        F.array_size(lines).alias("line_count"),
        lines.alias("lines"),
    )
    return export_json_lines(
        documents, f"{target_dir}/order_documents", ORDER_DOCUMENT_SCHEMA
    )


def export_order_csv(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Export active orders as CSV partitioned by month, with a manifest of control totals.

    The manifest is computed by reading the files back, and is only written if it reconciles with
    the source. Downstream consumers can use it to validate their load. Returns the manifest.
    """
    target_dir = target_dir or new_scratch_path(spark, "order-csv")
    orders = get_active_orders(read_table(spark, source_dir, "order_changes")).select(
        *_CSV_COLUMNS, truncate_to_month("order_date").alias("order_month")
    )
    partition_cols = ["order_month"]
    control_totals = [
        F.count("*").alias("record_count"),
        sum_or_zero("total").alias("total"),
    ]
    exported = export_delimited(orders, f"{target_dir}/order_csv", partition_cols)
    manifest = materialise(
        exported.groupBy(partition_cols).agg(*control_totals), "manifest"
    )
    assert_reconciled(
        orders.groupBy(partition_cols).agg(*control_totals), manifest, partition_cols
    )
    return export_delimited(
        manifest.repartition(1), f"{target_dir}/order_csv/_manifest"
    )
