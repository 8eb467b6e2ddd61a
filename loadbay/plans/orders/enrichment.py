"""Enrich active orders with derived metrics and attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.money import MONEY_TOTAL_TYPE
from loadbay.operators.allocation import allocate
from loadbay.operators.as_of import join_as_of, join_daily_series
from loadbay.operators.ordered import (
    lead,
    build_ordered_groups,
    row_number,
    lag,
    running_sum,
)
from loadbay.operators.ranking import latest_per_key
from loadbay.plans.current import (
    current_lines,
    deduplicate_customer_snapshots,
    get_active_orders,
)
from loadbay.sources.tables import read_table

BASE_CURRENCY = "EUR"


def running_customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the customer's running total and previous/next order details to each dated order."""
    changes = read_table(spark, source_dir, "order_changes")
    orders = get_active_orders(changes).dropna(subset=["customer_id", "order_date"])
    orders_by_customer = build_ordered_groups(
        orders, ["customer_id"], ["order_date", "order_id"], like=changes
    )
    enriched = orders_by_customer.scan(
        order_no=row_number(),
        running_total=running_sum(F.col("total")),
        before=lag(F.struct("total", "order_date")),
        next_order_date=lead(F.col("order_date")),
    )
    return enriched.rows.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_no",
        F.col("running_total").cast(MONEY_TOTAL_TYPE),
        F.col("before.total").alias("previous_total"),
        F.datediff("order_date", "before.order_date").alias("days_since_previous"),
        "next_order_date",
    )


def orders_with_customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each order to its customer's segment and country as of the order date."""
    orders = get_active_orders(read_table(spark, source_dir, "order_changes"))
    customers = deduplicate_customer_snapshots(
        read_table(spark, source_dir, "customer_snapshots")
    )
    return join_as_of(
        orders.select("order_id", "customer_id", "order_date"),
        customers.select("customer_id", "snapshot_date", "segment", "country_code"),
        key="customer_id",
        fact_date="order_date",
        version_date="snapshot_date",
    )


def convert_order_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each order total to its invoice currency at the latest rate as of the order date."""
    is_base_currency = F.col("currency") == BASE_CURRENCY
    orders = get_active_orders(read_table(spark, source_dir, "order_changes"))
    fx_rates = read_table(spark, source_dir, "fx_rates").filter(
        F.isnotnull("rate") & ~is_base_currency
    )
    orders_with_rates = join_daily_series(
        orders.select("order_id", "currency", "order_date", "total"),
        latest_per_key(fx_rates, ["currency", "rate_date"], ["rate_id"]).drop(
            "rate_id"
        ),
        key="currency",
        fact_date="order_date",
        version_date="rate_date",
    ).withColumn(
        "rate", F.when(is_base_currency, F.expr("1BD")).otherwise(F.col("rate"))
    )
    return orders_with_rates.withColumn(
        "invoice_total", (F.col("total") * F.col("rate")).cast("decimal(20,2)")
    )


def allocate_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate freight to order lines pro rata by amount. Shares sum exactly to the order's freight."""
    return allocate(
        current_lines(read_table(spark, source_dir, "order_lines")),
        get_active_orders(read_table(spark, source_dir, "order_changes")),
        key="order_id",
        part_id="line_no",
        weight="amount",
        amount="freight",
    ).withColumnRenamed("share", "freight_share")
