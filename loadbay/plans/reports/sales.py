"""Aggregate reports on orders and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.dates import truncate_to_month
from loadbay.functions.money import MONEY_TOTAL_TYPE, double_to_decimal, sum_or_zero
from loadbay.operators.joins import join_dimension
from loadbay.operators.ranking import top_n_overall, top_n_per_group
from loadbay.plans.current import current_lines, get_active_orders
from loadbay.sources.tables import read_table


def revenue_by_nation_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report line counts and exact revenue by customer nation and order year.

    Lines are pre-aggregated per order, and orders are joined to customers first, so the largest
    table is shuffled only once, after partial aggregation. Nation names are joined last.
    """
    price = double_to_decimal(F.col("l_extendedprice"), precision=12)
    discount = double_to_decimal(F.col("l_discount"), precision=4)
    order_totals = (
        read_table(spark, source_dir, "lineitem")
        .groupBy(F.col("l_orderkey").alias("o_orderkey"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum(price * (1 - discount)).alias("revenue"),
        )
    )
    customers = read_table(spark, source_dir, "customer").select(
        F.col("c_custkey").alias("o_custkey"), F.col("c_nationkey").alias("n_nationkey")
    )
    orders = join_dimension(
        read_table(spark, source_dir, "orders"), customers, ["o_custkey"], "inner"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("line_count", "revenue")]
    return (
        order_totals.join(orders, "o_orderkey")
        .groupBy("n_nationkey", F.year("o_orderdate").alias("order_year"))
        .agg(*sum_exprs)
        .join(read_table(spark, source_dir, "nation"), "n_nationkey")
        .groupBy(F.col("n_name").alias("nation"), "order_year")
        .agg(*sum_exprs)
        .withColumn("revenue", F.col("revenue").cast("decimal(20,4)"))
    )


def summarise_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the current lines by ship month and return flag, with exact distinct counts."""
    lines = current_lines(read_table(spark, source_dir, "order_lines"))
    return lines.groupBy(
        truncate_to_month("ship_date").alias("ship_month"), "return_flag"
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.try_divide(F.sum("amount").cast("double"), F.count("amount")).alias(
            "mean_amount"
        ),
    )


def order_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate active orders over a cube of status, priority and currency.

    ``level`` is the grouping ID, a bitmask of the rolled-up columns (status = 4, priority = 2,
    currency = 1). It distinguishes subtotals from nulls in the data.
    """
    dimensions = ["status", "priority", "currency"]
    orders = get_active_orders(read_table(spark, source_dir, "order_changes"))
    cube = orders.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        sum_or_zero("total").alias("total"),
    )
    return cube.select("level", *dimensions, "order_count", "customer_count", "total")


def top_products_per_category(
    spark: SparkSession, source_dir: str, places: int = 3
) -> DataFrame:
    """Return the top ``places`` products per category by units sold on current lines."""
    product_sales = (
        current_lines(read_table(spark, source_dir, "order_lines"))
        .filter(F.isnotnull("quantity"))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("line_count"))
        .join(read_table(spark, source_dir, "product_master"), "product_id")
    )
    top_products = top_n_per_group(
        product_sales, ["category_id"], [F.desc("units"), F.asc("product_id")], places
    )
    return top_products.select(
        "category_id", "place", "product_id", "units", "line_count"
    )


def largest_orders(
    spark: SparkSession, source_dir: str, places: int = 100
) -> DataFrame:
    """Return the top ``places`` orders by total price, excluding null and non-finite prices."""
    valid_orders = read_table(spark, source_dir, "orders").filter(
        F.abs("o_totalprice") < float("inf")
    )
    top_orders = top_n_overall(
        valid_orders, [F.desc("o_totalprice"), F.asc("o_orderkey")], places
    )
    return top_orders.select(
        "place", "o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"
    )
