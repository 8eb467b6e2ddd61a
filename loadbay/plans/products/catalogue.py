"""Identify ordered products and resolve product replacements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.hierarchy import BROKEN, CYCLIC, traverse_hierarchy
from loadbay.sources.tables import read_table


def products_ever_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products referenced by any order line version, deduplicating IDs before the join."""
    ordered_product_ids = (
        read_table(spark, source_dir, "order_lines").select("product_id").distinct()
    )
    products = read_table(spark, source_dir, "product_master")
    return products.join(ordered_product_ids, "product_id", "left_semi").select(
        "product_id", "sku", "name", "brand", "list_price"
    )


def resolve_product_successors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each product to its final successor, flagging cyclic or dangling replacement chains."""
    products = read_table(spark, source_dir, "product_master")
    state = (
        F.when(F.col("outcome") == CYCLIC, "cyclic")
        .when(F.col("outcome") == BROKEN, "dangling")
        .when(F.col("hops") == 0, "current")
        .otherwise("replaced")
    )
    return traverse_hierarchy(products, "product_id", "replaced_by").select(
        "product_id",
        state.alias("state"),
        F.col("end_id").alias("final_product_id"),
        "hops",
    )
