"""Flatten and roll up the category hierarchy, which may be ragged or contain orphans or cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.money import MONEY_TOTAL_TYPE, null_to_zero
from loadbay.operators.hierarchy import (
    BROKEN,
    ENDED,
    traverse_hierarchy,
    compute_subtree_sums,
)
from loadbay.plans.current import current_lines
from loadbay.sinks.workspace import materialise
from loadbay.sources.tables import read_table

PATH_SEPARATOR = " > "


def flatten_category_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each category's root, depth and path, or flag it as orphaned or cyclic."""
    categories = read_table(spark, source_dir, "product_categories")
    child_counts = categories.groupBy(F.col("parent_id").alias("category_id")).count()
    paths = traverse_hierarchy(categories, "category_id", "parent_id", label="name")
    outcome = F.col("outcome")
    state = F.when(outcome == ENDED, "rooted").when(outcome == BROKEN, "orphaned")
    return paths.join(child_counts, "category_id", "left").select(
        "category_id",
        state.otherwise("cyclic").alias("state"),
        F.col("end_id").alias("root_id"),
        F.col("hops").alias("depth"),
        F.array_join("trail", PATH_SEPARATOR).alias("path"),
        F.isnull("count").alias("is_leaf"),
    )


def category_subtree_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate current order lines for each category, including all its descendants.

    Lines are pre-aggregated by product and then by category before the hierarchy rollup.
    """
    categories = read_table(spark, source_dir, "product_categories")
    direct_totals = (
        current_lines(read_table(spark, source_dir, "order_lines"))
        .groupBy("product_id")
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("lines"))
        .join(read_table(spark, source_dir, "product_master"), "product_id")
        .groupBy("category_id")
        .agg(F.sum("amount").alias("amount"), F.sum("lines").alias("lines"))
    )
    nodes = categories.join(direct_totals, "category_id", "left").select(
        "category_id",
        "parent_id",
        F.lit(1).alias("size"),
        null_to_zero("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
        null_to_zero("lines").alias("lines"),
    )
    nodes = materialise(nodes, "category-totals")
    subtree_totals = compute_subtree_sums(
        nodes, "category_id", "parent_id", ["size", "amount", "lines"]
    )
    direct_amounts = nodes.select("category_id", F.col("amount").alias("own_amount"))
    return subtree_totals.join(direct_amounts, "category_id").select(
        "category_id",
        F.col("size").alias("subtree_size"),
        "own_amount",
        F.col("amount").alias("subtree_amount"),
        F.col("lines").alias("subtree_lines"),
    )
