"""Filtering, deduplicating and reshaping order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.money import MONEY_TYPE
from loadbay.operators.reshape import unpivot_measures
from loadbay.plans.current import LINE_KEY, current_lines
from loadbay.sources.tables import read_table

MEASURES = ("quantity", "amount", "discount", "tax")


def filter_discounted_lines(
    spark: SparkSession,
    source_dir: str,
    min_discount: float = 0.05,
    below_quantity: float = 24.0,
) -> DataFrame:
    """Return the low-quantity, discounted lines that are not flagged as returned.

    Lines with a null or NaN discount or quantity are dropped; a null return flag is allowed.
    """
    # Spark sorts NaN above every number, so only the lower bound has to exclude it.
    is_discounted = (F.col("l_discount") >= min_discount) & ~F.isnan("l_discount")
    is_low_quantity = F.col("l_quantity") < below_quantity
    is_returned = F.col("l_returnflag").eqNullSafe("R")
    lines = read_table(spark, source_dir, "lineitem")
    return lines.filter(is_discounted & is_low_quantity & ~is_returned).select(
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        "l_quantity",
        "l_extendedprice",
        "l_discount",
        "l_returnflag",
        "l_shipdate",
    )


def latest_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each order line, with its version and input row counts."""
    value_cols = [
        "version_id",
        "product_id",
        *MEASURES,
        "return_flag",
        "ship_date",
        "updated_at",
    ]
    versions = (
        read_table(spark, source_dir, "order_lines")
        .groupBy(*LINE_KEY, *value_cols)
        .count()
    )
    lines = versions.groupBy(*LINE_KEY).agg(
        F.max_by(F.struct(*value_cols), "version_id").alias("latest"),
        F.count("*").alias("version_count"),
        F.sum("count").alias("row_count"),
    )
    return lines.select(*LINE_KEY, "latest.*", "version_count", "row_count")


def unpivot_line_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpivot each current order line into four rows: quantity, amount, discount and tax."""
    lines = current_lines(read_table(spark, source_dir, "order_lines"))
    return unpivot_measures(lines, LINE_KEY, MEASURES, MONEY_TYPE)
