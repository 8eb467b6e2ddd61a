"""Validation rules and data quality jobs for order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.joins import join_dimension
from loadbay.operators.quality import ColumnRule, violated_rules, profile_columns
from loadbay.plans.current import DELETE, LINE_KEY, current_lines, latest_changes
from loadbay.sinks.outputs import load_with_quarantine
from loadbay.sinks.workspace import new_scratch_path
from loadbay.sources.tables import read_table

RETURN_FLAGS = ("N", "A", "R")
EARLIEST_SHIP_DATE = date(2000, 1, 1)


def line_rules() -> list[ColumnRule]:
    """Return the order line validation rules, in the order that violations are reported."""
    return [
        ColumnRule("product", "product_id", F.lit(True), required=True),
        ColumnRule("quantity", "quantity", F.col("quantity") > 0, required=True),
        ColumnRule("amount", "amount", F.col("amount") >= 0, required=True),
        ColumnRule("discount", "discount", F.col("discount").between(0, 1)),
        ColumnRule("tax", "tax", F.col("tax").between(0, 1)),
        ColumnRule(
            "flag",
            "return_flag",
            F.col("return_flag").isin(*RETURN_FLAGS),
            required=True,
        ),
        ColumnRule("ship_date", "ship_date", F.col("ship_date") >= EARLIEST_SHIP_DATE),
    ]


def profile_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile raw order lines by column: nulls, distinct values, range and rule violations."""
    return profile_columns(read_table(spark, source_dir, "order_lines"), line_rules())


def validate_order_lines(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Split order line versions into valid and quarantine tables, recording every violated rule."""
    target_dir = target_dir or new_scratch_path(spark, "line-validation")
    versions = read_table(spark, source_dir, "order_lines").distinct()
    valid, rejected = load_with_quarantine(
        versions.withColumn("reasons", violated_rules(line_rules())),
        F.isnotnull("reasons"),
        f"{target_dir}/validated_lines",
    )
    return valid.unionByName(rejected).select(
        "version_id", *LINE_KEY, F.isnull("reasons").alias("is_valid"), "reasons"
    )


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return current lines whose order is missing from the change log (``unknown``) or ``deleted``."""
    lines = current_lines(read_table(spark, source_dir, "order_lines"))
    orders = latest_changes(read_table(spark, source_dir, "order_changes")).select(
        "order_id", "op"
    )
    reason = F.when(F.isnull("op"), "unknown").when(F.col("op") == DELETE, "deleted")
    return (
        join_dimension(lines, orders, ["order_id"])
        .select(*LINE_KEY, "version_id", "product_id", "amount", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )
