"""Dimensions that are fully rebuilt on every run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.dates import date_parts, truncate_to_date
from loadbay.functions.text import normalise_code, empty_to_null
from loadbay.operators.calendar import daily_counts
from loadbay.operators.keys import require_no_collision, surrogate_key
from loadbay.operators.reshape import union_by_name
from loadbay.plans.current import UNKNOWN, get_latest_customers
from loadbay.sources.schemas import ARRIVAL_COLUMNS
from loadbay.sources.tables import read_table


def build_date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per day from the first order to the last, with date parts and order count."""
    order_dates = read_table(spark, source_dir, "orders").select(
        truncate_to_date("o_orderdate").alias("day")
    )
    return daily_counts(order_dates, [], "day", "order_count").select(
        F.col("day").alias("calendar_date"), *date_parts("day"), "order_count"
    )


def product_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each normalised SKU a deterministic 64-bit surrogate key, failing on a collision."""
    product_keys = (
        read_table(spark, source_dir, "product_master")
        .select("product_id", empty_to_null(normalise_code("sku")).alias("natural_key"))
        .withColumn("surrogate_key", surrogate_key(F.col("natural_key")))
    )
    require_no_collision(product_keys, "natural_key", "surrogate_key")
    return product_keys


def infer_missing_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest customers plus inferred members for IDs found only in orders or events."""
    customer_refs = union_by_name(
        read_table(spark, source_dir, feed).select(
            "customer_id", F.col(ARRIVAL_COLUMNS[feed]).alias("arrival")
        )
        for feed in ("order_changes", "event_feed")
    )
    first_seen = (
        customer_refs.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(F.min("arrival").alias("first_fact_at"))
    )
    customers = get_latest_customers(
        read_table(spark, source_dir, "customer_snapshots")
    )
    is_inferred = F.isnull("row_id")
    return customers.join(first_seen, "customer_id", "full").select(
        "customer_id",
        F.when(is_inferred, UNKNOWN).otherwise(F.col("name")).alias("name"),
        F.when(is_inferred, UNKNOWN).otherwise(F.col("segment")).alias("segment"),
        is_inferred.alias("is_inferred"),
        "first_fact_at",
    )
