"""Approximate distinct counts, percentiles and hot keys in one pass, shuffling only sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.dates import truncate_to_date, truncate_to_month
from loadbay.functions.money import MONEY_TYPE, from_cents
from loadbay.operators.reshape import union_by_name
from loadbay.sinks.outputs import load_full
from loadbay.sinks.workspace import new_scratch_path
from loadbay.sources.tables import read_table

# 2^14 registers take 16 kB and give a standard error of 0.8%.
HLL_REGISTER_BITS = 14

PERCENTS = [1, 25, 50, 75, 99]
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000

MONITORED_KEYS = {
    "event_feed": ("customer_id", "product_id"),
    "order_changes": ("customer_id",),
    "order_lines": ("product_id",),
}
# This many counters keep the count error below 0.1% of the rows. A 0.75% threshold therefore
# reports every key with at least 1% of the rows, and none with less than 0.5%.
FREQUENCY_COUNTERS = 3_000
HOT_KEY_THRESHOLD = 0.0075
# Sketches are merged in two stages so that no single task has to read all of them.
MERGE_BUCKETS = 256


def approx_active_customers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active customers per day, per month and overall.

    One HLL sketch is stored per day. Longer periods merge these instead of rescanning the events.
    """
    target_dir = target_dir or new_scratch_path(spark, "active-customers")
    sketches = (
        read_table(spark, source_dir, "event_feed")
        .filter(F.isnotnull("customer_id"))
        .groupBy(truncate_to_date("received_at").alias("day"))
        .agg(F.hll_sketch_agg("customer_id", HLL_REGISTER_BITS).alias("customers"))
    )
    return estimate_active_customers(
        load_full(sketches, f"{target_dir}/daily_customer_sketches")
    )


def estimate_active_customers(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to the ``day``, ``month`` and ``all`` grains."""
    periods = daily_sketches.withColumn("month", truncate_to_month("day")).rollup(
        "month", "day"
    )
    estimates = periods.agg(
        F.get(F.lit(["day", "month", None, "all"]), F.grouping_id().cast("int")).alias(
            "grain"
        ),
        F.min("day").alias("first_day"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"),
    )
    period_start = F.coalesce("day", "month", "first_day")
    return estimates.select(
        "grain", period_start.alias("period_start"), "active_customers"
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate percentiles of the amounts in the raw order line feed per arrival month."""
    cents = (F.col("amount") * 100).cast("bigint")
    fractions = [percent / 100 for percent in PERCENTS]
    monthly_stats = (
        read_table(spark, source_dir, "order_lines")
        .filter(F.isnotnull("amount"))
        .groupBy(truncate_to_month("arrived_at").alias("arrival_month"))
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(cents, fractions, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    percentiles = F.explode(F.map_from_arrays(F.lit(PERCENTS), "estimates")).alias(
        "percent", "cents"
    )
    estimate = from_cents(F.col("cents")).cast(MONEY_TYPE)
    return monthly_stats.select("*", percentiles).select(
        "arrival_month", "percent", "value_count", estimate.alias("estimate")
    )


def find_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the customers and products that account for about 1% or more of a large feed's rows."""
    keys = union_by_name(
        read_table(spark, source_dir, table)
        .unpivot([], list(columns), "column", "key")
        .select(F.concat(F.lit(f"{table}."), "column").alias("key_column"), "key")
        for table, columns in MONITORED_KEYS.items()
    )
    num_counters = F.lit(FREQUENCY_COUNTERS)
    partial_sketches = (
        keys.filter(F.isnotnull("key"))
        .withColumn("lane", F.spark_partition_id() % MERGE_BUCKETS)
        .groupBy("key_column", "lane")
        .agg(
            F.call_function("approx_top_k_accumulate", "key", num_counters).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    merged = partial_sketches.groupBy("key_column").agg(
        F.call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_keys = F.call_function("approx_top_k_estimate", "sketch", num_counters)
    return merged.select(
        "key_column",
        F.inline(top_keys).alias("key_value", "estimated_rows"),
        "total_rows",
    ).filter(F.col("estimated_rows") >= F.col("total_rows") * HOT_KEY_THRESHOLD)
