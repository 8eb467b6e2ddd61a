"""Aggregate reports on events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.dates import truncate_to_date
from loadbay.operators.reshape import pivot_counts
from loadbay.sources.tables import read_table

EVENT_TYPES = ("view", "click", "purchase", "signup", "error")


def event_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count events and distinct users by day and type (level 0), by day (1) and overall (3)."""
    events = read_table(spark, source_dir, "events").withColumn(
        "event_date", truncate_to_date("ts")
    )
    totals = events.rollup("event_date", "event_type").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    return totals.select(
        "level", "event_date", "event_type", "event_count", "user_count"
    )


def pivot_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct events per customer, pivoted by type. Anonymous events share one row."""
    feed = read_table(spark, source_dir, "event_feed")
    events = feed.select("event_id", "customer_id", "event_type").distinct()
    return pivot_counts(events, ["customer_id"], "event_type", EVENT_TYPES)
