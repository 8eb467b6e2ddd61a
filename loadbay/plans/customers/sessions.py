"""Customer sessionisation over the full event history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.sessions import sessionise
from loadbay.sources.tables import read_table

SESSION_GAP = timedelta(minutes=30)


def sessionise_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign a session to each event with a customer ID and timestamp, including late arrivals."""
    events = read_table(spark, source_dir, "event_feed").dropna(
        subset=["customer_id", "event_ts"]
    )
    return sessionise(events, "customer_id", "event_ts", "event_id", SESSION_GAP)
