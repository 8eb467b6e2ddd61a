"""Validation of order status transitions against business rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.ordered import build_ordered_groups, lag
from loadbay.plans.current import DELETE
from loadbay.sources.tables import read_table

# Sentinel status for an order before its first change and after a delete.
ABSENT = "(absent)"
# Maps each status to its valid next statuses. Any order may also keep its status or be deleted.
ALLOWED_TRANSITIONS = {
    ABSENT: ["NEW"],
    "NEW": ["PAID", "CANCELLED"],
    "PAID": ["SHIPPED", "CANCELLED"],
    "SHIPPED": ["DELIVERED"],
    "DELIVERED": [],
    "CANCELLED": [],
}


def check_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the occurrences of each status transition and flag whether it is allowed.

    A transition that skips a status usually means that a record is missing from the change log.
    """
    changes = read_table(spark, source_dir, "order_changes")
    status = F.when(F.col("op") == DELETE, ABSENT).otherwise(F.col("status"))
    statuses = changes.select(
        "order_id", "change_id", status.alias("to_status")
    ).distinct()
    status_history = build_ordered_groups(
        statuses, ["order_id"], ["change_id"], like=changes
    )
    from_status = F.when(F.isnull("before"), ABSENT).otherwise(
        F.col("before.to_status")
    )
    transition_counts = (
        status_history.scan(before=lag(F.struct("to_status")))
        .rows.groupBy(from_status.alias("from_status"), "to_status")
        .agg(
            F.count("*").alias("change_count"),
            F.min("change_id").alias("first_change_id"),
        )
    )
    allowed_pairs = [
        [prev_status, next_status]
        for prev_status, next_statuses in ALLOWED_TRANSITIONS.items()
        for next_status in (*next_statuses, prev_status, ABSENT)
    ]
    transition = F.array("from_status", "to_status")
    return transition_counts.withColumn(
        "is_allowed", F.array_contains(F.lit(allowed_pairs), transition)
    )
