"""Order lifecycle history derived from the change log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.dates import truncate_to_date, truncate_to_month
from loadbay.functions.money import MONEY_TOTAL_TYPE, null_to_zero, sum_or_zero
from loadbay.operators.calendar import explode_date_range
from loadbay.operators.moves import transitions_from_changes
from loadbay.operators.ordered import build_ordered_groups, lag
from loadbay.plans.current import CANCELLED, DELETE
from loadbay.sources.tables import read_table

# Maps each status to the column that records when an order first reached it.
MILESTONES = {
    "NEW": "placed_at",
    "PAID": "paid_at",
    "SHIPPED": "shipped_at",
    "DELIVERED": "delivered_at",
    "CANCELLED": "cancelled_at",
}
OPEN_STATUSES = ["NEW", "PAID", "SHIPPED"]
AUDITED_FIELDS = ("status", "priority", "total", "freight", "currency")


def order_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the timestamp at which each active order first reached each status."""
    is_delete = F.col("op") == DELETE
    milestone_aggs = [
        F.min(
            F.when(~is_delete & (F.col("status") == status), F.col("changed_at"))
        ).alias(name)
        for status, name in MILESTONES.items()
    ]
    orders = (
        read_table(spark, source_dir, "order_changes")
        .groupBy("order_id")
        .agg(
            F.max_by(F.struct("op", "status"), "change_id").alias("latest"),
            *milestone_aggs,
        )
    )
    return orders.filter(F.col("latest.op") != DELETE).select(
        "order_id",
        "latest.status",
        *MILESTONES.values(),
        F.datediff(
            truncate_to_date("delivered_at"), truncate_to_date("placed_at")
        ).alias("days_to_deliver"),
    )


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconstruct the end-of-day order count and total for each open status.

    Takes a running sum of net status transitions over a date spine, which avoids exploding each
    order into one row per day that it stays open.
    """
    changes = read_table(spark, source_dir, "order_changes").withColumn(
        "day", truncate_to_date("changed_at")
    )
    date_spine = (
        changes.agg(F.min("day").alias("first"), F.max("day").alias("last"))
        .select(explode_date_range(F.col("first"), F.col("last")).alias("day"))
        .withColumn("status", F.explode(F.lit(OPEN_STATUSES)))
    )
    running_window = Window.partitionBy("status").orderBy("day")
    net_changes = _aggregate_net_changes(
        changes, "day", "status", counts=F.col("op") != DELETE
    )
    return date_spine.join(net_changes, ["day", "status"], "left").select(
        F.col("day").alias("backlog_date"),
        "status",
        F.sum(null_to_zero("orders")).over(running_window).alias("order_count"),
        F.sum(null_to_zero("total"))
        .over(running_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("total"),
    )


def order_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how late-arriving changes restate previously reported order months.

    Returns one row per ``order_month`` and ``closing_month`` whose changes affected it, with the
    count and total of non-cancelled orders as of that close and the deltas from the previous close.
    """
    changes = read_table(spark, source_dir, "order_changes").withColumns(
        {
            "closing_month": truncate_to_month("arrived_at"),
            "order_month": truncate_to_month("order_date"),
        }
    )
    is_included = (F.col("op") != DELETE) & ~F.col("status").eqNullSafe(CANCELLED)
    net_changes = _aggregate_net_changes(
        changes, "closing_month", "order_month", is_included
    )
    running_window = Window.partitionBy("order_month").orderBy("closing_month")
    return net_changes.filter((F.col("orders") != 0) | (F.col("total") != 0)).select(
        "order_month",
        "closing_month",
        F.sum("orders").over(running_window).alias("order_count"),
        F.sum("total").over(running_window).cast(MONEY_TOTAL_TYPE).alias("total"),
        F.col("orders").alias("count_change"),
        F.col("total").alias("total_change"),
    )


def _aggregate_net_changes(
    changes: DataFrame, period_col: str, group_col: str, counts: Column
) -> DataFrame:
    """Sum ``orders`` and ``total`` deltas by period and group, for orders matching ``counts``."""
    state = F.when(counts, F.struct(group_col, "total"))
    transitions = transitions_from_changes(
        changes, "order_id", "change_id", period_col, state
    )
    signed_total = F.col("sign") * F.col("state.total")
    return transitions.groupBy(period_col, f"state.{group_col}").agg(
        F.sum("sign").alias("orders"), sum_or_zero(signed_total).alias("total")
    )


def order_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expand full-row change records into one row per changed field, with old and new values.

    All fields are treated as null before an order's first change and after a delete.
    """
    changes = read_table(spark, source_dir, "order_changes")
    old, new = F.col("old"), F.col("new")
    after_images = (
        changes.select("order_id", "change_id", "changed_at", "op", *AUDITED_FIELDS)
        .distinct()
        .withColumn("new", F.when(F.col("op") != DELETE, F.struct(*AUDITED_FIELDS)))
    )
    changes_by_order = build_ordered_groups(
        after_images, ["order_id"], ["change_id"], like=changes
    )
    field_diffs = [
        F.struct(
            F.lit(field).alias("field_name"),
            old[field].cast("string").alias("old_value"),
            new[field].cast("string").alias("new_value"),
        )
        for field in AUDITED_FIELDS
    ]
    return (
        changes_by_order.scan(old=lag(new))
        .rows.select(
            "change_id", "order_id", "changed_at", F.inline(F.array(*field_diffs))
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "change_id",
            "field_name",
            "order_id",
            "changed_at",
            "old_value",
            "new_value",
        )
    )
