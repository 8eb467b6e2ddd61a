"""Customer mart: one wide row per customer with recency, frequency and monetary (RFM) scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.money import MONEY_TOTAL_TYPE, sum_or_zero
from loadbay.operators.joins import join_dimension
from loadbay.operators.ordered import group_sum, build_ordered_groups, running_sum
from loadbay.operators.reshape import union_by_name
from loadbay.plans.current import CANCELLED, get_latest_customers, get_active_orders
from loadbay.sinks.outputs import load_full
from loadbay.sinks.workspace import materialise, new_scratch_path
from loadbay.sources.tables import read_table

SCORE_LEVELS = 5


def build_customer_mart(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write each customer's segment, order and event metrics, and RFM scores.

    Only active, non-cancelled orders with an order date are included. Each score is the customer's
    quintile (1 to 5) among all buyers. Ties share a score, and customers without orders get null.
    """
    target_dir = target_dir or new_scratch_path(spark, "customer-mart")
    orders = get_active_orders(read_table(spark, source_dir, "order_changes"))
    eligible_orders = orders.filter(
        F.isnotnull("order_date") & ~F.col("status").eqNullSafe(CANCELLED)
    )
    events = read_table(spark, source_dir, "event_feed")
    activity = union_by_name(
        [
            eligible_orders.select("customer_id", "order_date", "total"),
            events.select("customer_id", "event_id", "received_at").distinct(),
        ]
    )
    metrics = (
        activity.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("order_date").alias("order_count"),
            sum_or_zero("total").alias("spend"),
            F.max("order_date").alias("last_order_date"),
            F.count("event_id").alias("event_count"),
            F.max("received_at").alias("last_event_at"),
        )
    )
    snapshots = read_table(spark, source_dir, "customer_snapshots")
    segments = get_latest_customers(snapshots).select("customer_id", "segment")
    customers = segments.join(metrics, "customer_id", "full")
    customers = materialise(
        customers.fillna(0, ["order_count", "spend", "event_count"]), "mart"
    )
    return load_full(_with_scores(customers), f"{target_dir}/customer_mart")


def _with_scores(customers: DataFrame) -> DataFrame:
    """Add RFM scores, pre-aggregating buyers by value so ties and ranking don't overload a task."""
    measures = {
        "recency_score": F.unix_date("last_order_date"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend"),
    }
    is_buyer = F.col("order_count") > 0
    values = {
        name: F.when(is_buyer, value).cast(MONEY_TOTAL_TYPE)
        for name, value in measures.items()
    }
    unpivoted = (
        customers.filter(is_buyer)
        .withColumns(values)
        .unpivot([], list(values), "of", "value")
    )
    value_counts = materialise(
        unpivoted.groupBy("of", "value").count(), "buyers-by-value"
    )
    buyer_count = F.col("count")
    ranked = build_ordered_groups(value_counts, ["of"], ["value"])
    ranked = ranked.scan(
        up_to=running_sum(buyer_count), everyone=group_sum(buyer_count)
    ).rows
    bucket = F.call_function(
        "div", SCORE_LEVELS * (F.col("up_to") - buyer_count), F.col("everyone")
    )
    scores = materialise(ranked.withColumn("score", (1 + bucket).cast("int")), "scores")
    for name, value in values.items():
        score_lookup = scores.filter(F.col("of") == name).select(
            "value", F.col("score").alias(name)
        )
        customers = join_dimension(
            customers.withColumn("value", value), score_lookup, ["value"]
        ).drop("value")
    return customers
