"""Periodic snapshot of outstanding customer balances."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.dates import truncate_to_month
from loadbay.functions.money import MONEY_TOTAL_TYPE, null_to_zero, sum_or_zero
from loadbay.operators.moves import transitions_from_snapshots, transitions_from_changes
from loadbay.operators.reshape import union_by_name
from loadbay.plans.current import DELETE, amount_due, parse_valid_payments
from loadbay.sinks.workspace import materialise
from loadbay.sources.tables import read_table

_MONTHLY_SUM_TYPE = "decimal(32,2)"


def monthly_customer_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's balance for every month since their first booking.

    Records are booked in their arrival month, so late-arriving data never alters a closed month:
    cancellations, deletes and corrections are booked as deltas. Payments are attributed to their
    order's last known customer, or deferred until it has one. Balances are forward-filled through
    months without activity, up to the last booked month in the dataset.
    """
    changes = read_table(spark, source_dir, "order_changes")
    payments = parse_valid_payments(read_table(spark, source_dir, "payment_messages"))
    deltas = materialise(
        _monthly_customer_deltas(_monthly_order_balances(changes, payments)), "bookings"
    )
    # One row per customer and month, so window partition size is bounded by the number of months.
    customer_window = Window.partitionBy("customer_id").orderBy("booked_in")
    last_month = deltas.select(F.max("booked_in")).scalar()
    balances = deltas.withColumns(
        {
            "balance": F.sum(F.col("ordered") - F.col("paid")).over(customer_window),
            "until": F.add_months(F.lead("booked_in").over(customer_window), -1),
        }
    ).withColumn("until", F.coalesce("until", last_month))
    exploded_months = F.explode(
        F.sequence("booked_in", "until", F.make_ym_interval(months=F.lit(1)))
    )
    is_booking_month = F.col("month") == F.col("booked_in")
    return balances.withColumn("month", exploded_months).select(
        "customer_id",
        "month",
        null_to_zero(F.when(is_booking_month, F.col("ordered")))
        .cast(MONEY_TOTAL_TYPE)
        .alias("ordered"),
        null_to_zero(F.when(is_booking_month, F.col("paid")))
        .cast(MONEY_TOTAL_TYPE)
        .alias("paid"),
        F.col("balance").cast(MONEY_TOTAL_TYPE),
    )


def _monthly_order_balances(changes: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order's month-end customer, ``ordered`` and ``paid`` for months with activity."""
    due = F.when(F.col("op") != DELETE, amount_due()).alias("due")
    versioned_customer = F.when(
        F.isnotnull("customer_id"), F.struct("change_id", "customer_id")
    )
    order_updates = changes.select(
        "order_id",
        truncate_to_month("arrived_at").alias("booked_in"),
        F.struct("change_id", due).alias("charge"),
        versioned_customer.alias("owner"),
    )
    booked_payments = payments.withColumn("booked_in", truncate_to_month("received_at"))
    state = F.struct("order_id", "amount")
    payment_deltas = transitions_from_changes(
        booked_payments, "payment_ref", "message_id", "booked_in", state
    ).select("state.order_id", "booked_in", _signed_amount("amount").alias("paid"))
    monthly_activity = union_by_name([order_updates, payment_deltas]).groupBy(
        "order_id", "booked_in"
    )
    # One row per order and month, so window partition size is bounded by the number of months.
    order_window = Window.partitionBy("order_id").orderBy("booked_in")
    return monthly_activity.agg(
        F.max(F.max("owner")).over(order_window)["customer_id"].alias("customer_id"),
        F.max(F.max("charge")).over(order_window)["due"].alias("ordered"),
        F.sum(F.sum("paid")).over(order_window).cast(_MONTHLY_SUM_TYPE).alias("paid"),
    )


def _monthly_customer_deltas(order_balances: DataFrame) -> DataFrame:
    """Return the monthly change in each customer's ``ordered`` and ``paid`` amounts."""
    state = F.when(
        F.isnotnull("customer_id"), F.struct("customer_id", "ordered", "paid")
    )
    transitions = transitions_from_snapshots(
        order_balances, "order_id", "booked_in", state
    )
    return transitions.groupBy("state.customer_id", "booked_in").agg(
        *[
            sum_or_zero(_signed_amount(name), _MONTHLY_SUM_TYPE).alias(name)
            for name in ("ordered", "paid")
        ]
    )


def _signed_amount(field_name: str) -> Column:
    return F.col("state")[field_name] * F.col("sign").cast("tinyint")
