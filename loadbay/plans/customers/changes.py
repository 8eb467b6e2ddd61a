"""Change detection and forward fill across full customer snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.text import blank_to_null
from loadbay.operators.snapshots import snapshot_diff, with_next_snapshot
from loadbay.plans.current import deduplicate_customer_snapshots
from loadbay.sources.tables import read_table

COMPARED_FIELDS = (
    "name",
    "email",
    "phone",
    "postcode",
    "country_code",
    "segment",
    "balance_text",
    "signup_text",
    "opt_in_text",
)
FILLED_FIELDS = ("email", "phone", "segment")


def diff_customer_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive inserts, updates and deletes by comparing each snapshot with the previous one."""
    snapshots = read_table(spark, source_dir, "customer_snapshots")
    # Shift the dates before deduplicating so that the join can reuse the shuffles of both sides.
    shifted = (
        with_next_snapshot(snapshots, snapshots, "snapshot_date")
        .withColumn("snapshot_date", F.col("next_snapshot"))
        .filter(F.isnotnull("snapshot_date"))
    )
    old = deduplicate_customer_snapshots(shifted)
    new = deduplicate_customer_snapshots(snapshots)
    changes = snapshot_diff(old, new, ["customer_id", "snapshot_date"], COMPARED_FIELDS)
    return changes.select("snapshot_date", "customer_id", "change", "changed_columns")


def fill_forward_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward-fill blank emails, phones and segments with the customer's last non-blank value."""
    customers = deduplicate_customer_snapshots(
        read_table(spark, source_dir, "customer_snapshots")
    )
    # Each customer has one row per snapshot here, so the number of dates bounds the window size.
    window = (
        Window.partitionBy("customer_id")
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_known = {
        field: F.last(blank_to_null(field), ignorenulls=True).over(window)
        for field in FILLED_FIELDS
    }
    filled_flags = [
        (blank_to_null(field).isNull() & last_known[field].isNotNull())
        for field in FILLED_FIELDS
    ]
    return customers.select(
        "customer_id",
        "snapshot_date",
        *[last_known[field].alias(field) for field in FILLED_FIELDS],
        sum(flag.cast("int") for flag in filled_flags).alias("filled_fields"),
    )
