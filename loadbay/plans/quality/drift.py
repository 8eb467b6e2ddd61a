"""Detect source data drift that passes validation: new text formats and distribution shifts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.dates import truncate_to_date, truncate_to_month
from loadbay.functions.text import text_pattern
from loadbay.sinks.workspace import materialise
from loadbay.sources.tables import read_table

PATTERNED_FIELDS = ["phone", "postcode", "balance_text", "signup_text", "opt_in_text"]
# Products are bucketed by ID modulo this value. A prime avoids skew when IDs have a fixed stride.
PRODUCT_BUCKETS = 61

_BASIS_POINTS = 10_000
_COUNT_DECIMAL_TYPE = "decimal(16,0)"


def profile_text_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the format patterns, such as ``99.99.9999``, of customer snapshot text fields.

    A pattern with a recent ``first_seen`` may not be supported by the parsers yet.
    """
    snapshots = read_table(spark, source_dir, "customer_snapshots")
    unpivoted = snapshots.unpivot(
        "snapshot_date", PATTERNED_FIELDS, "column_name", "value"
    )
    return unpivoted.groupBy("column_name", text_pattern("value").alias("pattern")).agg(
        F.count("*").alias("row_count"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )


def measure_line_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift for each column of the order line feed.

    ``shift_bp`` is the total variation distance in basis points: the share of rows that would have
    to change for the two distributions to match. Quantities, amounts and ship dates (as days after
    arrival) use power-of-two buckets. Products use ``PRODUCT_BUCKETS`` buckets. ``most_shifted`` is
    the value or bucket whose share changed most; ranges are labelled by their bound closest to 0.
    """
    buckets = {
        "product_id": F.pmod("product_id", F.lit(PRODUCT_BUCKETS)),
        "quantity": _truncate_to_power_of_two(F.col("quantity")),
        "amount": _truncate_to_power_of_two(F.col("amount")),
        "discount": F.col("discount"),
        "tax": F.col("tax"),
        "return_flag": F.col("return_flag"),
        "ship_date": _truncate_to_power_of_two(
            F.datediff("ship_date", truncate_to_date("arrived_at"))
        ),
    }
    bucket_counts = (
        read_table(spark, source_dir, "order_lines")
        .withColumns({name: bucket.cast("string") for name, bucket in buckets.items()})
        .unpivot(
            truncate_to_month("arrived_at").alias("month"),
            list(buckets),
            "column_name",
            "bucket",
        )
        .groupBy("column_name", "month", "bucket")
        .count()
    )
    group_keys = ["column_name", "arrival_month"]
    paired_counts = materialise(
        _with_previous_month_counts(bucket_counts), "bucket-counts"
    )
    monthly_totals = paired_counts.groupBy(group_keys).agg(
        F.sum("now").alias("row_count"), F.sum("before").alias("previous_row_count")
    )
    current_count, previous_count, current_total, previous_total = (
        F.col(name).cast(_COUNT_DECIMAL_TYPE)
        for name in ("now", "before", "row_count", "previous_row_count")
    )
    scaled_diff = F.abs(current_count * previous_total - previous_count * current_total)
    shift_bp = F.call_function(
        "div", F.sum(scaled_diff) * _BASIS_POINTS, current_total * previous_total * 2
    )
    return (
        paired_counts.join(
            monthly_totals.filter((current_total > 0) & (previous_total > 0)),
            group_keys,
        )
        .groupBy(monthly_totals.columns)
        .agg(
            shift_bp.alias("shift_bp"),
            F.max(F.struct(scaled_diff, "bucket")).bucket.alias("most_shifted"),
        )
    )


def _with_previous_month_counts(bucket_counts: DataFrame) -> DataFrame:
    """Return each bucket's current (``now``) and previous (``before``) monthly count, 0 if absent."""
    exploded = bucket_counts.withColumn("months_on", F.explode(F.lit([0, 1])))
    return exploded.groupBy(
        "column_name",
        F.add_months("month", "months_on").alias("arrival_month"),
        "bucket",
    ).agg(
        F.sum(F.col("count") * (1 - F.col("months_on"))).alias("now"),
        F.sum(F.col("count") * F.col("months_on")).alias("before"),
    )


def _truncate_to_power_of_two(value: Column) -> Column:
    """Round towards zero to a power of two, or to 0 if the magnitude is below 1."""
    integer_part = value.cast("bigint")
    power = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(F.abs(integer_part))) - 1
    )
    return F.signum(integer_part).cast("bigint") * power
