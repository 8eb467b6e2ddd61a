"""Feed volume and latency checks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.dates import (
    truncate_to_date,
    interval_to_microseconds,
    truncate_to_month,
)
from loadbay.operators.calendar import daily_counts
from loadbay.operators.percentiles import (
    cumulative_distribution,
    nearest_rank_percentile,
)
from loadbay.operators.reshape import union_by_name
from loadbay.sources.schemas import ARRIVAL_COLUMNS, ID_COLUMNS
from loadbay.sources.tables import read_table

# Source timestamp column for each feed that has one.
_SOURCE_TIME_COLUMNS = {
    "event_feed": "event_ts",
    "order_changes": "changed_at",
    "order_lines": "updated_at",
}
BASELINE_DAYS = 7
ALERT_FACTOR = 2
LATENESS_THRESHOLD = timedelta(hours=2)


def feed_volume_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag days when a feed's row count is under half or over twice its prior week's daily mean."""
    arrivals = union_by_name(
        read_table(spark, source_dir, feed).select(
            F.lit(feed).alias("feed"),
            truncate_to_date(arrival_col).alias("arrival_date"),
        )
        for feed, arrival_col in ARRIVAL_COLUMNS.items()
    )
    feed_window = Window.partitionBy("feed").orderBy("arrival_date")
    prior_week_rows = F.sum("row_count").over(
        feed_window.rowsBetween(-BASELINE_DAYS, -1)
    )
    has_baseline = F.row_number().over(feed_window) > BASELINE_DAYS
    weekly_rate = F.col("row_count") * BASELINE_DAYS
    baseline = F.col("prior_week_rows")
    volume_status = (
        F.when(baseline.isNull(), "no_baseline")
        .when(weekly_rate * ALERT_FACTOR < baseline, "low")
        .when(weekly_rate > baseline * ALERT_FACTOR, "high")
        .otherwise("normal")
    )
    return (
        daily_counts(arrivals, ["feed"], "arrival_date", "row_count")
        .withColumn("prior_week_rows", F.when(has_baseline, prior_week_rows))
        .withColumn("verdict", volume_status)
    )


def feed_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly arrival lag statistics for each feed, with exact percentiles."""
    lags = union_by_name(
        _compute_arrival_lags(read_table(spark, source_dir, feed), feed)
        for feed in _SOURCE_TIME_COLUMNS
    )
    group_keys = ["feed", "arrival_month"]
    is_late = F.col("lag") > interval_to_microseconds(F.lit(LATENESS_THRESHOLD))
    lags_by_month = cumulative_distribution(lags, group_keys, "lag").groupBy(
        *group_keys
    )
    return lags_by_month.agg(
        F.sum("frequency").alias("row_count"),
        nearest_rank_percentile("lag", 50).alias("median_lag_us"),
        nearest_rank_percentile("lag", 99).alias("p99_lag_us"),
        F.max("lag").alias("max_lag_us"),
        F.sum(F.when(is_late, F.col("frequency")).otherwise(0)).alias("late_count"),
    )


def _compute_arrival_lags(df: DataFrame, feed: str) -> DataFrame:
    arrival_col = ARRIVAL_COLUMNS[feed]
    source_time_col = _SOURCE_TIME_COLUMNS[feed]
    timestamps = df.select(ID_COLUMNS[feed], source_time_col, arrival_col).filter(
        F.isnotnull(source_time_col)
    )
    return timestamps.distinct().select(
        F.lit(feed).alias("feed"),
        truncate_to_month(arrival_col).alias("arrival_month"),
        interval_to_microseconds(F.col(arrival_col) - F.col(source_time_col)).alias(
            "lag"
        ),
    )
