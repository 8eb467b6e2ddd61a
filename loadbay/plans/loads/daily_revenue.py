"""Daily revenue aggregate table that can be refreshed for any date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.dates import truncate_to_month
from loadbay.functions.money import REVENUE_TOTAL_TYPE, apply_discount, sum_or_zero
from loadbay.plans.current import current_lines
from loadbay.sinks.versioned import VersionedTable
from loadbay.sinks.workspace import new_scratch_path
from loadbay.sources.increments import extract_between
from loadbay.sources.tables import read_table

_DAILY_REVENUE_SCHEMA = """
    ship_date date, line_count bigint, order_count bigint, revenue decimal(38,4), ship_month date
"""


def refresh_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    first_day: date = date(2024, 5, 1),
    last_day: date = date(2024, 6, 30),
    first_built: date = date(2024, 5, 3),
) -> DataFrame:
    """Recompute revenue per ship date for one date range, leaving other dates unchanged.

    If the table does not exist yet, it is initialised from the source as of ``first_built``.
    """
    table = daily_revenue_table(
        spark, target_dir or new_scratch_path(spark, "daily-revenue")
    )
    lines = read_table(spark, source_dir, "order_lines")
    if not table.version:
        initial_lines = current_lines(
            extract_between(lines, "arrived_at", None, first_built)
        )
        table.overwrite(
            _aggregate_daily_revenue(initial_lines.filter(F.isnotnull("ship_date")))
        )
    refresh_period(table, lines, first_day, last_day)
    is_refreshed = F.col("ship_date").between(first_day, last_day)
    return table.read().drop("ship_month").withColumn("refreshed", is_refreshed)


def daily_revenue_table(spark: SparkSession, target_dir: str) -> VersionedTable:
    """Return the revenue table, with one row per ship date, partitioned by month."""
    return VersionedTable(
        spark, f"{target_dir}/daily_revenue", _DAILY_REVENUE_SCHEMA, "ship_month"
    )


def refresh_period(
    table: VersionedTable, lines: DataFrame, first_day: date, last_day: date
) -> None:
    """Update, insert or delete the daily rows from ``first_day`` to ``last_day`` inclusive."""
    in_period = F.col("ship_date").between(first_day, last_day)
    # Only a newer version can supersede one that ships in the period, so skip older versions.
    min_version_id = lines.filter(in_period).select(F.min("version_id")).scalar()
    period_lines = current_lines(
        lines.filter(F.col("version_id") >= min_version_id)
    ).filter(in_period)
    months = _months_in_range(first_day, last_day)
    replacement_rows = (
        table.read(months)
        .filter(~in_period)
        .unionByName(_aggregate_daily_revenue(period_lines))
    )
    table.replace_partitions(replacement_rows, months)


def _aggregate_daily_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy("ship_date").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        sum_or_zero(
            apply_discount(F.col("amount"), "discount"), REVENUE_TOTAL_TYPE
        ).alias("revenue"),
        truncate_to_month("ship_date").alias("ship_month"),
    )


def _months_in_range(first_day: date, last_day: date) -> list[str]:
    first_month, last_month = (
        day.year * 12 + day.month - 1 for day in (first_day, last_day)
    )
    return [
        str(date(month // 12, month % 12 + 1, 1))
        for month in range(first_month, last_month + 1)
    ]
