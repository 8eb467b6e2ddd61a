"""Date ranges and gap-filled daily series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.money import null_to_zero


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or none if either is null."""
    return F.explode(F.sequence(start, end))


def daily_counts(
    df: DataFrame, keys: Sequence[str], date_col: str, count_col: str
) -> DataFrame:
    """Count rows per key and day, zero-filling gaps between each key's first and last day."""
    counts_df = (
        df.filter(F.col(date_col).isNotNull())
        .groupBy(*keys, date_col)
        .agg(F.count("*").alias(count_col))
    )
    # Referencing the count keeps both uses of the aggregate identical, so Spark scans only once.
    active_day = F.when(F.col(count_col) > 0, F.col(date_col))
    ranges_df = counts_df.groupBy(*keys).agg(
        F.min(active_day).alias("first"), F.max(active_day).alias("last")
    )
    dates_df = ranges_df.select(
        *keys, explode_date_range(F.col("first"), F.col("last")).alias(date_col)
    )
    return dates_df.join(counts_df, [*keys, date_col], "left").withColumn(
        count_col, null_to_zero(count_col)
    )
