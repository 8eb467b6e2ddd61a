"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
counts each value first, then accumulates the counts with a sliced window function.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.ordered import group_sum, build_ordered_groups, running_sum
from loadbay.sinks.workspace import materialise


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key and value, with its ``frequency``, ``cumulative`` count and ``total``."""
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    frequency = F.col("frequency")
    groups = build_ordered_groups(
        materialise(counts_df, "frequencies"), keys, [value_col]
    )
    return groups.scan(
        cumulative=running_sum(frequency), total=group_sum(frequency)
    ).rows


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a ``cumulative_distribution`` to the value at rank ``ceil(total * percent / 100)``."""
    return F.min(
        F.when(F.col("cumulative") * 100 >= F.col("total") * percent, F.col(value_col))
    )
