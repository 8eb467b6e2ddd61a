"""Union, pivot and unpivot helpers."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def pivot_counts(
    df: DataFrame, keys: Sequence[str], column: str, values: Sequence[str]
) -> DataFrame:
    """Count rows per key in ``<value>_count`` for each value, and the rest in ``other_count``.

    Conditional counts need one aggregation where ``pivot`` needs two, and give 0 for empty cells.
    """
    counts = [
        F.count_if(F.col(column) == value).alias(f"{value}_count") for value in values
    ]
    other_count = F.count("*") - F.count_if(F.col(column).isin(*values))
    return df.groupBy(*keys).agg(*counts, other_count.alias("other_count"))


def unpivot_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], data_type: str
) -> DataFrame:
    """Unpivot ``measures`` into ``measure`` and ``measure_value`` columns, keeping null values."""
    cast_df = df.select(
        *keys, *[F.col(measure).cast(data_type) for measure in measures]
    )
    return cast_df.unpivot(list(keys), list(measures), "measure", "measure_value")
