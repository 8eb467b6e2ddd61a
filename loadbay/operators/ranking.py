"""Top-N and latest-record selection.

Spark pushes a filter on ``row_number`` down as a per-task limit before the shuffle.
Each task therefore shuffles only its top rows for a group, regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1. ``order_by`` must break all ties."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def top_n_overall(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows overall, ranked from 1 in ``place``, without a full sort."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``. Tied rows must be exact duplicates."""
    newest_first = [F.desc(column) for column in version_cols]
    return top_n_per_group(df, keys, newest_first, 1, "_age").drop("_age")
