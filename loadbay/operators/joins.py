"""Joins that tolerate skewed keys."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.money import null_to_zero

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Size per row and per column in a join's hash table, excluding string data.
_BYTES_PER_ROW = 48
_BYTES_PER_COLUMN = 24


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    plain: bool = False,
) -> DataFrame:
    """Join a dimension's non-key columns to the facts. Null keys never match.

    Spark broadcasts the dimension if its measured size is small enough. Otherwise adaptive query
    execution splits a hot key across tasks, but only if both sides come directly from a shuffle and
    no downstream step relies on the join's partitioning. A plain join to a dimension that was just
    deduplicated or aggregated by the same key does not qualify. A null-safe join always does,
    because it partitions by its own derived expressions.

    If there is no ``condition``, ``plain`` selects a plain equi-join, which puts the keys first. It
    can reuse the facts' partitioning, and its hash table for a single integer key is much smaller.
    """
    if plain and condition is None:
        return fact_df.join(dimension_df, list(keys), how)
    non_null_df = dimension_df.filter(all_of([F.col(key).isNotNull() for key in keys]))
    return join_null_safe(fact_df, non_null_df, keys, how, condition)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a null-safe key match in ``other``, which should have unique keys."""
    return join_null_safe(df, other, keys, "left_semi")


def anti_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Return rows with no null-safe key match in ``other`` that satisfies ``condition``."""
    return join_null_safe(df, other, keys, "left_anti", condition)


def filter_to_batch_keys(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is in ``batch_df``, avoiding a shuffle if its keys can be broadcast."""
    keys_df = batch_df.select(*keys)
    keys_df = F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df.distinct()
    return semi_join(df, keys_df, keys)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame with a flat schema to check whether it is small enough to broadcast."""
    string_sizes = [
        null_to_zero(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(
        string_sizes, F.lit(_BYTES_PER_ROW + _BYTES_PER_COLUMN * len(df.columns))
    )
    return df.agg(null_to_zero(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Join on keys of the same name using null-safe equality, keeping one copy of each key."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    ]
    if condition is not None:
        conditions.append(condition)
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_keys), all_of(conditions), how
    )
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_keys.items()}
        )
    return joined_df.drop(*right_keys.values())


def all_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return functools.reduce(operator.and_, conditions)
