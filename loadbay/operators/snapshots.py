"""Change detection and history from full snapshots. Inputs have one row per key and snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.text import concat_matching_names


def snapshot_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return each snapshot date with its ``next_snapshot``, which is null for the latest."""
    dates = df.agg(F.sort_array(F.collect_set(date_col)).alias("dates"))
    indexed = dates.select("dates", F.posexplode("dates").alias("index", date_col))
    return indexed.select(
        date_col, F.get("dates", F.col("index") + 1).alias("next_snapshot")
    )


def with_next_snapshot(df: DataFrame, snapshots: DataFrame, date_col: str) -> DataFrame:
    """Add ``next_snapshot``, the date in ``snapshots`` that follows each row's snapshot date."""
    # Safe to broadcast: the calendar has at most one small row per day, whatever the snapshot size.
    return df.join(
        F.broadcast(snapshot_calendar(snapshots, date_col)), date_col, "left"
    )


def snapshot_diff(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return each key's ``change`` (insert, update, delete or same) and any ``changed_columns``."""
    joined = old.select(*keys, F.struct(*compare_cols).alias("old")).join(
        new.select(*keys, F.struct(*compare_cols).alias("new")), list(keys), "full"
    )
    before, after = F.col("old"), F.col("new")
    changed_cols = concat_matching_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in compare_cols}
    )
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .when(F.isnotnull("changed_columns"), "update")
        .otherwise("same")
    )
    in_both = before.isNotNull() & after.isNotNull()
    return joined.withColumn("changed_columns", F.when(in_both, changed_cols)).select(
        *keys, change_type.alias("change"), "changed_columns"
    )


def merge_periods(
    periods: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge a key's contiguous periods with equal ``tracked_cols`` values into numbered versions.

    Periods are half-open [``valid_from``, ``valid_to``) and must not overlap; a null ``valid_to``
    is open-ended. A key thus has at most one period per snapshot date, which bounds its window.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    previous_end = F.lag(F.struct(F.col("valid_to").alias("at"), *tracked_cols)).over(
        window
    )
    extends_previous = previous_end.eqNullSafe(
        F.struct(F.col("valid_from").alias("at"), *tracked_cols)
    )
    return (
        periods.withColumn("_opens", ~extends_previous)
        .withColumn("version_no", F.count_if("_opens").over(window))
        .groupBy(key, "version_no", *tracked_cols)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )
