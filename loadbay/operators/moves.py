"""Point-in-time totals from a change log, using state transitions to avoid a row per key and period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.operators.ranking import latest_per_key


def transitions_from_changes(
    changes_df: DataFrame, key: str, version: str, period: str, state: Column
) -> DataFrame:
    """Return a row for each ``state`` that a key enters (``sign`` 1) or leaves (-1) in a ``period``.

    A key's period-end state comes from its highest ``version`` so far; null means no state.
    The cumulative sum of the signed rows gives each period's closing balance.
    """
    # Only one change per key and period is kept, so the period count bounds each window partition.
    period_window = Window.partitionBy(key).orderBy(period)
    snapshots_df = (
        latest_per_key(changes_df, [key, period], [version])
        .withColumn("_highest", F.max(version).over(period_window))
        .filter(F.col(version) == F.col("_highest"))
    )
    return transitions_from_snapshots(snapshots_df, key, period, state)


def transitions_from_snapshots(
    snapshots_df: DataFrame, key: str, period: str, state: Column
) -> DataFrame:
    """Return signed state transitions from snapshots of each key at the end of a ``period``."""
    prev_state = F.lag(state).over(Window.partitionBy(key).orderBy(period))
    state_pairs_df = snapshots_df.select(
        period, state.alias("entered"), prev_state.alias("left")
    )
    signed_states = F.create_map(F.lit(1), "entered", F.lit(-1), "left")
    transitions_df = state_pairs_df.select(
        period, F.explode(signed_states).alias("sign", "state")
    )
    return transitions_df.filter(F.isnotnull("state"))
