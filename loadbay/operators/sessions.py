"""Batch sessionisation over a full event history."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.ordered import (
    last_non_null,
    build_ordered_groups,
    row_number,
    lag,
    running_sum,
)


def sessionise(
    events: DataFrame, user_col: str, time_col: str, id_col: str, gap: timedelta
) -> DataFrame:
    """Assign ``session_no``, ``session_start`` and ``event_no`` to each distinct event.

    A new session starts when a user is inactive for longer than ``gap``. Neither a user's events
    nor a single session has to fit in one task.
    """
    events = events.select(id_col, user_col, time_col)
    is_new_session = F.coalesce(
        F.col(time_col) - F.col("_previous_time") > F.lit(gap), F.lit(True)
    )
    groups = (
        build_ordered_groups(
            events.distinct(), [user_col], [time_col, id_col], like=events
        )
        .scan(_position=row_number(), _previous_time=lag(F.col(time_col)))
        .scan(
            session_no=running_sum(is_new_session.cast("int")),
            _opener=last_non_null(
                F.when(is_new_session, F.struct(time_col, "_position"))
            ),
        )
    )
    return groups.rows.select(
        *events.columns,
        "session_no",
        F.col("_opener")[time_col].alias("session_start"),
        (F.col("_position") - F.col("_opener._position") + 1).alias("event_no"),
    )
