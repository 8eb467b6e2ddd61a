"""Time-based incremental extraction. Open feeds with ``read_feed`` to avoid scanning their history.

A high-water mark is the latest date or timestamp loaded. It is stored as a string to avoid time
zone conversion. Each extract is bounded by its new mark, so the two stay consistent even if the
source grows.
"""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def extract_between(
    df: DataFrame, column: str, start: date | None, end: date | None
) -> DataFrame:
    """Return the rows with ``column`` in ``[start, end)``. ``None`` leaves that side unbounded."""
    if start is not None:
        df = df.filter(F.col(column) >= _bound_literal(df, column, start))
    if end is not None:
        df = df.filter(F.col(column) < _bound_literal(df, column, end))
    return df


def extract_since(
    df: DataFrame, column: str, mark: str | None
) -> tuple[DataFrame, str | None]:
    """Return the rows after ``mark`` and the new high-water mark (``None`` if no rows are new)."""
    return next(batches_since(df, column, mark), (df.limit(0), None))


def batches_since(
    df: DataFrame, column: str, mark: str | None, cutoffs: Sequence[date] = ()
) -> Iterator[tuple[DataFrame, str]]:
    """Yield non-empty batches of the rows after ``mark``, each with its new high-water mark.

    Each of ``cutoffs`` is an exclusive upper bound for a batch.
    """
    time_col = F.col(column)
    times_before_cutoffs = [
        F.when(time_col < _bound_literal(df, column, cutoff), time_col)
        for cutoff in sorted(cutoffs)
    ]
    max_times = [
        F.max(expr).cast("string") for expr in (*times_before_cutoffs, time_col)
    ]
    for new_mark in extract_after(df, column, mark).agg(*max_times).first():
        if new_mark not in (None, mark):
            is_in_batch = time_col <= _bound_literal(df, column, new_mark)
            yield extract_after(df, column, mark).filter(is_in_batch), new_mark
            mark = new_mark


def extract_after(df: DataFrame, column: str, mark: str | None) -> DataFrame:
    """Return the rows after ``mark``, or all rows if ``mark`` is ``None``."""
    return (
        df
        if mark is None
        else df.filter(F.col(column) > _bound_literal(df, column, mark))
    )


def _bound_literal(df: DataFrame, column: str, value: date | str) -> Column:
    return F.lit(str(value)).cast(df.schema[column].dataType)
