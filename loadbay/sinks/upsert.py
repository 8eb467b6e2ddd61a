"""Upserts into a partitioned table that rewrite only the affected partitions.

If a batch's keys are small enough to broadcast, the table is scanned without being shuffled.
Larger batches fall back to a shuffle join.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import (
    fits_broadcast,
    join_null_safe,
    filter_to_batch_keys,
    anti_join,
)
from loadbay.sinks.versioned import Mark, Partition, VersionedTable, partitions_in
from loadbay.sinks.workspace import cached


def upsert(
    table: VersionedTable,
    rows: DataFrame,
    keys: Sequence[str],
    version_col: str,
    mark: Mark = None,
) -> set[Partition]:
    """Upsert the rows that are new or have a higher ``version_col`` than the stored row.

    ``rows`` must be unique by key. A row may move between partitions. Return the partitions that
    lost or gained a row.
    """
    with paired_with_stored(table, rows, keys, [version_col]) as joined_df:
        return upsert_pairs(
            table, joined_df.filter(is_newer_than_stored(version_col)), keys, mark
        )


@contextmanager
def paired_with_stored(
    table: VersionedTable, rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> Iterator[DataFrame]:
    """Left join ``rows`` to the table, adding the matching row as a ``stored`` struct, or null.

    ``rows`` must be unique by key. Only the keys, the partition column and ``columns`` are read
    from the table.
    """
    stored_struct = F.struct(table.partition_by, *columns).alias("stored")
    stored_df = table.read().select(*keys, stored_struct)
    if not table.partitions():
        yield join_null_safe(rows, stored_df, keys, "left")
        return
    with cached(rows):
        stored_df = filter_to_batch_keys(stored_df, rows, keys)
        with cached(join_null_safe(rows, stored_df, keys, "left")) as joined_df:
            yield joined_df


def is_newer_than_stored(version_col: str) -> Column:
    """Build a filter for ``paired_with_stored`` rows that are new or newer than the stored row."""
    return F.isnull("stored") | (F.col(version_col) > F.col("stored")[version_col])


def upsert_pairs(
    table: VersionedTable, joined_df: DataFrame, keys: Sequence[str], mark: Mark = None
) -> set[Partition]:
    """Upsert rows from ``paired_with_stored`` and return the affected partitions."""
    partition_col = table.partition_by
    incoming_df = table.arranged(joined_df)
    if not table.partitions():
        table.append(incoming_df, mark)
        return table.partitions()
    matched_df = joined_df.filter(F.isnotnull("stored"))
    affected_partitions = partitions_in(
        joined_df.select(partition_col).union(
            matched_df.select(f"stored.{partition_col}")
        ),
        partition_col,
    )
    if affected_partitions or mark is not None:
        unchanged_df = read_partitions_excluding(
            table, affected_partitions, matched_df.select(*keys), keys
        )
        table.replace_partitions(
            unchanged_df.unionByName(incoming_df), affected_partitions, mark
        )
    return affected_partitions


def read_partitions_excluding(
    table: VersionedTable,
    partitions: Collection[Partition],
    excluded_df: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Read the partitions' rows that have no match in ``excluded_df``, ready to be written back."""
    stored_df = table.read(partitions)
    if fits_broadcast(excluded_df):
        return anti_join(stored_df, F.broadcast(excluded_df), keys, condition)
    return table.arranged(anti_join(stored_df, excluded_df, keys, condition))
