"""Keyed merge-on-read tables, where upsert cost is proportional to the batch size.

Keys updated together are rarely co-located, so copy-on-write would rewrite most of the table for
every batch. Instead, each batch is deduplicated and appended. Reads resolve multiple versions of
a key, and small folders are compacted every few batches.
"""

import itertools
from collections.abc import Callable, Mapping
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.joins import (
    fits_broadcast,
    semi_join,
    filter_to_batch_keys,
    anti_join,
)
from loadbay.sinks.compaction import compact_small_folders
from loadbay.sinks.versioned import Mark, VersionedTable

# Lookups group keys into blocks of 256 consecutive values, then merge the blocks into a few ranges.
_BLOCK_BITS = 8
_MAX_BLOCKS = 20_000
_MAX_RANGES = 64


class KeyedTable:
    """A merge-on-read table of the current rows for each ``key``.

    ``deduplicate`` selects the current rows. It must give the same result regardless of row order
    or how the rows are split into batches.
    """

    _write_options: ClassVar[Mapping[str, int]] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        deduplicate: Callable[[DataFrame], DataFrame],
    ):
        self.key = key
        self._resolve = deduplicate
        self._stored = VersionedTable(
            spark, path, schema, write_options=self._write_options
        )

    @property
    def version(self) -> int:
        """The table version, incremented on every commit."""
        return self._stored.version

    @property
    def mark(self) -> Mark:
        """The high-water mark that tracks load progress."""
        return self._stored.mark

    def has_reached(self, mark: Mark) -> bool:
        """Return whether the table's high-water mark is at or past ``mark``."""
        return self._stored.has_reached(mark)

    def leftover_folders(self) -> list[str]:
        """List stale folders from compaction or aborted writes, for the table's owner to delete."""
        return self._stored.leftover_folders()

    def upsert(self, df: DataFrame, mark: Mark = None) -> None:
        """Merge the rows into the table. This operation is idempotent."""
        self._stored.purge_own_retired()
        self._stored.append(
            self._for_storage(df.select(*self._stored.schema.names)), mark
        )
        compact_small_folders(self._stored, self._for_storage)

    def read(self) -> DataFrame:
        """Read the current rows.

        The largest folder is not shuffled if the keys of the other folders can be broadcast.
        """
        folders = list(self._stored.folder_sizes(None))
        base_df, delta_df = map(self._stored.read_folders, (folders[-1:], folders[:-1]))
        if len(folders) < 2:
            return base_df
        if not fits_broadcast(delta_df.select(self.key)):
            return self._resolved(base_df.union(delta_df))
        delta_keys_df = F.broadcast(delta_df.select(self.key))
        affected_df = semi_join(base_df, delta_keys_df, [self.key]).union(delta_df)
        return anti_join(base_df, delta_keys_df, [self.key]).union(
            self._resolved(affected_df)
        )

    def _resolved(self, df: DataFrame) -> DataFrame:
        return self._resolve(df).select(*self._stored.schema.names)

    def _for_storage(self, df: DataFrame) -> DataFrame:
        return self._resolved(df)


class SortedKeyedTable(KeyedTable):
    """A table with folders sorted by a non-null integer key, so lookups read few Parquet pages."""

    _write_options = {"parquet.page.row.count.limit": 1_000}

    def read_keys(self, batch_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in ``batch_df``, which should be cheap to scan."""
        stored_df = self._stored.read()
        if not self.version:
            return stored_df
        return self._resolved(
            filter_to_batch_keys(
                stored_df.filter(self._near(batch_df)), batch_df, [self.key]
            )
        )

    def _for_storage(self, df: DataFrame) -> DataFrame:
        return self._resolved(df).orderBy(self.key)

    def _near(self, batch_df: DataFrame) -> Column:
        """Build a filter of literal ranges covering the batch's keys, for predicate pushdown."""
        block_rows = (
            batch_df.select(F.shiftright(self.key, _BLOCK_BITS))
            .distinct()
            .take(_MAX_BLOCKS)
        )
        if len(block_rows) in (0, _MAX_BLOCKS):
            return F.lit(bool(block_rows))
        blocks = sorted(row[0] for row in block_rows)
        gaps = [
            (low, high) for low, high in itertools.pairwise(blocks) if high - low > 1
        ]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        bounds = [
            blocks[0],
            *itertools.chain.from_iterable(sorted(widest_gaps)),
            blocks[-1],
        ]
        block_size = 1 << _BLOCK_BITS
        ranges = [
            f"{self.key} >= {first * block_size}L AND {self.key} <= {(last + 1) * block_size - 1}L"
            for first, last in zip(bounds[::2], bounds[1::2])
        ]
        return F.expr(" OR ".join(ranges))
