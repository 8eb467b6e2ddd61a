"""Compaction of a table's small files and folders."""

import functools
import itertools
import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.reconcile import checksum_per_key, assert_reconciled
from loadbay.session import preferring
from loadbay.sinks.versioned import Partition, VersionedTable, partition_of

DEFAULT_FILE_BYTES = 128 * 1024 * 1024
FOLDER_COMPACTION_THRESHOLD = 4


def compact(
    table: VersionedTable, file_bytes: int = DEFAULT_FILE_BYTES
) -> set[Partition]:
    """Compact partitions that have too many files for their size, and return those partitions.

    Folders whose average file size is at least half of ``file_bytes`` are skipped. Files are
    coalesced to avoid a shuffle. The new files are committed only after verifying that each
    partition's row count and checksum are unchanged.
    """
    compacted_dfs, replaced_folders = {}, []
    for partition in table.partitions():
        sizes = table.folder_sizes(partition)
        small_folders = [
            name
            for name, (num_files, num_bytes) in sizes.items()
            if num_bytes < num_files * file_bytes / 2
        ]
        num_files, num_bytes = (
            sum(sizes[name][i] for name in small_folders) for i in (0, 1)
        )
        if (target_files := _target_file_count(num_bytes, file_bytes)) < num_files:
            compacted_dfs[partition] = table.read_folders(small_folders).coalesce(
                target_files
            )
            replaced_folders += small_folders
    if not compacted_dfs:
        return set()

    def compute_checksums(df: DataFrame) -> DataFrame:
        partition_col = (
            F.col(table.partition_by) if table.partition_by else F.lit("all")
        )
        return checksum_per_key(
            df.withColumn("_partition", partition_col), ["_partition"]
        )

    def validate_rewrite(rewritten_df: DataFrame) -> None:
        assert_reconciled(
            compute_checksums(table.read_folders(replaced_folders)),
            compute_checksums(rewritten_df),
            ["_partition"],
        )

    # Spark would otherwise run a union of single-partition inputs as a single task.
    with preferring(table.spark, {"spark.sql.unionOutputPartitioning": "false"}):
        output_df = functools.reduce(DataFrame.union, compacted_dfs.values())
        table.replace_folders(output_df, replaced_folders, check=validate_rewrite)
    table.purge_own_retired()
    return set(compacted_dfs)


def compact_small_folders(
    table: VersionedTable, transform: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Run size-tiered compaction on the partitions written by the last append.

    Folders are merged once ``FOLDER_COMPACTION_THRESHOLD`` of them are of similar size. This keeps
    the per-batch cost low: folder count and write amplification grow only logarithmically with the
    number of batches. ``transform`` may deduplicate, aggregate or sort the merged rows.
    """
    for partition in set(map(partition_of, table.last_added)):
        while tier := _find_tier_to_compact(table.folder_sizes(partition)):
            df = table.read_folders(tier)
            target_files = _target_file_count(sum(tier.values()), DEFAULT_FILE_BYTES)
            table.replace_folders(
                transform(df) if transform else df.coalesce(target_files), list(tier)
            )


def _find_tier_to_compact(sizes: dict[str, tuple[int, int]]) -> dict[str, int]:
    """Return bytes per folder for the smallest size tier due for compaction, or an empty dict."""
    folder_bytes = ((folder, num_bytes) for folder, (_, num_bytes) in sizes.items())
    groups = itertools.groupby(
        folder_bytes,
        lambda entry: int(math.log(entry[1] + 1, FOLDER_COMPACTION_THRESHOLD)),
    )
    tiers = (dict(group) for _, group in groups)
    return next(
        (tier for tier in tiers if len(tier) >= FOLDER_COMPACTION_THRESHOLD), {}
    )


def _target_file_count(total_bytes: int, file_bytes: int) -> int:
    return max(1, round(total_bytes / file_bytes))
