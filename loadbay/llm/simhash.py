"""Near-duplicate detection with SimHash (Charikar, 2002) and pivot-based pruning.

By the triangle inequality, if two fingerprints are at Hamming distance d, their distances to any
pivot differ by at most d. A table of distances to many pivots therefore prunes nearly every pair,
and only the remaining candidates are compared. Fingerprints are first deduplicated and assigned to
task-sized buckets (cells) such that every near-duplicate pair shares one, so no match is missed.
"""

import functools
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.columns import (
    evaluate_once,
    text_or_empty,
    temp_column_name,
    expand_struct,
    split_words,
)
from loadbay.operators.components import connected_components
from loadbay.operators.joins import fits_broadcast, join_dimension, semi_join, anti_join
from loadbay.operators.ranking import top_n_per_group
from loadbay.sinks.workspace import materialise, materialise_with_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_ROWS = 4_096
NUM_PIVOTS = 32
# Above this distance, the bands that near duplicates must share are too narrow to split a bucket.
MAX_SUPPORTED_DISTANCE = 7

_BLOCK_ROWS = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its minimum id. Null and blank texts have fingerprint 0 and are linked like
    any other. Duplicate rows are preserved. A component's id is null only if all its ids are null.
    ``cell_rows`` limits the size of a task's pivot table and does not affect the result.
    """
    grouped = _with_canonical_keys(docs, shingle_words, max_distance, cell_rows)
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Keep one unchanged row with the minimum id per group from ``find_near_duplicate_groups``.

    The texts are shuffled only if the keys of the dropped rows are too large to broadcast.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    grouped = _with_canonical_keys(docs, shingle_words, max_distance, cell_rows)
    is_canonical = F.col("row_key") == F.col("leader")
    key_counts = grouped.groupBy(
        F.col("row_key").alias(key_col), is_canonical.alias("stays")
    ).count()
    duplicate_keys = key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    duplicate_keys, num_repeated_canonical = materialise_with_count(
        duplicate_keys, "copies", F.col("stays")
    )
    can_broadcast = fits_broadcast(duplicate_keys.select(f"{key_col}.*"))
    duplicate_keys = F.broadcast(duplicate_keys) if can_broadcast else duplicate_keys

    keyed = docs.withColumn(key_col, _row_key())
    deduplicated = anti_join(keyed, duplicate_keys.select(key_col), [key_col])
    if num_repeated_canonical:
        canonical_copies = semi_join(
            keyed, duplicate_keys.filter("stays").select(key_col), [key_col]
        )
        first_copies = top_n_per_group(
            canonical_copies, [key_col], [F.to_json(F.struct("*"))], 1, rank_col
        )
        deduplicated = deduplicated.union(first_copies.drop(rank_col))
    return deduplicated.drop(key_col)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``: the bits set in over half of the XXH64 hashes of a text's shingles.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            shingle = [F.get(words, start + offset) for offset in range(shingle_words)]
            return F.xxhash64(F.concat_ws(" ", *shingle))

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        return F.when(
            F.size(words) > 0, F.transform(starts, hash_shingle_at)
        ).otherwise(F.array())

    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    hashes_col = temp_column_name()
    shingled = expand_struct(
        docs,
        F.struct(
            evaluate_once(split_words(lowercased), hash_shingles).alias(hashes_col)
        ),
    )
    majority_udf = F.arrow_udf(_majority_bits, "bigint")
    return shingled.withColumn("fingerprint", majority_udf(hashes_col)).drop(hashes_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return edges that span each near-duplicate component of distinct ``fingerprint`` values.

    A bucket emits at most one edge per member, regardless of how many of its pairs match.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE or cell_rows < 64:
        raise ValueError(
            f"need a distance of 0 to {MAX_SUPPORTED_DISTANCE} and cells of 64 or more"
        )

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        values = np.sort(bucket["fingerprint"].to_numpy())
        roots = values[_find_component_roots(values.view(np.uint64), max_distance)]
        return pa.table(
            {"one": values[roots != values], "other": roots[roots != values]}
        )

    buckets = _assign_buckets(fingerprints, max_distance, cell_rows).groupBy("cell")
    return buckets.applyInArrow(find_bucket_edges, "one bigint, other bigint")


class PivotTable:
    """An index of Hamming distances from fingerprints to a fixed set of random pivots."""

    def __init__(self, fingerprints: np.ndarray, max_distance: int):
        pivots = np.random.default_rng(0).integers(
            2**64, size=(NUM_PIVOTS, 1), dtype=np.uint64
        )
        self._distances = np.bitwise_count(pivots ^ fingerprints).astype(np.int8)
        # For each pivot and distance d, a bitmap of the rows at distance d +/- max_distance.
        deltas = np.abs(
            self._distances[:, None, :] - np.arange(65, dtype=np.int8)[:, None]
        )
        self._near = np.packbits(deltas <= max_distance, axis=2)

    def survivors(self, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs (row in ``rows``, earlier row) that no pivot prunes."""
        num_bytes = -(-rows.stop // 8)
        bitmaps = (
            near[distances[rows], :num_bytes]
            for near, distances in zip(self._near, self._distances)
        )
        candidates = functools.reduce(np.bitwise_and, bitmaps)
        row, byte = np.nonzero(candidates)
        entry, bit = np.nonzero(np.unpackbits(candidates[row, byte][:, None], axis=1))
        later = row[entry] + rows.start
        earlier = 8 * byte[entry] + bit
        return later[earlier < later], earlier[earlier < later]


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return each row's id, ``row_key``, ``fingerprint`` and ``leader`` (its group's minimum key)."""
    keyed = docs.select("doc_id", "text", _row_key().alias("row_key"))
    fingerprinted = materialise(
        with_fingerprint(keyed, shingle_words).drop("text"), "fingerprints"
    )
    min_key = F.min("row_key").alias("row_key")
    distinct = materialise(
        fingerprinted.groupBy("fingerprint").agg(min_key), "distinct-fingerprints"
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance, cell_rows)
    )
    members = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    members = materialise(members, "linked-fingerprints")
    component_keys = members.groupBy("component").agg(F.min("row_key").alias("leader"))
    linked = join_dimension(members, component_keys, ["component"]).select(
        "fingerprint", "leader"
    )
    canonical_keys = distinct.join(linked, "fingerprint", "left")
    canonical_keys = canonical_keys.select(
        "fingerprint", F.coalesce("leader", "row_key").alias("leader")
    )
    return join_dimension(fingerprinted, canonical_keys, ["fingerprint"])


def _row_key() -> Column:
    """Build a key that distinguishes documents with duplicate ids. It sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("digest")
    )


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Assign fingerprints to buckets of at most ``cell_rows``; near duplicates share a ``cell``.

    An oversized bucket is split by partitioning the 64 bits into ``max_distance + 1`` bands. Near
    duplicates match on at least one full band, so each member goes to one new bucket per band,
    chosen by its bits in that band. Buckets that remain oversized are split again with new bands.
    """
    num_rows = fingerprints.count()
    members = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("cell"))
    if num_rows <= cell_rows:
        return members
    pending = members.withColumn("count", F.lit(num_rows))
    completed = []
    rng = np.random.default_rng(0)
    while True:
        bits = np.left_shift(1, rng.permutation(64))
        masks = [int(band.sum()) for band in np.array_split(bits, max_distance + 1)]
        num_splits = F.ceil(2 * F.col("count") / cell_rows)
        split_ids = [
            F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(m)), num_splits)
            for m in masks
        ]
        bucket_ids = [
            F.xxhash64("cell", F.lit(i), split_id)
            for i, split_id in enumerate(split_ids)
        ]
        members = pending.select(
            "fingerprint", F.explode(F.array(*bucket_ids)).alias("cell")
        )
        oversized = members.groupBy("cell").count().filter(F.col("count") > cell_rows)
        oversized, num_oversized = materialise_with_count(
            oversized, "crowded-cells", F.lit(True)
        )
        if not num_oversized:
            return functools.reduce(DataFrame.union, completed, members)
        flagged = materialise(join_dimension(members, oversized, ["cell"]), "cells")
        completed.append(flagged.filter(F.isnull("count")).drop("count"))
        pending = flagged.filter(F.isnotnull("count"))


def _find_component_roots(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component, using union-find."""
    table = PivotTable(fingerprints, max_distance)
    roots = np.arange(len(fingerprints))
    for start in range(0, len(fingerprints), _BLOCK_ROWS):
        left, right = table.survivors(slice(start, start + _BLOCK_ROWS))
        needs_merge = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        while (needs_merge := needs_merge & (roots[left] != roots[right])).any():
            edge_roots = roots[left[needs_merge]], roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Return, for each list of hashes, the bits that are set in more than half of them."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    fingerprints = np.empty((len(hashes), 8), np.uint8)
    for start in range(0, len(hashes), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        counts = hashes[block].value_lengths().to_numpy()
        bin_offsets = 256 * np.repeat(np.arange(len(counts)), counts)
        values = hashes[block].flatten().to_numpy()
        for byte_index, byte_values in enumerate(
            values.view(np.uint8).reshape(-1, 8).T
        ):
            histograms = np.bincount(
                bin_offsets + byte_values, minlength=256 * len(counts)
            )
            bit_counts = histograms.reshape(-1, 256) @ byte_to_bits
            fingerprints[block, byte_index] = np.packbits(
                2 * bit_counts > counts[:, None], axis=1
            )[:, 0]
    return pa.array(fingerprints.view(np.int64).ravel())
