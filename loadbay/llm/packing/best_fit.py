"""Best-fit decreasing sequence packing over a whole corpus (Ding et al., 2024).

Chunks are assigned, longest first, to the open bin (sequence) with the smallest remaining capacity
that fits them. Chunks of equal length are interchangeable, as are bins of equal capacity. The
packing plan is therefore computed from the length histogram, one range of bins at a time, at a
cost independent of corpus size. Each chunk is then joined to the plan by its length and its rank
among chunks of that length.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.columns import temp_column_name
from loadbay.llm.packing.pieces import TOKEN_ID_DTYPE, CONTEXT_LENGTH
from loadbay.operators.ordered import build_ordered_groups, row_number
from loadbay.sinks.workspace import materialise


class Placement(NamedTuple):
    """Equal-length chunks from ``first_rank`` on, assigned round-robin to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    sequences: int
    first_offset: int


def place_pieces(chunks_df: DataFrame, window: int = CONTEXT_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id``, contiguous from 0, and an ``offset`` in that sequence.

    Each chunk must have a ``length`` between 1 and ``window``. Existing ``sequence_id`` and
    ``offset`` columns are overwritten; all others are preserved. Ties are broken by row hash, so
    the result is deterministic. Duplicate rows are all placed, in different sequences when chunks
    of their length span several.
    """
    hash_col, row_id_col, rank_col, placement_col = (
        temp_column_name() for _ in range(4)
    )
    sort_keys = {
        hash_col: F.xxhash64(*chunks_df.columns),
        row_id_col: F.monotonically_increasing_id(),
    }
    materialised_df = materialise(chunks_df.withColumns(sort_keys), "pieces")
    valid_length = F.when(F.col("length").between(1, window), F.col("length"))
    length_counts = dict(materialised_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {window}"
        )

    placement_type = pa.struct(dict.fromkeys(Placement._fields, pa.int64()))
    placements = pa.array(
        list(best_fit_decreasing(length_counts, window)), placement_type
    )
    placements_df = chunks_df.sparkSession.createDataFrame(
        pa.table({placement_col: placements})
    )
    ranked_df = (
        build_ordered_groups(materialised_df, ["length"], list(sort_keys))
        .scan(**{rank_col: row_number()})
        .rows
    )
    placement = F.col(placement_col)
    length = F.col("length")
    chunk_index = F.col(rank_col) - 1 - placement["first_rank"]
    join_condition = (length == placement["length"]) & chunk_index.between(
        0, placement["pieces"] - 1
    )
    slot_index = F.call_function("div", chunk_index, placement["sequences"])
    position_columns = {
        "sequence_id": placement["first_sequence"]
        + chunk_index % placement["sequences"],
        "offset": placement["first_offset"] + slot_index * length,
    }
    placed_df = ranked_df.join(F.broadcast(placements_df), join_condition).withColumns(
        position_columns
    )
    return placed_df.drop(*sort_keys, rank_col, placement_col)


def assemble_sequences(
    placed_df: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate placed chunks into ``input_ids``, with ``doc_ids`` and ``lengths`` for masking.

    A sequence is padded to ``window`` unless its length is a power of two.
    """

    @F.arrow_udf("array<int>")
    def pad_sequences(sequences: pa.Array) -> pa.Array:
        rows = [
            np.frombuffer(ids.as_py(), TOKEN_ID_DTYPE).astype(np.int32)
            for ids in sequences
        ]
        pad_lengths = [
            window - len(ids) if len(ids).bit_count() > 1 else 0 for ids in rows
        ]
        padded = [
            np.append(ids, np.full(pad_length, pad_id, np.int32))
            for ids, pad_length in zip(rows, pad_lengths)
        ]
        return pa.array(padded, pa.list_(pa.int32()))

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        placed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            pad_sequences(concatenated_ids).alias("input_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def best_fit_decreasing(
    length_counts: Mapping[int, int], window: int
) -> Iterator[Placement]:
    """Yield the placements for a histogram of chunk lengths.

    Each length adds at most two bin ranges, and a range holds fewer than ``sqrt(2 * window)``
    distinct lengths. This bounds the number of placements at 262,144 for a window of 2048.
    """
    open_bins = CapacitySegmentTree(window)
    num_bins = 0
    for length, count in sorted(length_counts.items(), reverse=True):
        num_placed = 0
        while num_remaining := count - num_placed:
            capacity = open_bins.tightest(length) or window
            first_bin, available_bins = (
                open_bins.take(capacity)
                if capacity < window
                else (num_bins, num_remaining)
            )
            # A bin that receives a chunk remains the best fit until the next chunk no longer fits.
            chunks_per_bin = min(capacity // length, num_remaining)
            used_bins = min(available_bins, num_remaining // chunks_per_bin)
            yield Placement(
                length,
                num_placed,
                chunks_per_bin * used_bins,
                first_bin,
                used_bins,
                window - capacity,
            )
            num_placed += chunks_per_bin * used_bins
            open_bins.put(capacity - chunks_per_bin * length, first_bin, used_bins)
            if capacity == window:
                num_bins += used_bins
            elif used_bins < available_bins:
                open_bins.put(
                    capacity, first_bin + used_bins, available_bins - used_bins
                )


class CapacitySegmentTree:
    """Segment tree that indexes ranges of open bins by remaining capacity.

    Each node stores the maximum remaining capacity of any bin in its subtree.
    """

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length`` tokens, or None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def put(self, capacity: int, first_bin: int, count: int) -> None:
        """Add ``count`` bins with the given remaining capacity, numbered from ``first_bin``."""
        self._runs[capacity].append((first_bin, count))
        self._update(capacity)

    def take(self, capacity: int) -> tuple[int, int]:
        """Pop a range of bins with the given remaining capacity as ``(first_bin, count)``."""
        bin_range = self._runs[capacity].pop()
        self._update(capacity)
        return bin_range

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most_room[node] = capacity if self._runs[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])
