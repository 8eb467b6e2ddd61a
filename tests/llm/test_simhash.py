"""Check SimHash fingerprints and near-duplicate groups against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from loadbay.llm.simhash import (
    PivotTable,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from loadbay.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_rows, make_df


def reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    bits = [
        bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    ]
    return sum(1 << bit for bit in bits) - (63 in bits) * 2**64


def brute_force_hamming_pairs(
    fingerprints: list[int], max_distance: int
) -> list[list[int]]:
    values = np.array(fingerprints, np.int64).view(np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def min_reachable_nodes(node_count: int, edges) -> list[int]:
    parents = list(range(node_count))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(node_count)]


def test_near_duplicate_groups_match_brute_force(spark, sample_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *(doc["text"] for doc in read_rows(sample_dir, "documents")),
        "TWO words",
    ]
    texts += [
        f"{generate_text(0, 1000)} {generate_text(1, length)}"
        for length in range(40, 0, -2)
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = min_reachable_nodes(
        len(texts), brute_force_hamming_pairs(fingerprints, 3)
    )
    assert len(set(components)) < len(set(fingerprints))
    docs = with_conflicting_columns(
        make_documents(spark, texts), "fingerprint", "leader", "row_key"
    )
    assert_rows(
        find_near_duplicate_groups(docs),
        zip(range(len(texts)), fingerprints, components),
    )


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_partitioning_dense_clusters_and_chains_preserves_connected_components(
    spark, distance
):
    rng = random.Random(distance)

    def flip_random_bits(value: int, bit_count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), bit_count))

    values = [rng.getrandbits(64) for _ in range(1000)]
    values += [flip_random_bits(value, rng.randint(1, 6)) for value in values]
    values += [flip_random_bits(values[0], rng.randint(1, 5)) for _ in range(1000)]
    for _ in range(200):
        values.append(flip_random_bits(values[-1], 3))
    values = sorted({value - 2**63 for value in values})
    edges = find_near_duplicate_edges(
        make_df(spark, "fingerprint bigint", zip(values)), distance, cell_rows=400
    )
    index_by_value = {value: i for i, value in enumerate(values)}
    components = min_reachable_nodes(
        len(values), [map(index_by_value.get, edge) for edge in edges.collect()]
    )
    assert components == min_reachable_nodes(
        len(values), brute_force_hamming_pairs(values, distance)
    )


def test_pivot_filter_prunes_most_distant_pairs_and_keeps_all_close_pairs():
    values = np.random.default_rng(1).integers(2**64, size=2000, dtype=np.uint64)
    values[1000:1100] = values[:100] ^ np.uint64(0b10101)
    pairs = set(zip(*PivotTable(values, 3).survivors(slice(0, 2000))))
    assert {(1000 + n, n) for n in range(100)} <= pairs and len(pairs) < 110


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_deduplication_keeps_exactly_one_row_per_group(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    long_text = generate_text(0, 3000)
    retained = [
        (1, long_text + " more"),
        (2, generate_text(1)),
        (2, generate_text(2)),
        (None, generate_text(3)),
        (7, None),
    ]
    duplicates = [
        (5, long_text),
        (1, long_text + " more"),
        (None, generate_text(1)),
        (8, ""),
        (None, generate_text(3)),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", retained + duplicates), "count"
    )
    assert_rows(drop_near_duplicates(docs), [(*row, "mine") for row in retained])
