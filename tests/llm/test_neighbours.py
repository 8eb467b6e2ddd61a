"""Check LSH forest nearest-neighbour search against brute force."""

import math
from unittest.mock import Mock

import numpy as np
import pytest

from loadbay.llm.neighbours import search
from loadbay.llm.neighbours.forest import HASH_BITS, LshForest
from loadbay.llm.neighbours.search import find_nearest_neighbours
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, make_df

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(
    vectors: np.ndarray, query: int, k: int = 5
) -> dict[int, float]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors[query]
    nearest = [int(row) for row in np.argsort(-cosines) if row != query][:k]
    return {row: cosines[row] for row in nearest}


@pytest.mark.parametrize(("wanted", "least"), [(0.95, 0.92), (1.0, 1.0)])
def test_recall_across_shards_and_blocks_on_isotropic_vectors(spark, wanted, least):
    vectors = np.random.default_rng(0).standard_normal((4000, 48))
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    options = {"recall": wanted, "shard_rows": 1500, "block_queries": 25}
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id % 50 = 0"), **options
    ).collect()
    expected = {
        query: brute_force_neighbours(vectors, query) for query in range(0, 4000, 50)
    }
    hits = [row for row in neighbours if row.vec_id in expected[row.query_id]]
    assert len(neighbours) == 400 and len(hits) >= least * 400
    assert all(
        abs(row.score - expected[row.query_id][row.vec_id]) < 1e-12 for row in hits
    )
    assert sorted(neighbours) == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score)
    )


def make_clustered_vectors() -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.standard_normal((500, 48)), 20, axis=0)
    return centres + 0.3 * rng.standard_normal(centres.shape)


def test_search_on_clustered_vectors_probes_few_cells(spark, monkeypatch):
    def ascent_spy(*args, ascent=search._ascent):
        probe_counts.append(ascent(*args).count())
        return ascent(*args)

    vectors = make_clustered_vectors()
    probe_counts = []
    monkeypatch.setattr(search, "_ascent", ascent_spy)
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id % 100 = 0"), trees=16, shard_rows=40
    )
    hits = [
        row
        for row in neighbours.collect()
        if row.vec_id in brute_force_neighbours(vectors, row.query_id)
    ]
    assert len(hits) >= 0.92 * 500
    assert probe_counts[0] / 100 < 256 / 4


def test_clustered_vectors_need_few_candidates():
    vectors = make_clustered_vectors()
    forest = LshForest(np.arange(10_000), vectors, 64)
    queries = range(0, 10_000, 100)
    hits = 0
    for query, keys in zip(queries, forest.keys_of(vectors[queries]).T):
        ids, _ = forest.search(query, vectors[query], keys, 5, 0.05)
        hits += len(set(ids) & brute_force_neighbours(vectors, query).keys())
    assert hits >= 0.92 * 500
    assert forest.scored / len(queries) < 50


def test_search_skips_empty_levels_and_computes_few_exact_scores():
    vectors = np.random.default_rng(3).standard_normal((4000, 48))
    forest = LshForest(np.arange(4000), vectors, 64)
    forest._sharing_prefix = Mock(wraps=forest._sharing_prefix)
    forest._cosines = Mock(wraps=forest._cosines)
    forest.search(0, vectors[0], forest.keys_of(vectors)[:, 0], 5, 0.025)
    assert forest._sharing_prefix.call_count < HASH_BITS / 2
    assert (
        sum(len(call.args[0]) for call in forest._cosines.call_args_list)
        < forest.scored / 10
    )


def reference_level_search(
    vectors, keys, query, max_miss, min_score
) -> list[tuple[int, float]]:
    """Return the top five neighbours from a bottom-up search that scores every row exactly at each level."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    cosines = (vectors * vectors[query]).sum(axis=1) / (norms * norms[query])
    xor_distances = (keys ^ keys[:, [query]]).min(axis=0)
    rows = np.argsort(-cosines, kind="stable")
    rows = rows[(rows != query) & (cosines[rows] >= min_score)]
    for depth in range(HASH_BITS, -1, -1):
        top_k = rows[xor_distances[rows] >> (HASH_BITS - depth) == 0][:5]
        angle = math.acos(
            np.clip(cosines[top_k[-1]] if len(top_k) == 5 else min_score, -1, 1)
        )
        if (1 - (1 - angle / math.pi) ** depth) ** len(keys) < max_miss:
            break
    return list(zip(top_k, cosines[top_k]))


@pytest.mark.parametrize(("size", "trees"), [(1, 1), (4, 256), (500, 1), (500, 16)])
@pytest.mark.parametrize("max_miss", [0, 0.025, 0.4])
@pytest.mark.parametrize("floor", [-math.inf, 0.5])
def test_optimised_search_matches_reference_neighbours_and_scores(
    size, trees, max_miss, floor
):
    vectors = np.random.default_rng(4).standard_normal((600, 24))
    # Create groups of exact duplicates and of vectors that are indistinguishable in float32.
    vectors[:300] = np.repeat(vectors[:25], 12, axis=0)
    vectors[:200] += 1e-8 * vectors[400:]
    forest = LshForest(np.arange(size), vectors[:size], trees)
    keys = forest.keys_of(vectors)
    for query in range(0, 600, 7):
        actual = forest.search(
            query, vectors[query], keys[:, query], 5, max_miss, floor
        )
        rows = sorted({*range(size), query})
        expected = reference_level_search(
            vectors[rows], keys[:, rows], rows.index(query), max_miss, floor
        )
        assert list(zip(*actual)) == expected


@pytest.mark.parametrize("shard_rows", [1, 100])
def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark, shard_rows):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (9, [1.0, 0.0]),
        (8, [4e300, 0.0]),
        (7, [5e-324, 0.0]),
        (6, [0.0, -2.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        *valid_rows,
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
    ]
    df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "shard", "score", "rank"
    )
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id not in (6, 7, 8)"), shard_rows=shard_rows
    )
    assert_rows(neighbours, [(9, 1, 7, 1.0), (9, 2, 8, 1.0), (9, 3, 6, 0.0)])


def test_returns_smallest_ids_among_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).standard_normal((900, 33))
    vectors[::3] = vectors[0]
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    neighbours = find_nearest_neighbours(df, df.filter("vec_id = 6"), shard_rows=200)
    assert_rows(
        neighbours.select("rank", "vec_id"), enumerate([0, 3, 9, 12, 15], start=1)
    )
