"""An in-memory LSH forest over one task's vectors (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array of signatures, where each bit records which side of a random hyperplane
a vector lies on. A query starts at its longest matching prefix, then shortens the prefix in all
trees synchronously and scores the new candidates. It stops once any closer row would have been
found with high probability (Aumüller et al., 2019). The candidate count is therefore adaptive:
clustered vectors need few, while uniformly distributed ones get as many as the target recall needs.
"""

import math

import numpy as np

# Keys store the tree index in the bits above the signature, so all trees fit in one array.
HASH_BITS = 56
MAX_TREES = 1 << (64 - HASH_BITS)

_FLOAT32_EPSILON = float(np.finfo(np.float32).eps)


def compute_lsh_signatures(
    vectors: np.ndarray, trees: int, bits: int, seed: int
) -> np.ndarray:
    """Return the leading ``bits`` bits of each LSH signature, indexed by (tree, vector)."""
    rng = np.random.default_rng(seed)
    vectors_f32 = _rescale_vectors(vectors).astype(np.float32)
    signatures = np.empty((trees, len(vectors)), np.uint64)
    for tree in range(trees):
        sign_bits = (
            vectors_f32 @ rng.standard_normal((vectors_f32.shape[1], 64), np.float32)
            > 0
        )
        signatures[tree] = np.packbits(sign_bits, axis=1).view(">u8").ravel() >> (
            64 - bits
        )
    return signatures


class LshForest:
    """LSH index for one shard. ``scored`` counts the candidates evaluated across all searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int):
        self.ids, self.scored = ids, 0
        self._vectors = _rescale_vectors(vectors)
        self._lengths = np.sqrt((self._vectors * self._vectors).sum(axis=1))
        self._trees = trees
        keys = self.keys_of(vectors)
        self._rows = np.concatenate(
            [np.argsort(tree_keys).astype(np.int32) for tree_keys in keys]
        )
        keys.sort(axis=1)
        self._keys = keys.ravel()
        self._directions = np.divide(
            self._vectors, self._lengths[:, None], dtype=np.float32
        )

    def keys_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the lookup keys for ``vectors``, indexed by (tree, vector)."""
        tree_bits = np.arange(self._trees, dtype=np.uint64)[:, None] << HASH_BITS
        return tree_bits | compute_lsh_signatures(
            vectors, self._trees, HASH_BITS, seed=0
        )

    def search(
        self,
        query_id: int,
        vector: np.ndarray,
        keys: np.ndarray,
        k: int,
        max_miss: float,
        min_score: float = -math.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of up to ``k`` nearest neighbours of ``vector``.

        ``keys`` holds the query's key in each tree. Each true neighbour is missed with probability
        below ``max_miss``. Results scoring below ``min_score`` are excluded.
        """
        vector = _rescale_vectors(vector)
        norm = np.sqrt((vector * vector).sum())
        unit_vector = (vector / norm).astype(np.float32)
        visited = self.ids == query_id
        ids = self.ids[:0]
        scores = np.empty(0)
        threshold = min_score
        starts = ends = np.searchsorted(self._keys, keys)
        depth = self._longest_match(keys, starts, ends)
        while depth >= 0:
            prev_visited = visited.copy()
            prev_starts = starts
            prev_ends = ends
            starts, ends = self._sharing_prefix(keys, depth)
            matched_rows = self._rows_in(
                np.append(starts, prev_ends), np.append(prev_starts, ends)
            )
            visited[matched_rows] = True
            new_candidates = np.flatnonzero(visited != prev_visited)
            self.scored += len(new_candidates)
            if len(rows := self._contenders(new_candidates, unit_vector, threshold)):
                scores = np.append(scores, self._cosines(rows, vector, norm))
                ids, scores = _top_k(np.append(ids, self.ids[rows]), scores, k)
                threshold = max(min_score, scores[-1]) if len(ids) == k else min_score
            # Levels before the next match add no candidates, so treat them as searched.
            depth = min(self._longest_match(keys, starts, ends), depth - 1)
            if _miss_probability(threshold, depth + 1, len(keys)) < max_miss:
                break
        return ids[scores >= min_score], scores[scores >= min_score]

    def _contenders(
        self, rows: np.ndarray, unit_vector: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Prefilter rows in float32, keeping all whose cosine similarity may reach ``threshold``.

        The margin is twice the worst-case rounding error of a dot product of two unit vectors.
        """
        margin = (len(unit_vector) + 4) * _FLOAT32_EPSILON
        return rows[
            self._directions.take(rows, axis=0) @ unit_vector >= threshold - margin
        ]

    def _cosines(self, rows: np.ndarray, vector: np.ndarray, norm: float) -> np.ndarray:
        """Compute cosine similarities, avoiding matmul so equal vectors get identical scores."""
        return (self._vectors[rows] * vector).sum(axis=1) / (self._lengths[rows] * norm)

    def _longest_match(
        self, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> int:
        """Return the longest prefix match, in bits, of any key adjacent to the ranges, or -1."""
        adjacent_keys = self._keys.take([starts - 1, ends], mode="clip")
        return max(HASH_BITS - int((adjacent_keys ^ keys).min()).bit_length(), -1)

    def _sharing_prefix(
        self, keys: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each tree's range of keys that share the query's first ``depth`` bits."""
        mask = np.uint64((1 << (HASH_BITS - depth)) - 1)
        return self._keys.searchsorted(keys & ~mask), self._keys.searchsorted(
            keys | mask, "right"
        )

    def _rows_in(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the row indices in the given key ranges, without deduplicating across ranges."""
        sizes = ends - starts
        return self._rows.take(
            np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        )


def _miss_probability(cosine: float, depth: int, trees: int) -> float:
    """Return the probability that a row at this cosine has no ``depth``-bit match in any tree."""
    collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
    return (1 - collision_prob**depth) ** trees


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    top_indices = np.lexsort((ids, -scores))[:k]
    return ids[top_indices], scores[top_indices]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by powers of two to avoid overflow and underflow while preserving cosines."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    return np.ldexp(vectors, -exponents)
