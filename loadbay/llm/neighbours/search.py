"""Distributed nearest neighbour search over an LSH forest.

The hash prefixes of a few routing trees serve as Spark partition keys. Vectors that share a prefix
form a bucket, which one task searches with a local forest. Each query first probes its home
buckets, the ones it hashes to. Those results determine how far to shorten the prefix, across all
routing trees, to find any closer vector with the target probability. A second pass then probes the
buckets under the shorter prefixes.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from loadbay.llm.neighbours.forest import MAX_TREES, LshForest, compute_lsh_signatures
from loadbay.operators.joins import fits_broadcast, join_dimension
from loadbay.operators.ranking import top_n_per_group
from loadbay.session import shuffle_partitions
from loadbay.sinks.workspace import materialise

# The first pass uses as many trees as possible without probing more than this fraction of vectors.
MAX_HOME_SHARE = 1 / 16

_BUCKET_KEYS = ("tree", "prefix", "dimensions")
_RESULT_TYPE = pa.struct(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 5,
    recall: float = 0.95,
    trees: int = 128,
    routing_trees: int = 16,
    shard_rows: int = 32_768,
    block_queries: int = 8_192,
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours of each query, excluding itself.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, ``rank``, ``vec_id`` and the exact cosine similarity as ``score``. Ties go to the
    smaller id. Each true neighbour is found with probability at least ``recall``; a recall of 1
    makes the search exact.

    All vectors are indexed. Each task handles up to about ``shard_rows`` vectors and
    ``block_queries`` queries. Skewed buckets, such as those with many duplicate vectors, are
    sharded by id and every shard is searched.

    Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the minimum vector. Vectors of different
    dimensions are never neighbours.
    """
    if min(count, trees, routing_trees) < 1 or trees > MAX_TREES or not 0 < recall <= 1:
        raise ValueError(f"need count >= 1, 0 < recall <= 1 and 1 to {MAX_TREES} trees")
    bits = max(math.ceil(vectors.count() / shard_rows) - 1, 0).bit_length()
    # Split the miss budget, since a neighbour can be missed during routing or within its bucket.
    max_miss = (1 - recall) / 2

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, count, max_miss, trees)

    def select_top_k(candidates: DataFrame) -> DataFrame:
        order = [F.desc("score"), F.asc("vec_id")]
        return top_n_per_group(
            candidates.distinct(), ["query_id"], order, count, "rank"
        )

    hashed_vectors, hashed_queries = (
        materialise(
            _with_hash_prefixes(_get_valid_vectors(df), routing_trees, bits), "vectors"
        )
        for df in (vectors, queries)
    )
    home_trees = min(math.ceil(MAX_HOME_SHARE * 2**bits), routing_trees)
    home_buckets = F.posexplode(F.slice("prefixes", 1, home_trees)).alias(
        "tree", "prefix"
    )
    home_probes = hashed_queries.select(
        "*", home_buckets, F.lit(-math.inf).alias("floor")
    )
    matches = select_top_k(
        _search_buckets(hashed_vectors, home_probes, search, shard_rows, block_queries)
    )
    if bits:
        matches = materialise(matches, "nearest-at-home")
        min_scores = matches.filter(F.col("rank") == count).selectExpr(
            "query_id vec_id", "score floor"
        )
        bounded_queries = hashed_queries.join(min_scores, "vec_id", "left").fillna(
            {"floor": -math.inf}
        )
        probes = _ascent(bounded_queries, routing_trees, bits, max_miss)
        probes = probes.filter(
            (F.col("tree") >= home_trees) | (F.col("prefix") != F.col("own"))
        )
        extra_matches = _search_buckets(
            hashed_vectors, probes, search, shard_rows, block_queries
        )
        matches = select_top_k(extra_matches.unionByName(matches.drop("rank")))
    return matches.select("query_id", "rank", "vec_id", "score")


def _ascent(queries: DataFrame, trees: int, bits: int, max_miss: float) -> DataFrame:
    """List the buckets to probe around each query's ``own`` prefix for scores above ``floor``.

    If that would take more buckets than one tree contains, probe all of one tree's buckets instead.
    """
    collision_prob = (
        1 - F.acos(F.least(F.greatest("floor", F.lit(-1)), F.lit(1))) / math.pi
    )

    def plan_probes(depth: int) -> Column:
        """Return the cheapest probe plan that satisfies ``max_miss`` at this depth, or null."""
        valid_tree_counts = F.filter(
            F.sequence(F.lit(1), F.lit(trees)),
            lambda n: (1 - collision_prob**depth) ** n <= max_miss,
        )
        min_trees = F.get(valid_tree_counts, 0)
        plan = F.struct(min_trees / 2**depth, F.lit(bits - depth), min_trees)
        return F.when(
            F.isnotnull(min_trees), plan.cast("struct<share:double,rise:int,trees:int>")
        )

    planned = queries.withColumn(
        "plan", F.array_min(F.array(*map(plan_probes, range(bits + 1))))
    )
    tree_prefixes = F.posexplode(F.slice("prefixes", 1, F.col("plan.trees"))).alias(
        "tree", "own"
    )
    num_buckets = F.pow(2, "plan.rise").cast("bigint")
    first_prefix = F.col("own") - F.col("own") % num_buckets
    probe_prefixes = F.explode(F.sequence(first_prefix, first_prefix + num_buckets - 1))
    return planned.select("*", tree_prefixes).withColumn("prefix", probe_prefixes)


def _search_buckets(
    hashed_vectors: DataFrame,
    probes: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    shard_rows: int,
    block_queries: int,
) -> DataFrame:
    """Cogroup and search every (vector shard, query block) pair in each probed bucket."""
    bucketed = hashed_vectors.select(
        "*", F.posexplode("prefixes").alias("tree", "prefix")
    )
    shard_counts = bucketed.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    block_counts = probes.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / block_queries).alias("blocks")
    )
    buckets = materialise(
        shard_counts.join(block_counts, list(_BUCKET_KEYS)), "visited-cells"
    )
    buckets = F.broadcast(buckets) if fits_broadcast(buckets) else buckets
    task_keys = [*_BUCKET_KEYS, "shard", "block"]

    def salt_and_group(
        df: DataFrame, salt_col: str, replica_col: str, *extra_cols: str
    ) -> GroupedData:
        salt_exprs = {
            salt_col: F.pmod(F.xxhash64("vec_id"), f"{salt_col}s"),
            replica_col: F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
        }
        salted = join_dimension(df, buckets, _BUCKET_KEYS, "inner").withColumns(
            salt_exprs
        )
        salted = salted.select(*task_keys, "vec_id", "embedding", *extra_cols)
        # The search is CPU-heavy relative to its input size, so AQE must not coalesce partitions.
        return salted.repartition(
            shuffle_partitions(df.sparkSession), *task_keys
        ).groupBy(*task_keys)

    cogrouped = salt_and_group(bucketed, "shard", "block").cogroup(
        salt_and_group(probes, "block", "shard", "floor")
    )
    return cogrouped.applyInArrow(
        search_fn, "query_id bigint, vec_id bigint, score double"
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, max_miss: float, trees: int
) -> pa.Table:
    matches = []
    if len(shard) and len(query_block):
        forest = LshForest(
            shard["vec_id"].to_numpy(), _to_matrix(shard["embedding"]), trees
        )
        ids = query_block["vec_id"].to_pylist()
        vectors = _to_matrix(query_block["embedding"])
        for *query, min_score in zip(
            ids, vectors, forest.keys_of(vectors).T, query_block["floor"]
        ):
            neighbours = forest.search(*query, k, max_miss, min_score.as_py())
            matches += [(query[0], *neighbour) for neighbour in zip(*neighbours)]
    return pa.Table.from_struct_array(pa.array(matches, _RESULT_TYPE))


def _with_hash_prefixes(df: DataFrame, trees: int, bits: int) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def compute_prefixes(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        signatures = np.empty((len(dims), trees), np.int64)
        for dim in np.unique(dims):
            vectors = _to_matrix(embeddings.filter(dims == dim))
            signatures[dims == dim] = compute_lsh_signatures(
                vectors, trees, bits, seed=1
            ).T
        return pa.ListArray.from_arrays(
            np.arange(0, signatures.size + 1, trees), signatures.ravel()
        )

    return df.withColumns(
        {"dimensions": F.size("embedding"), "prefixes": compute_prefixes("embedding")}
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
