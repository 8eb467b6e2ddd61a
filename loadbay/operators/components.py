"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to a representative: the node with the lowest hash among itself and
its neighbours. The representatives become the nodes of the next iteration. The graph shrinks by a
constant factor each time, regardless of topology, so long chains need few iterations and only the
first ones are large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import join_dimension
from loadbay.sinks.workspace import materialise, materialise_with_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``.

    ``edges_df`` has two columns of non-null ids. The label is an arbitrary id from the component.
    """
    graph_df, edge_count = _materialise_edges(edges_df.toDF("one", "other"))
    if not edge_count:
        return graph_df.toDF("node", "component")
    contractions = []
    while edge_count:
        contractions.append(
            materialise(
                _assign_representatives(graph_df, seed=len(contractions)), "leaders"
            )
        )
        graph_df, edge_count = _materialise_edges(
            _contract_graph(graph_df, contractions[-1])
        )

    labels_df = contractions.pop().toDF("node", "component")
    for mapping_df in reversed(contractions):
        joined_df = join_dimension(
            mapping_df, labels_df.toDF("leader", "component"), ["leader"]
        )
        labels_df = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels_df


def _materialise_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    no_self_loops_df = edges_df.filter(F.col("one") != F.col("other"))
    undirected_df = no_self_loops_df.select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    )
    return materialise_with_count(undirected_df.distinct(), "edges", F.lit(True))


def _assign_representatives(graph_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its representative, returned in the ``leader`` column."""
    src_hash, dst_hash = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("one", "other")
    )
    candidates_df = graph_df.select(
        F.explode(F.array("one", "other")).alias("node"),
        F.when(src_hash <= dst_hash, F.col("one"))
        .otherwise(F.col("other"))
        .alias("leader"),
        F.least(src_hash, dst_hash).alias("rank"),
    )
    return candidates_df.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def _contract_graph(graph_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        joined_df = join_dimension(
            graph_df,
            mapping_df.withColumnRenamed("node", endpoint),
            [endpoint],
            "inner",
        )
        graph_df = joined_df.drop(endpoint).withColumnRenamed("leader", endpoint)
    return graph_df
