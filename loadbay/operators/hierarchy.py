"""Traversal of hierarchies in which each node has at most one parent or successor.

Pointer jumping doubles the path length in each iteration, so a chain of a million edges takes
about twenty joins. Each iteration is materialised in the shared folder, which keeps query plans
short and tolerates executor loss.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.money import null_to_zero
from loadbay.operators.components import connected_components
from loadbay.operators.joins import join_dimension
from loadbay.sinks.workspace import materialise, materialise_with_count

ENDED = "ended"
BROKEN = "broken"
CYCLIC = "cyclic"


def traverse_hierarchy(
    df: DataFrame, id_col: str, parent_col: str, label: str | None = None
) -> DataFrame:
    """Follow parent references from every node to its root.

    ``outcome`` is ``ENDED`` if the path reaches a root, ``BROKEN`` if it references a missing node,
    or ``CYCLIC``. Paths that reach a root also have its ``end_id``, the number of ``hops`` and, if
    a ``label`` column is given, the ``trail`` of labels from the root to the node.
    """
    labels = F.array(label) if label else F.array().cast("array<string>")
    edges_df = df.select(
        F.col(id_col).alias("start"),
        F.col(parent_col).alias("at"),
        labels.alias("trail"),
    )
    roots_df = edges_df.filter(F.isnull("at")).withColumn("at", F.col("start"))
    joined_df = join_dimension(
        _traverse_to_roots(edges_df.filter(F.isnotnull("at"))),
        roots_df.select("at", F.col("trail").alias("end_trail")),
        ["at"],
    )
    has_root = F.isnotnull("end_trail")
    paths_df = joined_df.select(
        F.col("start").alias(id_col),
        F.when(has_root, ENDED)
        .when(F.col("is_open"), CYCLIC)
        .otherwise(BROKEN)
        .alias("outcome"),
        F.when(has_root, F.col("at")).alias("end_id"),
        F.when(has_root, F.col("hops")).cast("int").alias("hops"),
        F.concat("end_trail", "trail").alias("trail"),
    )
    return paths_df.union(
        roots_df.select("start", F.lit(ENDED), "at", F.lit(0), "trail")
    )


def compute_subtree_sums(
    df: DataFrame, id_col: str, parent_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` over each node and all of its descendants.

    Each node is counted once, even in a cycle. An iteration holds at most two rows per node,
    regardless of depth.
    """
    nodes_df = df.select(
        F.col(id_col).alias("start"), F.col(parent_col).alias("at"), *measures
    )
    sums_df = nodes_df = materialise(nodes_df, "nodes")
    prev_reached_count = None
    while True:
        sums_df, reached_count = materialise_with_count(
            _propagate_sums(sums_df, measures), "sums", F.col("is_reached")
        )
        # Each iteration reaches fewer nodes, until only nodes in cycles remain.
        if reached_count in (0, prev_reached_count):
            break
        prev_reached_count = reached_count
    totals_df = sums_df.filter(~F.col("is_reached")).select("start", *measures)
    if reached_count:
        totals_df = totals_df.union(_compute_cycle_sums(nodes_df, sums_df, measures))
    return totals_df.withColumnRenamed("start", id_col)


def _propagate_sums(sums_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each node's sums to its current ancestor (``at``), then double the pointer distance."""
    next_df = sums_df.select(F.col("start").alias("at"), F.col("at").alias("onward"))
    own_df = join_dimension(sums_df, next_df, ["at"]).select(
        "start", "onward", F.lit(True), *measures
    )
    propagated_df = sums_df.filter(F.isnotnull("at")).select(
        "at", F.lit(None), F.lit(False), *measures
    )
    totals_df = (
        own_df.union(propagated_df)
        .toDF("start", "at", "is_own", *measures)
        .groupBy("start")
        .agg(
            F.max("at").alias("at"),
            F.bool_or("is_own").alias("is_node"),
            F.bool_or(~F.col("is_own")).alias("is_reached"),
            *[F.sum(name).alias(name) for name in measures],
        )
    )
    return totals_df.filter("is_node").drop("is_node")


def _compute_cycle_sums(
    nodes_df: DataFrame, converged_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """For each node in a cycle, sum ``measures`` over all nodes whose path enters that cycle."""
    cycle_edges_df = nodes_df.join(
        converged_df.filter("is_reached"), "start", "left_semi"
    ).select("start", "at")
    cycles_df = connected_components(cycle_edges_df).toDF("at", "cycle")
    paths_df = converged_df.filter(F.isnotnull("at")).select(
        "start", "at", "is_reached"
    )
    labelled_df = join_dimension(paths_df, cycles_df, ["at"]).withColumn(
        "cycle", F.coalesce("cycle", "at")
    )
    labelled_df = materialise(labelled_df.drop("at"), "cycle-walks")
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    totals_df = labelled_df.join(nodes_df, "start").groupBy("cycle").agg(*sum_exprs)
    return join_dimension(
        labelled_df.filter("is_reached"), totals_df, ["cycle"]
    ).select("start", *measures)


def _traverse_to_roots(edges_df: DataFrame) -> DataFrame:
    """Extend each path until ``at`` is an id with no parent. Cyclic paths keep ``is_open`` set.

    Root nodes, often the vast majority, are excluded from the iterations.
    """
    is_open = F.col("is_open")
    open_df = edges_df.withColumns(
        {"hops": F.lit(1).cast("bigint"), "is_open": F.lit(True)}
    )
    finished_df = open_df.limit(0)
    prev_open_count = None
    while True:
        extended_df = _extend_paths(open_df, finished_df.union(open_df))
        extended_df, open_count = materialise_with_count(extended_df, "walks", is_open)
        finished_df = finished_df.union(extended_df.filter(~is_open))
        open_df = extended_df.filter(is_open)
        # While any acyclic path is open, at least one path finishes in each iteration.
        if open_count in (0, prev_open_count):
            return finished_df.union(open_df)
        prev_open_count = open_count


def _extend_paths(open_df: DataFrame, all_paths_df: DataFrame) -> DataFrame:
    """Extend each open path with the path starting at its endpoint, or finish it if none exists."""
    next_df = all_paths_df.select(
        F.col("start").alias("at"),
        F.struct("at", "trail", "hops", "is_open").alias("onward"),
    )
    return join_dimension(open_df, next_df, ["at"]).select(
        "start",
        F.coalesce("onward.at", "at").alias("at"),
        F.coalesce(F.concat("onward.trail", "trail"), "trail").alias("trail"),
        (F.col("hops") + null_to_zero("onward.hops")).alias("hops"),
        F.coalesce("onward.is_open", F.lit(False)).alias("is_open"),
    )
