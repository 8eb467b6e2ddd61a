"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

A source that is to give 2.4 times its size gives two whole copies of every document for certain.
For the remaining 0.4, its documents are ranked by random odds divided by their inclusion odds,
and the first are taken. The size of this sample is fixed beforehand, in the unit of the targets,
so a source misses its target by no more than half of one document. All of it is built-in
expressions on ids and sizes; the texts are not sorted or grouped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.money import null_to_zero
from loadbay.llm.columns import uniform, temp_column_name
from loadbay.operators.joins import join_null_safe
from loadbay.operators.ordered import (
    group_sum,
    build_ordered_groups,
    row_number,
    running_sum,
)
from loadbay.sinks.workspace import materialise


def mix_to_weights(
    docs: DataFrame,
    weights: DataFrame,
    preference: Column | None = None,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how many ``copies`` of each document the mix takes, and so the size ``taken``.

    ``docs`` has ``doc_id``, ``source`` and a whole ``size``: words, tokens, or 1 to count
    documents. ``weights`` has ``source`` and ``weight``. The sources share ``total_share`` of all
    sizes by weight, but none gives more than ``max_copies`` times its ``source_size``; the others
    share the excess. A source's part is its ``target``. A ``preference`` from 0 to 1 raises a
    document's ``inclusion`` probability in the sample above that of others in its source.

    Null is a source like any other. A source without a positive weight gives nothing, and a null
    or negative size counts as 0. Repeated rows each count and share their fate. The same seed
    gives the same mix under any partitioning. Columns named like the results are replaced.
    """
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0))
    stated = (
        F.lit(0)
        if preference is None
        else F.least(F.greatest(preference, F.lit(0)), F.lit(1))
    )
    # Decimals add up to the same in any order.
    preference = stated.cast("decimal(5,4)")
    draw = uniform("doc_id", f"mix {seed}")
    units = docs.select("source", size, preference, draw).toDF(
        "source", "size", "liking", "draw"
    )
    units = materialise(units, "mix-units")
    sources = _allocate_source_targets(units, weights, total_share, max_copies)
    cut = join_null_safe(
        sources, _compute_rank_cutoffs(units, sources), ["source"], "left"
    )

    holder = temp_column_name()
    plans = materialise(cut.select("source", F.struct("*").alias(holder)), "mix-plan")
    plan = F.col(holder)
    inclusion = _inclusion_probability(plan, preference)
    is_sampled = _pareto_rank(draw, inclusion) <= plan["last_rank"]
    copies = (plan["whole_copies"] + F.when(is_sampled, 1).otherwise(0)).cast("int")
    results = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "taken": copies * size,
        "copies": copies,
        "inclusion": inclusion,
    }
    return (
        join_null_safe(docs, plans, ["source"], "inner")
        .withColumns(results)
        .drop(holder)
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Each row from ``mix_to_weights`` as often as the mix takes it, numbered in ``copy_no``."""
    taken = mixed.filter(F.col("copies") > 0)
    return taken.withColumn("copy_no", F.explode(F.sequence(F.lit(1), "copies")))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Weights that repeat ``cycle`` along the sources, in order of code points with null last."""
    sources = materialise(docs.select("source").distinct(), "sources")
    listed = sources.withColumns({"all": F.lit(0), "is_null": F.isnull("source")})
    numbered = (
        build_ordered_groups(listed, ["all"], ["is_null", "source"])
        .scan(number=row_number())
        .rows
    )
    weight = F.get(F.lit(list(cycle)), ((F.col("number") - 1) % len(cycle)).cast("int"))
    return numbered.select("source", weight.alias("weight"))


def _allocate_source_targets(
    units: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Each source's target, as ``whole_copies`` of all its documents and a further ``fraction``."""
    sizes = units.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("liking")).cast("double").alias("liked_size"),
    )
    stated = weights.groupBy("source").agg(
        F.max("weight").cast("decimal(28,12)").alias("weight")
    )
    limit = F.when(F.col("weight") > 0, max_copies * F.col("source_size")).otherwise(0)
    weighed = join_null_safe(sizes, stated, ["source"], "left").withColumns(
        {"weight": F.greatest("weight", F.lit(0)), "limit": limit}
    )
    sources = materialise(weighed, "mix-sources")
    size, weight = _get_uncapped_totals(sources, share)
    target = F.least(
        F.col("limit").cast("double"), size * F.col("weight").cast("double") / weight
    )
    rate = null_to_zero(F.try_divide(target, "source_size"))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        F.floor(rate).alias("whole_copies"),
        (rate - F.floor(rate)).alias("fraction"),
        null_to_zero(F.try_divide("liked_size", "source_size")).alias("mean_liking"),
    )


def _get_uncapped_totals(sources: DataFrame, share: float) -> tuple[float, float]:
    """The size that the sources below their limit share, and the sum of their weights.

    Sources reach their limit in the order of limit per weight. For each place in that order, let
    those before it give their limit and the rest share what is left. The true place is the one
    that leaves the most per weight.
    """
    weight = F.col("weight")
    fills_at = F.col("limit") / weight.cast("double")
    listed = sources.filter(weight > 0).withColumns(
        {"all": F.lit(0), "fills_at": fills_at}
    )
    sums = build_ordered_groups(listed, ["all"], ["fills_at", "source"]).scan(
        limits=running_sum(F.col("limit")),
        weights=running_sum(weight),
        total=group_sum(weight),
    )
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    rest = sums.rows.select(
        (wanted - (F.col("limits") - F.col("limit"))).cast("double").alias("size"),
        (F.col("total") - F.col("weights") + weight).cast("double").alias("weight"),
    )
    return tuple(
        rest.orderBy(F.desc(F.col("size") / weight), weight).first() or (0.0, 1.0)
    )


def _compute_rank_cutoffs(units: DataFrame, sources: DataFrame) -> DataFrame:
    """Each source's ``last_rank``: where its ranked documents add up to the sample's size."""
    plans = sources.select("source", F.struct("*").alias("plan"))
    plan = F.col("plan")
    ranked = (
        join_null_safe(units, plans, ["source"], "inner")
        .withColumn(
            "rank",
            _pareto_rank(F.col("draw"), _inclusion_probability(plan, F.col("liking"))),
        )
        .withColumn("sample_size", plan["fraction"] * plan["source_size"])
        .filter(F.isnotnull("rank"))
    )
    untied = ranked.groupBy("source", "sample_size", "rank").agg(
        F.sum("size").alias("size")
    )
    in_order = build_ordered_groups(untied, ["source"], ["rank"], like=ranked)
    summed = in_order.scan(size_so_far=running_sum(F.col("size"))).rows
    sampled = summed.filter(
        F.col("size_so_far") - F.col("size") / 2 < F.col("sample_size")
    )
    return sampled.groupBy("source").agg(F.max("rank").alias("last_rank"))


def _inclusion_probability(plan: Column, preference: Column) -> Column:
    """A probability that rises with the preference; weighted by size, it averages ``fraction``."""
    fraction = plan["fraction"]
    return fraction + F.least(fraction, 1 - fraction) * (
        preference - plan["mean_liking"]
    )


def _pareto_rank(draw: Column, inclusion: Column) -> Column:
    """The odds of the draw over the odds of inclusion; null if there is no chance of that."""
    return F.try_divide(draw * (1 - inclusion), (1 - draw) * inclusion)
