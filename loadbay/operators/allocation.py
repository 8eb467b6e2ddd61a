"""Proportional allocation of amounts across rows, preserving totals to the cent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.money import MONEY_TYPE, from_cents, null_to_zero
from loadbay.operators.joins import join_dimension
from loadbay.operators.ordered import group_sum, build_ordered_groups, row_number
from loadbay.sinks.workspace import materialise


def allocate(
    parts_df: DataFrame,
    amounts_df: DataFrame,
    key: str,
    part_id: str,
    weight: str,
    amount: str,
) -> DataFrame:
    """Allocate each key's ``amount`` across its parts using the largest remainder method.

    Null and negative weights count as 0; if all weights are 0, the amount is split equally. Shares
    are truncated to whole cents, and leftover cents go to the largest remainders, with ties broken
    by lowest ``part_id``. Returns ``key``, ``part_id`` and ``share`` for parts with a matching key
    in ``amounts_df``.
    """
    # The first join would infer this filter for only one branch reading the parts. The two
    # branches would then differ, causing a second shuffle.
    non_null_df = parts_df.filter(F.isnotnull(key))
    weighted_df = non_null_df.select(
        key, part_id, F.greatest(weight, F.lit(0)).alias("weight")
    )
    totals_df = (
        weighted_df.groupBy(key)
        .agg(F.sum("weight").alias("total_weight"), F.count("*").alias("part_count"))
        .join(
            amounts_df.select(
                key, (null_to_zero(amount) * 100).cast("bigint").alias("cents")
            ),
            key,
        )
    )
    has_weight = F.col("total_weight") > 0
    numerator = F.abs("cents") * F.when(has_weight, F.col("weight")).otherwise(1)
    denominator = F.when(has_weight, F.col("total_weight")).otherwise(
        F.col("part_count")
    )
    shares_df = join_dimension(weighted_df, totals_df, [key], "inner").select(
        key,
        part_id,
        "cents",
        F.call_function("div", numerator, denominator).alias("whole_cents"),
        (denominator - numerator % denominator).alias("shortfall"),
    )
    by_remainder = build_ordered_groups(
        materialise(shares_df, "claims"), [key], ["shortfall", part_id]
    )
    ranked = by_remainder.scan(
        place=row_number(), handed_out=group_sum(F.col("whole_cents"))
    )
    gets_extra_cent = F.col("place") <= F.abs("cents") - F.col("handed_out")
    abs_cents = F.col("whole_cents") + gets_extra_cent.cast("int")
    signed_cents = F.when(F.col("cents") < 0, -abs_cents).otherwise(abs_cents)
    return ranked.rows.select(
        key, part_id, from_cents(signed_cents).cast(MONEY_TYPE).alias("share")
    )
