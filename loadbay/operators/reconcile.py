"""Source-to-target reconciliation using aggregate totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import CheckFailed
from loadbay.functions.money import null_to_zero
from loadbay.operators.joins import all_of, join_null_safe
from loadbay.operators.keys import row_hash

_MAX_MISMATCHES_SHOWN = 5


def reconcile(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two summaries, each with one row per key, using a null-safe full outer join.

    Each non-key column becomes ``source_<name>`` and ``target_<name>``, with 0 for missing values.
    ``verdict`` is ``source_only``, ``target_only``, ``differs`` or ``equal``.
    """
    measures = [column for column in source.columns if column not in keys]
    joined = join_null_safe(
        source.select(*keys, F.struct(*measures).alias("source")),
        target.select(*keys, F.struct(*measures).alias("target")),
        keys,
        "full",
    )
    is_equal = all_of(
        [
            null_to_zero(f"source.{name}") == null_to_zero(f"target.{name}")
            for name in measures
        ]
    )
    verdict = (
        F.when(F.col("target").isNull(), "source_only")
        .when(F.col("source").isNull(), "target_only")
        .when(is_equal, "equal")
        .otherwise("differs")
    )
    measure_cols = [
        null_to_zero(f"{side}.{name}").alias(f"{side}_{name}")
        for name in measures
        for side in ("source", "target")
    ]
    return joined.select(*keys, *measure_cols, verdict.alias("verdict"))


def assert_reconciled(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``CheckFailed`` with sample mismatches if the two summaries differ."""
    mismatches = reconcile(source, target, keys).filter(F.col("verdict") != "equal")
    examples = mismatches.select(F.to_json(F.struct("*"))).take(_MAX_MISMATCHES_SHOWN)
    if examples:
        raise CheckFailed(
            "source and target differ: " + ", ".join(row[0] for row in examples)
        )


def checksum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row ``count`` and an order-independent ``checksum`` of all columns per key."""
    checksum = F.sum(row_hash(df.columns).cast("decimal(28,0)"))
    return df.groupBy(*keys).agg(
        F.count("*").alias("count"), checksum.alias("checksum")
    )
