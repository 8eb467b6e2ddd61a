"""Hash-based surrogate keys, row hashes and key sampling, computed independently for each row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import CheckFailed

UNKNOWN_KEY = -1

_SAMPLING_BUCKETS = 1_000_000_000


def surrogate_key(natural_key: Column) -> Column:
    """Return a deterministic, non-negative 64-bit key, or ``UNKNOWN_KEY`` for a null natural key."""
    hashed = F.shiftrightunsigned(F.xxhash64(natural_key), 1)
    return F.when(natural_key.isNotNull(), hashed).otherwise(UNKNOWN_KEY)


def require_no_collision(df: DataFrame, natural_col: str, surrogate_col: str) -> None:
    """Raise ``CheckFailed`` if two different natural keys share a surrogate key."""
    keys_df = df.groupBy(surrogate_col).agg(
        F.min(natural_col).alias("one"), F.max(natural_col).alias("other")
    )
    collision = keys_df.filter(F.col("one") != F.col("other")).first()
    if collision:
        raise CheckFailed(
            f"{collision.one!r} and {collision.other!r} share the key {collision[surrogate_col]}"
        )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of flat columns, including null flags because Spark's hash skips nulls."""
    return F.xxhash64(*columns, *[F.isnull(column) for column in columns])


def is_sampled(key: Column, fraction: float, seed: int) -> Column:
    """Return whether a key is sampled, consistently across tables and runs. Nulls are excluded."""
    bucket = F.pmod(
        F.xxhash64(F.lit(seed).cast("bigint"), key), F.lit(_SAMPLING_BUCKETS)
    )
    return key.isNotNull() & (bucket < int(fraction * _SAMPLING_BUCKETS))
