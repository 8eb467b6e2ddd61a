"""Edit-distance similarity join that avoids an all-pairs comparison.

Signatures are generated so that any two strings within the distance share at least one. Comparing
only strings that share a signature therefore gives an exact result. Two schemes are used:

* Segments (Li, Deng, Wang and Feng, 2011): if a string is split into k + 1 segments, k edits leave
  one intact near its original position. These signatures are few and cheap but prone to skew:
  everyone with the same first name shares one.
* Deletions: two similar strings become equal after deleting a few characters from each. These are
  numerous but selective: only near-identical strings share one, regardless of dataset size.

Segment signatures are used unless one is so frequent that deletion signatures cost less than the
resulting comparisons. The work per string is thus bounded by its length, regardless of block size.

Signatures and records use sort-merge joins, which can spill. Without the hint, Spark estimates the
signatures to be as small as their compressed source strings and broadcasts them all.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import fits_broadcast, join_dimension, semi_join, anti_join
from loadbay.sinks.workspace import materialise

# Cost of generating and shuffling one deletion signature, measured in string comparisons.
DELETION_COST = 2.0


def find_similar_records(
    records: DataFrame,
    record_id: str,
    blocking_key: str,
    text: str,
    max_distance: int,
    deletion_cost: float = DELETION_COST,
) -> DataFrame:
    """Return similar pairs (``id_a`` < ``id_b``) within each block, with their edit ``distance``.

    Identical strings are deduplicated before matching. ``records`` is read several times.
    """
    texts = records.groupBy(
        F.col(blocking_key).alias("block"), F.col(text).alias("text")
    ).count()
    exact_matches = texts.filter(F.col("count") > 1).select(
        "block", "text", "text", F.lit(0)
    )
    pairs = _find_similar_texts(texts.drop("count"), max_distance, deletion_cost).union(
        exact_matches
    )
    for side in ("shorter", "longer"):
        side_records = records.select(blocking_key, text, record_id).toDF(
            "block", side, f"{side}_id"
        )
        pairs = join_dimension(
            side_records.hint("merge"), pairs, ["block", side], "inner"
        )
    shorter_id = F.col("shorter_id")
    longer_id = F.col("longer_id")
    return pairs.filter((F.col("distance") > 0) | (shorter_id < longer_id)).select(
        F.least(shorter_id, longer_id).alias("id_a"),
        F.greatest(shorter_id, longer_id).alias("id_b"),
        F.col("block").alias(blocking_key),
        "distance",
    )


def _find_similar_texts(
    texts: DataFrame, edits: int, deletion_cost: float
) -> DataFrame:
    """Return the distinct pairs of non-identical strings within ``edits`` edits in each block."""
    texts = texts.withColumn("length", F.length("text"))
    join_keys = ["block", "signature"]
    indexed = _segment_signatures(
        texts, [(0, index, 0) for index in range(edits + 1)], edits
    )
    probes = _segment_signatures(texts, _partner_segments(edits), edits)

    deletions_per_text = F.pow(F.col("length") + 1, edits) / math.factorial(edits)
    hot_keys = materialise(
        indexed.groupBy(*join_keys)
        .agg(F.count("*").alias("owners"), F.max(F.length("text")).alias("length"))
        .filter(F.col("owners") > deletion_cost * deletions_per_text)
        .select(*join_keys),
        "crowded",
    )
    hot_keys = (
        F.broadcast(hot_keys) if fits_broadcast(hot_keys) else hot_keys.hint("merge")
    )
    # Probes include a string's own segments, so both sides of a hot key get deletion signatures.
    hot_texts = (
        semi_join(probes, hot_keys, join_keys).select("block", "text").distinct()
    )
    deletions = _deletion_signatures(hot_texts, edits)
    segment_matches = _verified(
        anti_join(indexed, hot_keys, join_keys),
        anti_join(probes, hot_keys, join_keys),
        edits,
    )
    return segment_matches.union(_verified(deletions, deletions, edits)).distinct()


def _verified(offered: DataFrame, sought: DataFrame, edits: int) -> DataFrame:
    """Join candidates on signature and verify their distance. ``offered`` supplies ``shorter``."""
    shorter = F.col("shorter")
    longer = F.col("longer")
    length_diff = F.length(longer) - F.length(shorter)
    return (
        offered.withColumnRenamed("text", "shorter")
        .hint("merge")
        .join(sought.withColumnRenamed("text", "longer"), ["signature", "block"])
        .filter((length_diff > 0) | ((length_diff == 0) & (shorter < longer)))
        .select(
            "block",
            shorter,
            longer,
            F.levenshtein(shorter, longer, edits).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
    )


def _partner_segments(edits: int) -> list[tuple[int, int, int]]:
    """List the (length_diff, index, shift) probes for matches up to ``edits`` characters shorter."""
    return [
        (length_diff, index, shift)
        for length_diff in range(edits + 1)
        for index in range(edits + 1)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= edits - index
    ]


def _segment_signatures(
    texts: DataFrame, segments: list[tuple[int, int, int]], edits: int
) -> DataFrame:
    """Generate one signature per string and (length_diff, index, shift).

    Each hashes the substring at the position of segment ``index`` in a string ``length_diff``
    characters shorter, offset by ``shift``.
    """
    exploded = texts.withColumn(
        "segment", F.explode(F.lit([list(segment) for segment in segments]))
    )
    length_diff, index, shift = (F.col("segment")[i] for i in range(3))
    length = F.col("length") - length_diff
    start, end = (
        (length * boundary / (edits + 1)).cast("int") for boundary in (index, index + 1)
    )
    content = F.substring("text", start + shift + 1, end - start)
    return exploded.select(
        "block", "text", F.xxhash64(length, index, content).alias("signature")
    )


def _deletion_signatures(texts: DataFrame, edits: int) -> DataFrame:
    """Generate a signature for each variant of a string with up to ``edits`` characters deleted.

    Positions are chosen from left to right, and the position past the end is a no-op. Within a
    run of equal characters only the first is tried, since the others give the same result.
    """
    remaining, pos = F.col("rest"), F.col("place")
    variants = texts.withColumns({"rest": F.col("text"), "place": F.lit(1)})
    for _ in range(edits):
        is_run_start = (pos == 1) | (
            F.substring(remaining, pos, 1) != F.substring(remaining, pos - 1, 1)
        )
        variants = (
            variants.withColumn(
                "place", F.explode(F.sequence(pos, F.length(remaining) + 1))
            )
            .filter(is_run_start)
            .withColumn("rest", F.overlay(remaining, F.lit(""), pos, 1))
        )
    return variants.select("block", "text", F.xxhash64(remaining).alias("signature"))
