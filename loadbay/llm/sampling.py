"""Training samples of bounded size."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.columns import text_or_empty, uniform, temp_column_name
from loadbay.operators.joins import join_null_safe
from loadbay.sinks.workspace import materialise_with_count


def bounded_sample(
    df: DataFrame, max_rows: int, stratum: Column | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by hash, independently of partitioning.

    Each value of ``stratum`` gets an equal quota. Rows are prefiltered map-side, so that little
    more than the sample is shuffled.
    """
    stratum_col = temp_column_name()
    size_col = temp_column_name()
    rank_col = temp_column_name()
    stratified = df.withColumn(stratum_col, F.lit(0) if stratum is None else stratum)
    counts = stratified.groupBy(stratum_col).agg(F.count("*").alias(size_col))
    sizes, num_strata = materialise_with_count(counts, "strata", F.lit(True))
    if num_strata > max_rows:
        raise ValueError(
            f"a sample of {max_rows} rows cannot cover {num_strata} strata"
        )
    quota = max_rows // max(num_strata, 1)
    # Oversample so that the probability of a stratum missing its quota is below one in a billion.
    oversampled_quota = quota + 6 * math.sqrt(quota) + 25
    sample_key = uniform(F.struct(*df.columns), "training sample")
    if num_strata == 1:
        # A join on a constant key would be planned as a nested loop join.
        candidates = stratified.filter(
            sample_key * sizes.first()[size_col] <= oversampled_quota
        )
    else:
        is_candidate = sample_key * F.col(size_col) <= oversampled_quota
        candidates = join_null_safe(
            stratified, F.broadcast(sizes), [stratum_col], "inner", is_candidate
        )
    window = Window.partitionBy(stratum_col).orderBy(sample_key, *df.columns)
    ranked = candidates.distinct().withColumn(rank_col, F.row_number().over(window))
    return ranked.filter(F.col(rank_col) <= quota).select(*df.columns)


def excerpt(max_chars: int) -> Column:
    """Return up to ``max_chars`` characters of ``text``, at an offset hashed from ``doc_id``."""
    text = text_or_empty()
    num_offsets = F.greatest(F.length(text) - max_chars, F.lit(0)) + 1
    return F.substring(text, F.pmod(F.hash("doc_id"), num_offsets) + 1, max_chars)
