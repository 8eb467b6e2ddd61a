"""Data quality checks and column profiling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.money import null_to_zero
from loadbay.functions.text import concat_matching_names
from loadbay.operators.joins import all_of
from loadbay.operators.keys import row_hash


@dataclass(frozen=True)
class ColumnRule:
    """A validation rule for one column. Nulls violate the rule only if ``required`` is set."""

    name: str
    column: str
    holds: Column
    required: bool = False

    @property
    def is_broken(self) -> Column:
        """Whether the row violates the rule; never null."""
        return F.when(F.isnull(self.column), self.required).otherwise(~self.holds)


def violated_rules(rules: Sequence[ColumnRule]) -> Column:
    """Return the comma-separated names of the rules a row violates, or null for a valid row."""
    return concat_matching_names({rule.name: rule.is_broken for rule in rules})


def profile_columns(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return one row of counts and min/max values for each rule's column, using a single scan.

    The scan computes only the value frequencies of each column, and all metrics are derived from
    them. Nulls are counted separately and never as invalid.
    """
    columns = list(dict.fromkeys(rule.column for rule in rules))
    frequencies_df = df.groupingSets([[column] for column in columns], *columns).agg(
        F.count("*").alias("_frequency")
    )
    row_count = F.call_function(
        "div", _count_rows_where(F.lit(True)), F.lit(len(columns))
    )
    metrics = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - _count_rows_where(F.isnotnull(rule.column))).alias(
                "null_count"
            ),
            F.count(rule.column).alias("distinct_count"),
            F.min(rule.column).cast("string").alias("min_value"),
            F.max(rule.column).cast("string").alias("max_value"),
            _count_rows_where(F.isnotnull(rule.column) & ~rule.holds).alias(
                "invalid_count"
            ),
        )
        for rule in rules
    ]
    return frequencies_df.agg(F.array(*metrics).alias("figures")).select(
        F.inline("figures")
    )


def foreign_key_counts(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return one row with counts of the child's rows, null foreign keys and orphaned rows and keys.

    Both sides are reduced to one row per key before the join, so hot keys cause no skew.
    """
    child_keys_df = child_df.groupBy(key).agg(F.count("*").alias("_frequency"))
    parent_keys_df = parent_df.select(key).distinct().withColumn("_known", F.lit(True))
    is_orphan = F.isnotnull(key) & F.isnull("_known")
    return child_keys_df.join(parent_keys_df, key, "left").agg(
        _count_rows_where(F.lit(True)).alias("row_count"),
        _count_rows_where(F.isnull(key)).alias("null_count"),
        _count_rows_where(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def unique_key_counts(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row with counts of distinct, duplicate and conflicting keys.

    A key conflicts if its rows differ in ``value_cols``. Rows with a null in any key column are
    counted separately. Each key is aggregated to a count and two hashes.
    """
    key_stats_df = df.groupBy(*keys).agg(
        F.count("*").alias("_frequency"),
        (F.min(row_hash(value_cols)) != F.max(row_hash(value_cols))).alias(
            "_conflicts"
        ),
    )
    is_non_null = all_of([F.isnotnull(column) for column in keys])
    return key_stats_df.agg(
        _count_rows_where(F.lit(True)).alias("row_count"),
        _count_rows_where(~is_non_null).alias("null_count"),
        F.count_if(is_non_null).alias("key_count"),
        F.count_if(is_non_null & (F.col("_frequency") > 1)).alias("repeated_keys"),
        F.count_if(is_non_null & F.col("_conflicts")).alias("conflicting_keys"),
    )


def _count_rows_where(condition: Column) -> Column:
    return null_to_zero(F.sum(F.when(condition, F.col("_frequency"))))
