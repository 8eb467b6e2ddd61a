"""Quality filter for training documents: a fixed base rule, then a learned decision list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.quality.decision_list import DecisionList, learn_decision_list
from loadbay.llm.quality.statistics import RATIOS
from loadbay.operators.joins import join_dimension

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
RULE_STATISTICS = ("n_words", *RATIOS)


def learn_quality_rules(stats_df: DataFrame, labels_df: DataFrame) -> DecisionList:
    """Learn rules that predict a ``quality`` label of 0 among documents that pass the base rule.

    ``stats_df`` is the output of ``with_statistics``. Labelled documents are used without sampling.
    Null ids and labels are ignored. If a document has multiple labels, the lowest is used.
    """
    min_labels_df = labels_df.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    base_passed_df = stats_df.filter(~_fails_base_rule()).select(
        "doc_id", *RULE_STATISTICS
    )
    examples_df = join_dimension(base_passed_df, min_labels_df, ["doc_id"], "inner")
    return learn_decision_list(examples_df, RULE_STATISTICS, F.col("quality") == 0)


def with_quality_verdict(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rejected_by`` (the text of the rejecting rule).

    Null and empty texts fail the base rule. Existing columns with these names are overwritten.
    """
    rejected_by = F.when(_fails_base_rule(), "base rule").otherwise(rules.first_match())
    flag_columns = {"base_failed": _fails_base_rule(), "kept": F.isnull(rejected_by)}
    return stats_df.withColumns({**flag_columns, "rejected_by": rejected_by})


def _fails_base_rule() -> Column:
    word_count = F.col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
