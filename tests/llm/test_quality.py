"""Check text statistics against reference counts and rule learning against known patterns."""

import random
from collections import Counter

from pyspark.sql import functions as F

from loadbay.llm.quality.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from loadbay.llm.quality.rules import learn_quality_rules, with_quality_verdict
from loadbay.llm.quality.statistics import with_statistics
from loadbay.llm.tables import read_corpus_table
from loadbay.sinks.workspace import materialise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_rows, get_executed_plan, make_df

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_labelled_examples(spark, is_bad, count=1500):
    rng = random.Random(1)
    points = [[rng.uniform(-1, 1) for _ in "xyz"] for _ in range(count)]
    rows = [
        (doc_id, *point, is_bad(*point, rng)) for doc_id, point in enumerate(points)
    ]
    return make_df(
        spark, "doc_id bigint, x double, y double, z double, bad boolean", rows
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(0)
    alphabet = ["a", "b", "#", " ", " ", " ", "\n"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=length)) for length in range(0, 600, 3)
    ]
    stats = with_statistics(make_documents(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows(
        stats, [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    )


def test_statistics_are_computed_once_without_python_udf_or_shuffle(spark, sample_dir):
    stats = with_statistics(read_corpus_table(spark, sample_dir, "documents"))
    plan = get_executed_plan(with_quality_verdict(stats, DecisionList()).filter("kept"))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("Generate") == 1


def test_sequential_covering_learns_conjunction_and_second_rule(spark):
    def is_bad(x, y, z, _):
        return (x > 0.2 and y <= -0.1) or z > 0.8

    examples = make_labelled_examples(spark, is_bad, 3000)
    rules = learn_decision_list(examples.filter("doc_id < 2000"), "xyz", F.col("bad"))
    rule_features = [
        {condition.statistic for condition in rule.conditions} for rule in rules.rules
    ]
    assert {"x", "y"} in rule_features and {"z"} in rule_features
    misclassified = examples.filter("doc_id >= 2000").filter(
        F.isnotnull(rules.first_match()) != F.col("bad")
    )
    assert misclassified.count() < 20


def test_prunes_rules_fitted_to_noise(spark):
    noise = make_labelled_examples(spark, lambda x, y, z, rng: rng.random() < 0.2)
    assert learn_decision_list(noise, "xyz", F.col("bad")) == DecisionList()


def test_first_matching_rule_applies_and_null_matches_no_rule(spark):
    high_rule, low_rule = (
        Rule((Condition("x", True, threshold),), bad=5, good=0)
        for threshold in (2.0, 0.5)
    )
    df = make_df(spark, "x double", zip([3.0, 1.0, 0.5, None, float("nan")]))
    matches = [
        row[0]
        for row in df.select(
            DecisionList((high_rule, low_rule)).first_match()
        ).collect()
    ]
    assert matches == ["x > 2", "x > 0.5", None, None, None]
    assert (
        str(DecisionList((high_rule,)))
        == "reject if x > 2  (5 bad, 0 good)\notherwise keep"
    )


def test_rules_generalise_to_held_out_labels(spark, sample_dir):
    stats = materialise(
        with_statistics(read_corpus_table(spark, sample_dir, "documents")), "m"
    )
    labels = read_corpus_table(spark, sample_dir, "labels")
    rules = learn_quality_rules(stats, labels.filter("doc_id % 3 > 0"))
    predictions = with_quality_verdict(stats, rules).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in predictions.filter("not base_failed").collect()
    )
    assert (
        confusion_matrix[0, False] >= 5
        and confusion_matrix[0, True] + confusion_matrix[1, False] <= 1
    )


def test_falls_back_to_base_rule_without_valid_labels(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [None, "too short", generate_text(1)]),
        "kept",
        "n_words",
        "value",
    )
    stats = with_statistics(docs.union(docs))
    labels = make_df(
        spark, "doc_id bigint, quality int", [(None, 0), (2, None), (0, 0), (0, 1)]
    )
    predictions = with_quality_verdict(stats, learn_quality_rules(stats, labels))
    expected = [(0, False, "mine"), (2, False, "mine"), (60, True, "mine")]
    assert_rows(predictions.select("n_words", "kept", "value"), expected * 2)
