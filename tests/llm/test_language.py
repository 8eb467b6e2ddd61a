"""Tests for byte network gradients and language identification accuracy on held-out documents."""

import dataclasses
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadbay.llm.jobs import identify_languages
from loadbay.llm.language.identify import (
    LanguageModel,
    fit_language_model,
    with_language,
)
from loadbay.llm.language.network import ByteNetwork, split_into_windows, train_network
from loadbay.llm.sampling import bounded_sample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, to_row_multiset

SYLLABLES = {"common": "ka lo mi ne ru sa", "rare": "да не по ли ко ра"}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    languages = ["common"] * 2000 + ["rare"] * 3
    rows = [
        (n, generate_text(n, 30, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [(None, None, "null"), (-1, "123", "digits"), (-2, "text", None)]
    docs = make_df(spark, "doc_id bigint, text string, lang string", rows)
    return fit_language_model(docs, max_examples=20, steps=100)


def test_gradients_match_finite_differences():
    samples = [generate_text(seed).encode()[:64] for seed in range(4)]
    classes = np.array([0, 1, 2, 1])
    trained = dataclasses.asdict(
        train_network(samples, classes, filters_per_width=2, steps=3)
    )
    parameters = {name: values.astype(float) for name, values in trained.items()}
    windows = split_into_windows(samples)[0]
    rng = np.random.default_rng(0)

    def loss(name, step):
        perturbed = ByteNetwork(**parameters | {name: parameters[name] + step})
        return -np.log(perturbed.probabilities(windows)[range(4), classes]).mean()

    for name, gradient in ByteNetwork(**parameters).gradients(windows, classes).items():
        # Mask the zero padding of narrow filters, which is not trainable.
        step = 1e-6 * rng.standard_normal(gradient.shape) * (parameters[name] != 0)
        finite_difference = (loss(name, step) - loss(name, -step)) / 2
        assert finite_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions = collect_by_id(identify_languages(spark, sample_dir))
    docs = read_rows(sample_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert {doc["doc_id"] for doc in held_out} == {
        n for n, row in predictions.items() if row.held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        >= 0.98
    )
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )


def test_learns_rare_language_and_predicts_from_full_text(model):
    assert model.languages == ("common", "rare")
    long_text = generate_text(1, 5_000, SYLLABLES["common"]) + generate_text(
        2, 20_000, SYLLABLES["rare"]
    )
    assert [lang for lang, _ in model.predict([long_text, "KALO MINE!!"])] == [
        "rare",
        "common",
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "score", "lang"
    )
    predictions = with_language(docs.union(docs), model)
    assert predictions.filter(
        "score between 0 and 1 and lang = 'mine'"
    ).count() == 2 * len(EDGE_CASE_TEXTS)
    undetermined = predictions.filter("lang_pred = 'und'").select("doc_id", "score")
    assert_rows(undetermined, [(0, 0), (1, 0), (2, 0), (5, 0)] * 2)
    assert LanguageModel().predict(["words"]) == [("und", 0)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).select(
        F.col("id").alias("doc_id"), (F.col("id") < 9).alias("is_rare")
    )
    sample = bounded_sample(df, 100, F.col("is_rare"))
    assert_rows(sample.groupBy("is_rare").count(), [(True, 9), (False, 50)])
    assert_rows(
        bounded_sample(df.repartition(3), 100, F.col("is_rare")),
        to_row_multiset(sample),
    )


def test_sample_deduplicates_rows(spark):
    df = spark.range(150).select(F.least("id", F.lit(60)).alias("doc_id"))
    assert_rows(bounded_sample(df, 100), zip(range(61)))
