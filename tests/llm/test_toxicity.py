"""Check the FTRL optimiser against the textbook algorithm and toxicity scores on held-out documents."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest

from loadbay.llm.jobs import score_toxicity
from loadbay.llm.tokens import tokenise
from loadbay.llm.toxicity import (
    Ftrl,
    ToxicityModel,
    fit_examples,
    fit_toxicity_model,
    with_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic phrases. Both classes use the same words in different order, so only word pairs separate them.
TOXIC_PHRASES = ("utter fool", "you {} rat")
HARMLESS_PHRASES = ("fool utter", "rat {} you")


def make_text_with_phrase(seed: int, phrase: str) -> str:
    return f"{generate_text(seed, 15)} {phrase.format(generate_text(-seed, 1))} {generate_text(seed + 9999, 15)}"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs = make_documents(
        spark,
        [
            make_text_with_phrase(n, (TOXIC_PHRASES + HARMLESS_PHRASES * 2)[n % 6])
            for n in range(900)
        ],
    )
    labels = [(n, int(n % 6 < 2)) for n in range(900)] + [
        (None, 1),
        (2, None),
        (3, 7),
        (0, 0),
    ]
    return fit_toxicity_model(
        docs.union(docs), make_df(spark, LABELS_SCHEMA, labels), shard_chars=60_000
    )


def test_ftrl_matches_per_coordinate_reference():
    rng = np.random.default_rng(5)
    ftrl = Ftrl(l1=0.5, passes=1)
    examples = [rng.choice(12, 4, replace=False) for _ in range(200)]
    labels = np.array([0 in example for example in examples], int)
    values = rng.uniform(0.5, 2, 12)
    z, n = [0.0] * 12, [0.0] * 12

    def weight(i):
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return (
            0
            if abs(z[i]) <= ftrl.l1
            else -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator
        )

    for row in np.random.default_rng(0).permutation(200):
        predicted = 1 / (
            1 + math.exp(-sum(weight(i) * values[i] for i in examples[row]))
        )
        for i in examples[row]:
            gradient = (predicted - labels[row]) * values[i]
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / ftrl.alpha
            z[i], n[i] = z[i] + gradient - sigma * weight(i), n[i] + gradient**2
    assert ftrl.fit(examples, labels, values) == pytest.approx(
        [weight(i) for i in range(12)]
    )


def test_tokenise_matches_reference_regex_and_ignores_case_and_accents():
    texts = ["Müller's 2nd  try-out!", "", "😀 MULLER\n2ND x", " "]
    tokens = tokenise(texts)
    matches = [
        (n, m) for n, text in enumerate(texts) for m in re.finditer(r"\w+|\S", text)
    ]
    token_spans = zip(tokens.text_no, tokens.start, tokens.end, strict=True)
    assert list(token_spans) == [
        (text_index, *match.span()) for text_index, match in matches
    ]
    assert len(set(tokens.word)) == len(matches) - 2
    assert tokens.word[0] == tokenise(["so muller"]).word[1]


def test_sparse_model_learns_bigrams_and_skip_grams(model):
    scores = model.scores(
        pa.array(
            [
                make_text_with_phrase(5000, phrase)
                for phrase in TOXIC_PHRASES + HARMLESS_PHRASES
            ]
        )
    )
    assert list(scores >= 0.5) == [True, True, False, False]
    assert len(model.weights) < 500


def test_harmless_word_can_be_toxic_when_repeated():
    def make_text_with_repeats(seed: int, repeats: int) -> str:
        return " rat ".join(
            generate_text(seed + 1000 * part, 12) for part in range(repeats + 1)
        )

    labels = [int(n % 3 == 0) for n in range(600)]
    texts = [
        (
            make_text_with_repeats(n, 3)
            if labels[n]
            else f"{make_text_with_repeats(n, 1)} {generate_text(-n, 24)}"
        )
        for n in range(600)
    ]
    model = fit_examples(pa.table({"text": texts, "toxic": labels}), Ftrl())
    scores = model.scores(
        pa.array([make_text_with_repeats(700, repeats) for repeats in (0, 1, 3)])
    )
    assert list(scores >= 0.5) == [False, False, True]
    assert model.scores(pa.array(["rat " * 10])) == model.scores(
        pa.array(["rat " * 1000])
    )


def test_flags_toxicity_at_end_of_long_text_but_not_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} UTTER, fool!"]
    scored = with_toxicity(
        with_conflicting_columns(make_documents(spark, texts), "score", "predicted"),
        model,
    )
    predictions = scored.filter("score between 0 and 1").select("doc_id", "predicted")
    assert_rows(predictions, enumerate([0] * len(EDGE_CASE_TEXTS) + [1]))


def test_model_fitted_without_labels_returns_neutral_score(spark):
    docs = make_documents(spark, ["any text", None])
    scored = with_toxicity(
        docs, fit_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, []))
    )
    assert_rows(scored.select("score"), [(0.5,)] * 2)


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    predictions = collect_by_id(score_toxicity(spark, source_dir))
    labels = [
        row
        for row in read_rows(source_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(
        [(r["toxic"], predictions[r["doc_id"]].predicted) for r in labels]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.8 and y_pred[y_true == 0].mean() <= 0.01
