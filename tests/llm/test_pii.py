"""Tests for PII regex patterns, belief propagation and tagging. All personal data here is synthetic."""

import dataclasses
import itertools
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm.pii.detect import fit_pii_tagger, redact_pii, with_pii_spans
from loadbay.llm.pii.patterns import find_pattern_spans
from loadbay.llm.pii.skip_chain import SkipChainTagger, TokenGraph
from loadbay.llm.pii.supervision import generate_synthetic_examples
from loadbay.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.-+( 017é😀",
    "@b.c",
    "255",
    "256",
    "1.2.",
    "4111111111111111",
    "+49 30 1234",
]


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    luhn = sum(
        d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def get_tagged_spans(tagger: SkipChainTagger, text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in tagger.tag([text])[0]]


@pytest.fixture(scope="module")
def tagger(spark, sample_dir) -> SkipChainTagger:
    return fit_pii_tagger(read_corpus_table(spark, sample_dir, "documents"))


@settings(max_examples=1000, derandomize=True, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_pattern_matching_takes_linear_time_on_repetitive_input():
    start_time = time.process_time()
    for text in (
        "a" * 10**6 + "@",
        "1" * 10**6,
        " @a.b" * 10**5,
        "9" * 5000 + ".1.1.1",
    ):
        assert find_pattern_spans(text) == []
    assert time.process_time() - start_time < 20


def test_belief_propagation_is_exact_on_chain_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(0)
    vocabulary = np.empty(0, np.uint64)
    weights = rng.normal(0, 0.2, (13, 1024, 3))
    edges = rng.normal(0, 0.5, (2, 3, 3))
    model = SkipChainTagger(("a", "b"), vocabulary, weights, edges)
    for text, skip_edge_count, tolerance in (
        ("Abel met , Bert", 0, 1e-9),
        ("Abel met , ÁBEL", 1, 0.01),
    ):
        graph = TokenGraph([text], vocabulary)
        unary = sum(table[values] for table, values in zip(weights, graph.features))
        hubs, spokes = graph.skip_edges(unary.T)
        exact = np.zeros((3, graph.size))
        labels = np.zeros(graph.size, int)
        for assignment in itertools.product(range(3), repeat=4):
            labels[graph.nodes] = assignment
            pairwise = (
                edges[0][labels[:-1], labels[1:]],
                edges[1][labels[hubs], labels[spokes]],
            )
            exact[assignment, graph.nodes] += np.exp(
                sum(map(sum, (unary[graph.nodes, assignment], *pairwise)))
            )
        beliefs = np.exp(model.propagate(graph)[0])[:, graph.nodes]
        exact = exact[:, graph.nodes]
        assert len(hubs) == skip_edge_count
        assert (
            np.abs(beliefs / beliefs.sum(axis=0) - exact / exact.sum(axis=0)).max()
            < tolerance
        )


def test_skip_edges_propagate_evidence_to_distant_similar_mentions(tagger):
    filler = generate_text(1, 300)
    text = f"then Okafor left {filler} said Mrs. Okafor and {filler} so ÓKAFOR agreed"
    assert get_tagged_spans(tagger, text) == [
        ("name", "Okafor"),
        ("name", "Okafor"),
        ("name", "ÓKAFOR"),
    ]
    assert get_tagged_spans(tagger, text.replace("Mrs. ", "")) == []
    chain_only = dataclasses.replace(
        tagger, edges=tagger.edges * np.float32([[[1]], [[0]]])
    )
    assert get_tagged_spans(chain_only, text) == [("name", "Okafor")]


def test_evidence_does_not_leak_across_documents(tagger):
    texts = ["we asked Dr. Okafor", "Okafor left", "", "it was Dr."]
    assert tagger.tag(texts * 2) == [[("name", 13, 19)], [], [], []] * 2


def test_detects_held_out_mentions_with_few_false_positives(tagger, sample_dir):
    texts, expected = zip(
        *generate_synthetic_examples([generate_text(seed) for seed in range(77)], 300)
    )
    predicted = tagger.tag(texts)

    def to_char_labels(spans_by_text):
        spans = [(i, span) for i, spans in enumerate(spans_by_text) for span in spans]
        return {
            (i, s.kind, offset) for i, s in spans for offset in range(s.start, s.end)
        }

    true_positives = len(to_char_labels(predicted) & to_char_labels(expected))
    assert true_positives >= 0.93 * len(
        to_char_labels(expected)
    ) and true_positives >= 0.95 * len(to_char_labels(predicted))
    clean_texts = [row["text"] for row in read_rows(sample_dir, "documents")]
    clean_texts = [text for text in clean_texts if not re.search("[0-9]{3}", text)]
    assert sum(map(bool, tagger.tag(clean_texts))) <= 0.005 * len(clean_texts)


@pytest.mark.parametrize(("recased", "most"), [(str.upper, 0.01), (str.title, 0.05)])
def test_capitalisation_alone_rarely_causes_false_positives(
    tagger, sample_dir, recased, most
):
    texts = [recased(row["text"]) for row in read_rows(sample_dir, "documents")]
    clean_texts = [text for text in texts if not re.search("[0-9]{3}", text)]
    assert sum(map(bool, tagger.tag(clean_texts))) <= most * len(clean_texts)


def test_spans_use_code_point_offsets_and_are_empty_for_edge_case_rows(spark, tagger):
    docs = with_conflicting_columns(
        make_documents(spark, ["😀 a@b.example 10.0.0.1", *EDGE_CASE_TEXTS[:-1]]),
        "spans",
    )
    pii_docs = with_pii_spans(docs.union(docs), tagger).filter("size(spans) > 0")
    assert_rows(
        pii_docs.select("doc_id", "spans"),
        [(0, (("email", 2, 13), ("ip", 14, 22)))] * 2,
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, tagger):
    cases = {
        "write to 10.0.0.1@b.example, or +1 (555) 010-0199.": "write to [EMAIL], or [PHONE].",
        'set token = "9f8a7b6c5d4e3f2a1b0c" there': 'set token = "[SECRET]" there',
        "4111 1111 1111 1111 or 999.1.1.1": "[CARD] or 999.1.1.1",
        "ring (555) 010-0199 today": "ring [IDENTIFIER] today",
        "": "",
        None: None,
    }
    assert_rows(
        redact_pii(make_documents(spark, cases), tagger), enumerate(cases.values())
    )
