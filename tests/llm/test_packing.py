"""Check that sequence packing matches sequential best-fit decreasing and preserves every token."""

import itertools
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadbay.llm.jobs import get_default_tokenizer_path, pack_documents
from loadbay.llm.packing.best_fit import (
    assemble_sequences,
    best_fit_decreasing,
    place_pieces,
)
from loadbay.llm.packing.pieces import TokenEncoder, tokenise_and_chunk
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, to_row_multiset

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "\x85",
    "'s",
    "'LL",
    "a",
    "1",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder() -> TokenEncoder:
    return TokenEncoder(Path(get_default_tokenizer_path()).read_text(encoding="utf-8"))


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            used for used in sequence_lengths if used + length <= capacity
        ]:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def contiguous_fill_lengths(chunks) -> list[int]:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(max_examples=300, derandomize=True, deadline=None)
@given(
    st.dictionaries(st.integers(1, 20), st.integers(1, 30)),
    st.sampled_from([20, 32, 45]),
)
def test_batched_placement_matches_sequential_best_fit(counts, capacity):
    sequence_lengths = Counter()
    for placement in best_fit_decreasing(counts, capacity):
        for i in range(placement.pieces):
            sequence_lengths[
                placement.first_sequence + i % placement.sequences
            ] += placement.length
    assert sorted(sequence_lengths.values()) == reference_best_fit(
        list(Counter(counts).elements()), capacity
    )


def test_packing_plan_stays_small_for_trillions_of_chunks():
    counts = {length: 10**12 // (length + 100) for length in range(1, 2049)}
    placements = list(best_fit_decreasing(counts, 2048))
    assert sum(placement.pieces for placement in placements) == sum(counts.values())
    assert len(placements) < 20_000


@settings(max_examples=500, derandomize=True, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map("".join)
)
def test_fast_encoder_matches_tokenizer(encoder, tokenizer, text):
    assert encoder.encode(text).tolist() == encode_text(tokenizer, text)


def test_encoder_matches_tokenizer_on_full_vocabulary_and_long_whitespace(
    encoder, tokenizer
):
    decoded_tokens = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    for text in ("\n".join(decoded_tokens), " " * 1_100_000 + "x"):
        assert encoder.encode(text).tolist() == encode_text(tokenizer, text)


def test_encoder_supports_other_tokenizer_types():
    path = Path(get_default_tokenizer_path()).with_name("word_bpe_49k.json")
    expected = encode_text(Tokenizer.from_file(str(path)), "Hello,  World")
    assert (
        TokenEncoder(path.read_text(encoding="utf-8")).encode("Hello,  World").tolist()
        == expected
    )


def test_chunking_and_packing_match_reference_on_sample_documents(
    spark, sample_dir, tokenizer
):
    expected = []
    for doc in read_rows(sample_dir, "documents"):
        ids = np.array([*encode_text(tokenizer, doc["text"]), 1], "<u4")
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append(
                (doc["doc_id"], start, len(chunk), zlib.crc32(chunk), len(ids))
            )
    chunks = pack_documents(spark, sample_dir).collect()
    assert sorted(tuple(chunk)[:5] for chunk in chunks) == sorted(expected)
    assert contiguous_fill_lengths(chunks) == reference_best_fit(
        [chunk.length for chunk in chunks], 2048
    )


def test_assembled_sequences_preserve_all_tokens_of_edge_case_rows(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(i, i) for i in range(60))]
    docs = with_conflicting_columns(make_documents(spark, texts), "length", "ids")
    docs = docs.union(docs.selectExpr("null", "text", "length", "ids"))
    placed = place_pieces(
        tokenise_and_chunk(docs, get_default_tokenizer_path(), end_id=1, window=100),
        100,
    )
    actual = Counter()
    for row in assemble_sequences(placed, pad_id=-1, window=100).collect():
        ids, token_count = iter(row.input_ids), sum(row.lengths)
        actual.update(
            (d, *itertools.islice(ids, n)) for d, n in zip(row.doc_ids, row.lengths)
        )
        assert list(ids) == [-1] * (100 - token_count) * (token_count.bit_count() > 1)
    all_ids = [[*encode_text(tokenizer, text), 1] for text in texts]
    assert actual == Counter(
        (doc_id, *ids[start : start + 100])
        for i, ids in enumerate(all_ids)
        for doc_id in (i, None)
        for start in range(0, len(ids), 100)
    )


def test_placement_of_duplicate_rows_is_independent_of_partitioning(spark):
    rows = [(0, 7)] * 2000 + [(doc_id, 1 + doc_id % 32) for doc_id in range(1000)]
    chunks = with_conflicting_columns(
        make_df(spark, "doc_id bigint, length bigint", rows), "offset", "pieces"
    )
    placed = place_pieces(chunks, 32)
    assert contiguous_fill_lengths(placed.collect()) == reference_best_fit(
        [n for _, n in rows], 32
    )
    assert_rows(place_pieces(chunks.repartition(5), 32), to_row_multiset(placed))
    with pytest.raises(ValueError, match="no length from 1 to 31"):
        place_pieces(chunks, 31)
