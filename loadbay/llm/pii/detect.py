"""Detect and redact PII in documents."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.columns import text_or_empty, expand_struct
from loadbay.llm.pii.patterns import Span, find_pattern_spans
from loadbay.llm.pii.skip_chain import SkipChainTagger, train_tagger
from loadbay.llm.pii.supervision import generate_synthetic_examples
from loadbay.llm.sampling import bounded_sample, excerpt
from loadbay.llm.tokens import batch_by_characters

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def fit_pii_tagger(
    docs_df: DataFrame, max_examples: int = 3_000, excerpt_chars: int = 200
) -> SkipChainTagger:
    """Fit a tagger for names, identifiers and secrets without labelled data.

    The corpus's non-PII vocabulary is learned from excerpts of ``excerpt_chars`` characters,
    sampled from at most ``max_examples`` documents. An empty corpus still yields a working tagger.
    If labelled examples are available, pass them to ``train_tagger`` instead.
    """
    excerpts_df = docs_df.select("doc_id", excerpt(excerpt_chars).alias("excerpt"))
    sample = sorted(
        row.excerpt for row in bounded_sample(excerpts_df, max_examples).collect()
    )
    return train_tagger(generate_synthetic_examples(sample, max_examples))


def with_pii_spans(docs_df: DataFrame, tagger: SkipChainTagger) -> DataFrame:
    """Add ``spans``, each with a ``kind`` and ``start``/``end`` code point offsets into ``text``.

    Regex spans come first, followed by tagger spans sorted by kind and start. Tagger spans fully
    covered by regex spans are dropped. Null and empty texts have no spans. All rows are preserved,
    and an existing ``spans`` column is overwritten.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _detect_spans(texts, tagger)], _SPANS_TYPE
        )

    return expand_struct(docs_df, F.struct(find_spans(text_or_empty()).alias("spans")))


def redact_pii(docs_df: DataFrame, tagger: SkipChainTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving nulls.

    Overlapping spans share the first span's placeholder. All rows and other columns are preserved.
    """

    @F.arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        results = _detect_spans(texts, tagger)
        return pa.array(
            [_redact_text(*result) if result[1] else None for result in results],
            pa.string(),
        )

    return docs_df.withColumn(
        "text", F.coalesce(redact_or_null(text_or_empty()), "text")
    )


def _detect_spans(
    texts: pa.Array, tagger: SkipChainTagger
) -> Iterator[tuple[str, list[Span]]]:
    for batch in batch_by_characters(texts):
        for text, tagger_spans in zip(batch, tagger.tag(batch)):
            pattern_spans, covered_mask = find_pattern_spans(text), bytearray(len(text))
            for _, start, end in pattern_spans:
                covered_mask[start:end] = b"\1" * (end - start)
            yield text, pattern_spans + sorted(
                s for s in tagger_spans if 0 in covered_mask[s.start : s.end]
            )


def _redact_text(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
