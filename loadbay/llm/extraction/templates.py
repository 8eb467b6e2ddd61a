"""Infer each host's page template (Arasu and Garcia-Molina, 2003).

Tokens emitted by the same part of a template occur equally often on any given page, so tokens with
the same occurrence vector over a host's pages form an equivalence class. A frequent class is valid
if its tokens always appear in the same order and it is nested within a single slot (the gap between
two tokens) of any enclosing class. The nested valid classes form the template; slots hold the data.
"""

import itertools
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.columns import text_or_empty, expand_struct
from loadbay.llm.extraction.outline import (
    CLOSES,
    OPENS_CONTAINER,
    TEXT,
    OutlineParser,
    get_token_kind,
)
from loadbay.operators.joins import join_dimension
from loadbay.operators.ranking import top_n_per_group
from loadbay.sinks.workspace import materialise

# Maximum share of its pages on which a valid class may be out of order or improperly nested.
MAX_MISMATCH_RATIO = 0.1
# An article container must hold more than this share of the non-template prose on its pages.
MIN_ARTICLE_SHARE = 0.6

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
)
_OUTLINE_TYPE = pa.struct(
    {"tokens": pa.list_(pa.int64()), "prose": pa.list_(pa.int32())}
)
_OBSERVATION_FIELDS = (
    "token",
    "times",
    "misfits",
    "slot",
    "prose_within",
    "prose_on_page",
)


class TemplateToken(NamedTuple):
    """A token at index ``rank`` in an equivalence class of ``size`` tokens.

    ``slot`` is the enclosing class's token that this class follows, or None at the top level.
    ``holds_article`` marks a token that opens a container of the main text.
    """

    token: int
    class_id: int
    rank: int
    size: int
    slot: int | None = None
    holds_article: bool = False


Template = dict[int, TemplateToken]


def extract_host(url_col: str = "url") -> Column:
    """Extract the lowercase host from a URL, or null if it has none."""
    return F.nullif(
        F.lower(F.regexp_extract(text_or_empty(url_col), _HOST_PATTERN, 1)), F.lit("")
    )


def infer_templates(
    pages_df: DataFrame, min_pages: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Infer a ``template`` per ``host``, as a list of ``TemplateToken`` sorted by class and rank.

    Hosts without a template are omitted. All pages are used, deduplicated by their prose. A class
    is frequent if it occurs on at least ``min_pages`` pages and ``min_share`` of its host's pages,
    which bounds a template to ``1 / min_share`` times the average page length. Work is partitioned
    by token, not by host.
    """
    outlines_df = _distinct_outlines(pages_df)
    classes_df = materialise(
        _find_frequent_classes(outlines_df, min_pages, min_share), "token-classes"
    )
    # The inner join drops pages whose host has no frequent classes.
    observations_df = join_dimension(
        outlines_df, _collect_templates_by_host(classes_df), ["host"], "inner"
    ).mapInArrow(
        _evaluate_classes,
        ", ".join(["host string", *(f"{name} bigint" for name in _OBSERVATION_FIELDS)]),
    )
    holds_article = (F.max("times") == 1) & (
        F.sum("prose_within") > MIN_ARTICLE_SHARE * F.sum("prose_on_page")
    )
    token_stats_df = observations_df.groupBy("host", "token").agg(
        F.min("slot").alias("slot"),
        holds_article.alias("holds_article"),
        (F.sum("misfits") <= MAX_MISMATCH_RATIO * F.count("*")).alias("is_valid"),
    )
    valid_df = classes_df.join(
        token_stats_df.filter("is_valid").drop("is_valid"), ["host", "token"]
    )
    return materialise(_collect_templates_by_host(valid_df), "templates")


def iter_templates(batch: pa.RecordBatch) -> Iterator[Template]:
    """Yield each row's ``template`` as a dict keyed by token (empty if null), cached per host."""
    cache: dict[str | None, Template] = {}
    for host, members in zip(batch["host"].to_pylist(), batch["template"]):
        if host not in cache:
            cache[host] = {
                member["token"]: TemplateToken(**member)
                for member in members.as_py() or []
            }
        yield cache[host]


def resolve_class_nesting(
    tokens: Sequence[int], template: Template
) -> dict[int, int | None]:
    """Map each class that is correctly ordered and nested on a page to its enclosing slot.

    If two classes overlap without nesting, the one with fewer tokens is discarded.
    """
    template_tokens = [template[token] for token in tokens if token in template]
    while True:
        slots, mismatch = _parse_nesting(template_tokens)
        if mismatch is None:
            return slots
        template_tokens = [
            token for token in template_tokens if token.class_id != mismatch.class_id
        ]


def find_container_end(tokens: Sequence[int], start: int) -> int:
    """Return the position of the token that closes the container opened at ``start``."""
    return tokens.index(tokens[start] - OPENS_CONTAINER + CLOSES, start)


def _parse_nesting(
    tokens: Sequence[TemplateToken],
) -> tuple[dict[int, int | None], TemplateToken | None]:
    """Return each class's slot and a token of the first misordered or misnested class, if any."""
    slots, stack = {}, []
    for current in tokens:
        if current.rank == 0:
            slots.setdefault(current.class_id, stack[-1].token if stack else None)
        elif stack and _is_next_in_class(current, stack[-1]):
            stack.pop()
        elif any(_is_next_in_class(current, previous) for previous in stack):
            return slots, min(stack[-1], current, key=lambda token: token.size)
        else:
            return slots, current
        if current.rank < current.size - 1:
            stack.append(current)
    return slots, stack[-1] if stack else None


def _is_next_in_class(current: TemplateToken, previous: TemplateToken) -> bool:
    return current.class_id == previous.class_id and current.rank == previous.rank + 1


def _distinct_outlines(pages_df: DataFrame) -> DataFrame:
    """Materialise each page's ``tokens`` and ``prose`` lengths, deduplicated by host and content."""

    @F.arrow_udf("tokens array<bigint>, prose array<int>")
    def parse_outlines(documents: pa.Array) -> pa.Array:
        parser = OutlineParser()
        outlines = (parser.outline(page.as_py()) for page in documents)
        return pa.array(
            [(outline.tokens, outline.prose_lengths()) for outline in outlines],
            _OUTLINE_TYPE,
        )

    with_host_df = pages_df.select(extract_host().alias("host"), "html").filter(
        F.isnotnull("host")
    )
    prose_tokens = F.filter("tokens", lambda _, position: F.col("prose")[position] > 0)
    parsed_df = expand_struct(with_host_df, parse_outlines(text_or_empty("html")))
    keyed_df = parsed_df.select(
        "host", F.xxhash64(prose_tokens).alias("page"), "tokens", "prose"
    )
    distinct_df = top_n_per_group(
        keyed_df, ["host", "page"], [F.xxhash64("tokens", "prose")], 1
    )
    return materialise(distinct_df.drop("place"), "outlines")


def _find_frequent_classes(
    outlines_df: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return the tokens of frequent classes that contain markup, ranked by position in the page.

    A full occurrence vector has one entry per page of the host. It is fingerprinted by two random
    projections instead, which tasks can compute with partial aggregation.
    """
    first_seen_df = outlines_df.select(
        "host", F.posexplode(F.array_distinct("tokens")).alias("at", "token")
    )
    occurrences_df = outlines_df.select(
        "host", "page", F.explode("tokens").alias("token")
    )
    hash_halves = [F.shiftright("page", 32), F.shiftright(F.shiftleft("page", 32), 32)]
    token_stats_df = (
        first_seen_df.unionByName(occurrences_df, allowMissingColumns=True)
        .groupBy("host", "token")
        .agg(
            F.count("at").alias("pages"),
            F.sum("at").alias("places"),
            F.xxhash64(*map(F.sum, hash_halves)).alias("class_id"),
        )
        .filter(F.col("pages") >= min_pages)
    )
    with_page_count_df = join_dimension(
        token_stats_df, outlines_df.groupBy("host").count(), ["host"], "inner"
    )
    classes_df = (
        with_page_count_df.filter(F.col("pages") >= min_share * F.col("count"))
        .groupBy("host", "class_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("places", "token")))["token"].alias(
                "tokens"
            )
        )
        .filter(F.exists("tokens", lambda token: token.bitwiseAND(3) != TEXT))
    )
    ranked_tokens = F.posexplode("tokens").alias("rank", "token")
    return classes_df.select(
        "host", "class_id", ranked_tokens, F.size("tokens").alias("size")
    )


def _collect_templates_by_host(tokens_df: DataFrame) -> DataFrame:
    fields = ["class_id", "rank", *tokens_df.drop("host", "class_id", "rank").columns]
    sorted_tokens = F.sort_array(F.collect_list(F.struct(*fields)))
    return tokens_df.groupBy("host").agg(sorted_tokens.alias("template"))


def _evaluate_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(
        {"host": pa.string(), **dict.fromkeys(_OBSERVATION_FIELDS, pa.int64())}
    )
    for batch in batches:
        rows = []
        hosts = batch["host"].to_pylist()
        templates = iter_templates(batch)
        for host, tokens, prose_lengths, template in zip(
            hosts, batch["tokens"], batch["prose"], templates
        ):
            outline = [
                values.values.to_numpy().tolist() for values in (tokens, prose_lengths)
            ]
            rows += [
                (host, *observation)
                for observation in _iter_token_observations(*outline, template)
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _iter_token_observations(
    tokens: list[int], prose_lengths: list[int], template: Template
) -> Iterator[tuple]:
    """Yield a tuple of ``_OBSERVATION_FIELDS`` for each distinct template token on a page."""
    slots = resolve_class_nesting(tokens, template)
    content_lengths = (
        0 if token in template else length
        for token, length in zip(tokens, prose_lengths)
    )
    prefix_sums = list(itertools.accumulate(content_lengths))
    positions = dict(zip(tokens, itertools.count()))
    for token, count in Counter(filter(template.__contains__, tokens)).items():
        prose_within = 0
        class_id = template[token].class_id
        if get_token_kind(token) == OPENS_CONTAINER:
            start = positions[token]
            prose_within = (
                prefix_sums[find_container_end(tokens, start)] - prefix_sums[start]
            )
        yield token, count, int(class_id not in slots), slots.get(
            class_id
        ), prose_within, prefix_sums[-1]
