"""Extract article text from the data slots of each host's page template."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.columns import text_or_empty, temp_column_name, expand_struct
from loadbay.llm.extraction.outline import Block, Outline, OutlineParser
from loadbay.llm.extraction.templates import (
    TemplateToken,
    Template,
    find_container_end,
    extract_host,
    resolve_class_nesting,
    iter_templates,
)
from loadbay.operators.joins import join_dimension

# Restrict extraction to <main> or <article> if it has at least this share of the remaining text.
MIN_LANDMARK_SHARE = 0.25


def with_main_text(pages_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article from each page's full ``html``, one block per line.

    ``templates_df`` is the output of ``infer_templates`` for these or earlier pages. Template text
    and slots outside the article container are removed. Markup heuristics strip boilerplate (menus,
    ads, forms, comments, etc.) from the remaining content, and also apply to hosts with no template.

    Null or text-free ``html`` yields an empty string. A null or hostless ``url`` matches no template.
    All rows are preserved, including duplicates, and any existing ``text`` column is replaced.
    """

    @F.arrow_udf("string")
    def extract_text(
        hosts: pa.Array, template_tokens: pa.Array, documents: pa.Array
    ) -> pa.Array:
        parser = OutlineParser()
        templates = iter_templates(
            pa.record_batch({"host": hosts, "template": template_tokens})
        )
        outlines = (parser.outline(page.as_py()) for page in documents)
        return pa.array(list(map(main_text, outlines, templates)), pa.string())

    host_col = temp_column_name()
    template_col = temp_column_name()
    lookup_df = templates_df.select(
        F.col("host").alias(host_col), F.col("template").alias(template_col)
    )
    joined_df = join_dimension(
        pages_df.withColumn(host_col, extract_host()), lookup_df, [host_col]
    )
    text = extract_text(host_col, template_col, text_or_empty("html")).alias("text")
    return expand_struct(joined_df, F.struct(text)).drop(host_col, template_col)


def main_text(outline: Outline, template: Template) -> str:
    """Return the article's text blocks in document order, joined by newlines."""
    blocks = list(_extract_article_blocks(outline, template))
    for landmark in ("in_main", "in_article"):
        candidates = [block for block in blocks if getattr(block.element, landmark)]
        if candidates and _total_text_length(
            candidates
        ) >= MIN_LANDMARK_SHARE * _total_text_length(blocks):
            blocks = candidates
    return "\n".join(block.text for block in blocks)


def _extract_article_blocks(outline: Outline, template: Template) -> Iterator[Block]:
    """Yield non-template prose blocks from the headline to the end of the article container."""
    valid_classes = resolve_class_nesting(outline.tokens, template)
    template_tokens = {
        position: template[token]
        for position, token in enumerate(outline.tokens)
        if token in template and template[token].class_id in valid_classes
    }
    blocks = {
        position: block
        for position, block in outline.blocks.items()
        if block.is_prose and not _is_template_text(position, block, template_tokens)
    }
    start, end = 0, len(outline.tokens)
    if containers := [
        position for position, token in template_tokens.items() if token.holds_article
    ]:
        start, end = containers[-1], find_container_end(outline.tokens, containers[-1])
        headlines = [
            pos
            for pos, block in blocks.items()
            if block.element.tag == "h1" and pos < end
        ]
        start = min([start, *headlines[-1:]])
    return (block for position, block in blocks.items() if start <= position < end)


def _is_template_text(
    position: int, block: Block, template_tokens: dict[int, TemplateToken]
) -> bool:
    """Check whether a block's text is part of the template.

    On a small host, a paragraph shared by several articles also ends up in an equivalence class.
    Inside <article>, text therefore counts as template text only if its element belongs to the
    same class and contains no other text.
    """
    current = template_tokens.get(position)
    previous = template_tokens.get(position - 1)
    if current is None or not block.element.in_article:
        return current is not None
    return (
        block.element.tag != "h1"
        and previous is not None
        and previous.class_id == current.class_id
    )


def _total_text_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)
