"""Tokenise an HTML page into block-level start tags, end tags and text.

Each token is a hash that includes the DOM path, so the same tag or text under a different path
produces a different token. Missing and unmatched end tags are repaired during parsing.
"""

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# A token's two lowest bits encode its kind. A container is an element that may hold the article.
TEXT, OPENS, OPENS_CONTAINER, CLOSES = range(4)

CONTAINER_TAGS = frozenset("article center div main section td".split())
# Semantic elements that are not article content.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | BOILERPLATE_TAGS
    | HEADING_TAGS
    | frozenset(
        """address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li ol p
    pre summary table tbody tfoot th thead tr ul""".split()
    )
)
# Open elements that each start tag implicitly closes. Any block element closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, {"p", *HEADING_TAGS}),
}
# Keywords in class, id and role attributes that indicate boilerplate.
AD_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_KEYWORDS = AD_KEYWORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup related replies share sidebar social subscribe""".split()
)
# Inline elements whose text is skipped if they are hidden or marked as ads.
INLINE_TAGS = frozenset("ins small span".split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (?P<unseen>script|style|title|textarea|noscript|template|iframe|select|svg
            |audio|video|canvas|object)
          (?=[\s>]) [^>]* (?: (?<=/)> | .*?(?:</(?P=unseen)\s*>|\Z) )
        | (?P<end>/?) (?P<tag>[a-z][^\s/>]*)
          (?P<attributes> (?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )* ) >?
        | [!?][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LETTERS = re.compile("[a-z]+")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
# CSS classes such as "has-sidebar" or "layout-with-menu" refer to a nearby element, not this one.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    """An open HTML element, with context derived from its own markup and its ancestors'.

    ``furniture`` is the token position of the innermost enclosing boilerplate element, if any.
    """

    tag: str = ""
    path: int = 0
    furniture: int | None = None
    in_main: bool = False
    in_article: bool = False


class StartTagInfo(NamedTuple):
    """Properties parsed from a single start tag. ``name`` identifies the element in DOM paths."""

    name: str
    is_furniture: bool
    is_hidden_or_advert: bool
    is_main: bool


class Block(NamedTuple):
    """The visible text between two block boundaries."""

    text: str
    element: Element
    is_link: bool

    @property
    def is_prose(self) -> bool:
        """Whether the block is candidate article content, based on its markup."""
        return self.element.furniture is None and (
            self.element.in_article or not self.is_link
        )


@dataclass
class Outline:
    """A page's token sequence and its text blocks, keyed by token position."""

    tokens: list[int] = field(default_factory=list)
    blocks: dict[int, Block] = field(default_factory=dict)

    def prose_lengths(self) -> list[int]:
        """Return the prose character count for each token, or 0 for non-prose tokens."""
        lengths = [0] * len(self.tokens)
        for position, block in self.blocks.items():
            lengths[position] = len(block.text) if block.is_prose else 0
        return lengths


def get_token_kind(token: int) -> int:
    """Return the token's kind: ``TEXT``, ``OPENS``, ``OPENS_CONTAINER`` or ``CLOSES``."""
    return token & 3


class OutlineParser:
    """Reusable HTML parser that runs in linear time per page, even on malformed markup."""

    def __init__(self):
        self._describe = functools.lru_cache(maxsize=4096)(_describe)

    def outline(self, page: str) -> Outline:
        """Parse a full HTML page into an outline."""
        self._outline, self._open, self._open_tags = Outline(), [Element()], Counter()
        self._parts, self._in_link, self._has_plain_text = [], False, False
        self._skipped_depth = offset = 0
        for match in _MARKUP.finditer(page):
            if offset < match.start():
                self._add_text(page[offset : match.start()])
            offset = match.end()
            _, is_end_tag, tag, attributes = match.groups("")
            tag = tag.lower()
            if tag == "a":
                self._in_link = not is_end_tag and "href" in attributes.lower()
            elif tag in ("br", "hr"):
                self._end_block()
            elif tag in BLOCK_TAGS:
                self._end_block()
                if is_end_tag:
                    self._end_element(tag)
                else:
                    self._start_element(tag, attributes)
            elif tag in INLINE_TAGS and not attributes.endswith("/"):
                self._pass_inline(tag, attributes, bool(is_end_tag))
        self._add_text(page[offset:])
        self._end_block()
        while len(self._open) > 1:
            self._close_innermost()
        _unmark_article_wrapper(self._outline.blocks)
        return self._outline

    def _pass_inline(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        """Skip a hidden or ad element until its end tag or the end of the enclosing block."""
        if self._skipped_depth:
            self._skipped_depth += -1 if is_end_tag else 1
        elif (
            not is_end_tag
            and self._describe(tag, attributes, False).is_hidden_or_advert
        ):
            self._skipped_depth = 1

    def _add_text(self, raw: str) -> None:
        if self._skipped_depth:
            return
        text = (
            html.unescape(_OVERLONG_CHAR_REFERENCE.sub("�", raw)) if "&" in raw else raw
        )
        self._parts.append(text)
        self._has_plain_text |= not self._in_link and any(map(str.isalnum, text))

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._open[-1]
            is_link = not self._has_plain_text and any(map(str.isalnum, text))
            self._outline.blocks[len(self._outline.tokens)] = Block(
                text, element, is_link
            )
            self._outline.tokens.append(_hash_token(text, element.path) | TEXT)
        self._parts, self._has_plain_text, self._skipped_depth = [], False, 0

    def _start_element(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close_innermost()
        parent = self._open[-1]
        tag_info = self._describe(tag, attributes, parent.in_article or parent.in_main)
        boilerplate_start = (
            len(self._outline.tokens) if tag_info.is_furniture else parent.furniture
        )
        element = Element(
            tag,
            _hash_token(tag_info.name, parent.path),
            None if tag_info.is_main else boilerplate_start,
            tag_info.is_main or parent.in_main,
            tag == "article" or parent.in_article,
        )
        is_container = tag in CONTAINER_TAGS and not parent.in_article
        self._outline.tokens.append(
            element.path | (OPENS_CONTAINER if is_container else OPENS)
        )
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end_element(self, tag: str) -> None:
        if open_count := self._open_tags[tag]:
            while self._open_tags[tag] == open_count:
                self._close_innermost()

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._outline.tokens.append(element.path | CLOSES)
        self._in_link = False


def _unmark_article_wrapper(blocks: dict[int, Block]) -> None:
    """Clear the boilerplate marker on an article wrapped in a form or a class like "sidebar-left".

    A boilerplate element is treated as a wrapper if its article has a headline and is the page's
    longest text, and no article outside boilerplate has a headline.
    """
    elements = (block.element for block in blocks.values())
    candidates = {
        elem.furniture for elem in elements if elem.in_article and elem.tag == "h1"
    }
    if not candidates or None in candidates:
        return
    lengths = Counter()
    for block in blocks.values():
        if block.is_prose or block.element.in_article:
            lengths[block.element.furniture] += len(block.text)
    if (wrapper := max(lengths, key=lengths.get)) in candidates:
        for position, block in blocks.items():
            if block.element.furniture == wrapper and block.element.in_article:
                blocks[position] = block._replace(
                    element=block.element._replace(furniture=None)
                )


def _describe(tag: str, attributes: str, in_landmark: bool) -> StartTagInfo:
    """Parse and classify a start tag. A header inside <main> or <article> is not boilerplate.

    The name excludes digits and all CSS classes but the first, since those vary between pages.
    """
    normalised = _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
    values = {name: "".join(groups) for name, *groups in _ATTRIBUTE.findall(normalised)}
    labels = [values.get(name, "") for name in ("class", "id", "role")]
    keywords = set(_LETTERS.findall(_MODIFIER_CLASS.sub("", " ".join(labels))))
    boilerplate_hints = (keywords & BOILERPLATE_KEYWORDS) | ({tag} & BOILERPLATE_TAGS)
    if in_landmark:
        boilerplate_hints.discard("header")
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return StartTagInfo(
        name=" ".join([tag, *_LETTERS.findall("".join(" ".join(labels).split()[:1]))]),
        is_furniture=is_hidden or bool(boilerplate_hints),
        is_hidden_or_advert=is_hidden or bool(keywords & AD_KEYWORDS),
        is_main="main" in (tag, values.get("role")),
    )


def _hash_token(text: str, path: int) -> int:
    """Hash text and path to a non-negative int64, reserving the two lowest bits for the kind."""
    return xxhash.xxh64_intdigest(text.encode(), path) >> 3 << 2
