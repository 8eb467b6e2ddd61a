"""Tests for template inference and article extraction on synthetic sites."""

import html
import re
import time

import pytest

from loadbay.llm.extraction.articles import main_text, with_main_text
from loadbay.llm.extraction.outline import OutlineParser
from loadbay.llm.extraction.templates import (
    TemplateToken,
    infer_templates,
    resolve_class_nesting,
)
from loadbay.llm.jobs import extract_articles
from loadbay.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df


def make_text_blocks(page_id: int) -> list[str]:
    return [
        generate_text(page_id, 4),
        *(generate_text(100 * page_id + n, 70) for n in range(2 + page_id % 3)),
    ]


def make_unmarked_page(page_id: int) -> str:
    """Build a page with no semantic markup, so boilerplate is only found by comparing pages."""
    title, *paragraphs = make_text_blocks(page_id)
    seeds = range(50 * page_id, 50 * page_id + 2)
    comments = "".join(
        f"<div class=r><h4>user {seed}</h4>{generate_text(seed, 8)}</div>"
        for seed in seeds
    )
    return f"""<body><div class=a>Welcome to the Daily Example<ul><li>News<li>Sport</ul></div>
        <div class=b><h1>{title}</h1>
          <div class="c post-{page_id}">{"".join(f"<p>{text}" for text in paragraphs)}
            <div class=d>Tell your friends about this story</div></div>
          {f"<div class=e>{comments}</div>" if page_id % 2 else ""}</div>
        <div class=f>Buy {generate_text(-page_id, 5)} today</div><div class=g>All rights reserved</div>"""


def run_extraction(spark, rows):
    pages_df = with_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], rows), "text", "host", "template", "tokens"
    )
    return with_main_text(pages_df, infer_templates(pages_df))


def test_template_removes_boilerplate_without_semantic_markup(spark):
    rows = [
        (n, f"https://Daily.example:80/{n}", make_unmarked_page(n))
        for n in range(1, 13)
    ]
    duplicate_rows = [
        (n, "http://daily.example/copy", make_unmarked_page(1)) for n in range(20, 50)
    ]
    other_host_row = (99, "https://other.example/", make_unmarked_page(1))
    results_by_id = collect_by_id(
        run_extraction(spark, [*rows, *duplicate_rows, other_host_row]), "page_id"
    )
    assert all(
        results_by_id[n].text == "\n".join(make_text_blocks(n)) for n in range(1, 13)
    )
    assert results_by_id[20].text == results_by_id[1].text
    assert "All rights reserved" in results_by_id[99].text


def test_equivalence_classes_group_by_occurrence_vector_and_nest_in_slots(spark):
    rows = [(n, "https://daily.example/", make_unmarked_page(n)) for n in range(1, 13)]
    ((_, members),) = infer_templates(make_df(spark, SCHEMAS["pages"], rows)).collect()
    page_tokens = [OutlineParser().outline(page).tokens for *_, page in rows]
    class_vectors = {
        (m.class_id, tuple(tokens.count(m.token) for tokens in page_tokens))
        for m in members
    }
    assert (
        len(class_vectors)
        == len(dict(class_vectors))
        == len({vector for _, vector in class_vectors})
        >= 4
    )
    (root_class_id,) = {member.class_id for member in members if member.slot is None}
    assert dict(class_vectors)[root_class_id] == (1,) * 12
    assert {member.slot for member in members} <= {
        None,
        *(member.token for member in members),
    }


@pytest.mark.parametrize(
    ("page", "slots"),
    [
        ("A x y x y B C", {0: None, 1: ord("A")}),
        ("A x B y C", {0: None}),
        ("A C B x y", {1: None}),
        ("A B y x C", {0: None}),
    ],
)
def test_nesting_excludes_out_of_order_and_overlapping_classes(page, slots):
    template = {
        ord(token): TemplateToken(ord(token), class_id, rank, len(tokens))
        for class_id, tokens in enumerate(["ABC", "xy"])
        for rank, token in enumerate(tokens)
    }
    assert (
        resolve_class_nesting([ord(token) for token in page.split()], template) == slots
    )


def test_keeps_paragraph_shared_by_all_articles_on_small_host(spark):
    articles = [
        [*make_text_blocks(page_id), "A much quoted line."] for page_id in range(4)
    ]
    pages = [
        "<article>" + "".join(f"<p>{block}</p>" for block in blocks)
        for blocks in articles
    ]
    result_df = run_extraction(
        spark, [(n, "//small.example", page) for n, page in enumerate(pages)]
    )
    assert_rows(
        result_df.select("page_id", "text"), enumerate(map("\n".join, articles))
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; &#x1F600;&eacute;  b\n c<b>d</b><br>e<p>f",
            "a &lt; 😀é b cd\ne\nf",
        ),
        (
            '<script>"</p>"</script><STYLE>p{}</style><!-- <p>x --><p title="a>b">y < z',
            "y < z",
        ),
        ("<nav>menu</nav><aside>side</aside><form>Name</form>body<footer>foot", "body"),
        (
            "<article><header><h1>T</h1></header>x<div id=comments>no</div></article>",
            "T\nx",
        ),
        (
            '<div class="has-sidebar">x</div><div class="cookie-notice">y</div><p hidden>z',
            "x",
        ),
        ("</div></p><p>x <a href=/>y</a><li><a href=/>Home</a><svg/>", "x y"),
        ("x<!-- never closed <p>y", "x"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
)
def test_extracts_text_from_markup_without_template(page, text):
    assert main_text(OutlineParser().outline(page), {}) == text


def test_parses_pathological_markup_in_linear_time():
    start_time = time.process_time()
    for fragment in ("<div>", "</p>", "<a b='", "<", "<!--", "<script ", '<p x="'):
        OutlineParser().outline(fragment * 50_000)
    assert time.process_time() - start_time < 20


def test_extracts_text_for_every_edge_case_row(spark):
    rows = [
        (1, url, text)
        for url in (None, "", "http://a.example")
        for text in EDGE_CASE_TEXTS
    ]
    result_df = run_extraction(spark, rows).filter("host = 'mine'")
    assert_rows(
        result_df.select("text"),
        [(" ".join((text or "").split()),) for *_, text in rows],
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(extract_articles(spark, sample_dir), expected)


ARTICLE_HTML = "<h1>Title</h1><p>The whole story</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<form id=page><nav>Home</nav>Search<article>{ARTICLE_HTML}<div class=ad>Buy</div></article>",
        f'<div class="page sidebar-left"><article>{ARTICLE_HTML}</article></div>',
        f'<article class="post comments-open">{ARTICLE_HTML}</article>',
        f"<article>{ARTICLE_HTML}</article><aside><article>{ARTICLE_HTML}<p>and more</article></aside>",
        f"<div class=mainNav>Home</div>{ARTICLE_HTML}<div class=userComments>Nice</div>",
        f"<div class=hasSidebar>{ARTICLE_HTML}<video>Cannot be played</video></div>",
        "<header>Site</header><main><header><h1>Title</h1></header>The whole story</main>",
        "<h1>Title<span hidden>!</h1>The <ins class=ad><span>Buy</span> it</ins><span>whole story",
    ],
)
def test_extracts_exact_article_text_despite_misleading_markup(page):
    assert main_text(OutlineParser().outline(page), {}) == "Title\nThe whole story"
