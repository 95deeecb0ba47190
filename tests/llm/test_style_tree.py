"""All sites and pages in this module are synthetic."""

import html
import re
from random import Random

import pytest

from herdpool.llm import queries
from herdpool.llm.page_layout import parse_page
from herdpool.llm.style_tree import (
    extract_main_text,
    parse_pages,
    build_site_style_tree,
)
from herdpool.llm.tables import read_corpus_table
from tests.llm.corpus import random_sentence, read_stored_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted

MENU = '<ul><li><a href="/a">Home</a><li><a href="/b">About us</a></ul>'
LEGAL = (
    "This site is run by nobody, and nothing that it says is advice of any kind. " * 12
)

# The markup has no semantic hints that distinguish content from boilerplate.
NON_SEMANTIC_LAYOUTS = [
    f"<div>{MENU}</div><div><h1>{{title}}</h1>{{body}}</div><div><p>{LEGAL}<p>{LEGAL}!</div>",
    f"<table><tr><td>{MENU}<td><b>{{title}}</b><br>{{body}}<td>{{other}}<tr><td>{LEGAL}</table>",
    '<div class="x1"><h1>{title}</h1><div class="x2">Tell a friend about this page</div>{body}</div>',
    '<div class="a"><h1>The Site</h1></div><div class="b"><h1>{title}</h1></div><div class="c">{body}</div>'
    '<div class="d"><p>{other}</p></div>',
]
SEMANTIC_LAYOUTS = [
    f"<header><h1>The Site</h1>{MENU}</header><main><article><header><h1>{{title}}</h1></header>{{body}}"
    '<footer>{other}</footer></article><section id="comments">{comments}</section></main><aside>{other}</aside>',
    '<div class="cookieNotice">{other}</div><div class="page has-sidebar"><div class="post"><h1><a href="/">{title}</a>'
    '</h1><div class="ad-slot">{other}</div>{body}<form>{other}<input></form></div>'
    '<div class="comment-list">{comments}</div></div>',
    '<form id="page"><div role="navigation">{other}</div><div><h1>{title}</h1>{body}</div></form>',
    '<h1>{title}</h1>{body}<p class="copyright">{other}</p><p hidden>{other}</p>',
    "<h1>{title}</h1><div><article>{body}</article></div><div><p>{other}<p>{other}</div>",
]


def make_pages_df(spark, values):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", values)
    )


def generate_sites(layouts: list[str], n_pages: int) -> tuple[list[tuple], list[tuple]]:
    rng, pages, expected = Random(n_pages), [], []
    for site, layout in enumerate(layouts):
        for _ in range(n_pages):
            title, *body = (
                random_sentence(rng, n) for n in (5, *[30] * rng.randint(2, 4))
            )
            comments = "".join(
                f"<article><p>{random_sentence(rng, 60)}</p></article>"
                for _ in range(5)
            )
            parts = {
                "title": title,
                "body": "".join(f"<p>{line}</p>" for line in body),
                "comments": comments,
            }
            expected.append((len(pages), "\n".join([title, *body])))
            markup = layout.format(other=random_sentence(rng, 12), **parts)
            pages.append((len(pages), f"https://s{site}.example/", markup))
    return pages, expected


def read_stored_articles(data_dir: str) -> list[tuple]:
    articles = []
    for page_id, markup in sorted(
        read_stored_rows(data_dir, "pages", "page_id", "html")
    ):
        parts = re.split(
            "<[^>]+>", markup.partition("<article>")[2].partition("</article>")[0]
        )
        articles.append(
            (
                page_id,
                "\n".join(
                    filter(
                        None, (" ".join(html.unescape(part).split()) for part in parts)
                    )
                ),
            )
        )
    return articles


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<P>a &amp;lt; <B>b</B>c\n\t d&nbsp;e&#x21;<p>f<br/>g",
            ["a &lt; bc d e!", "f", "g"],
        ),
        (
            'a<script>"</p>"</SCRIPT >b<!-- <p> -->c<style>p{}</style><svg><text>x</text></svg>d',
            ["abcd"],
        ),
        (
            '<p title="a > b" x=it\'s>1 < 2 <span class="ad">buy</span>> 0</p></div></b>',
            ["1 < 2 > 0"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><button>go</button><svg/>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("<head><title>t</title><body><p><b>a<br><p>b<!-- never closed", ["a", "b"]),
        (
            '<h2 id="comments">a</h2><div style="display: none"><p>b</div>c<a href="x',
            ["a", "c"],
        ),
        pytest.param(f"a&#{'9' * 5000};b", ["a\ufffdb"], id="overlong reference"),
    ],
)
def test_parses_malformed_markup_into_blocks(markup, blocks):
    assert [block.text for block in parse_page("site", markup)[1]] == blocks


def test_importance_is_entropy_across_pages_of_a_host(spark):
    markup = ["<div>same</div><div>one</div>", "<div>same</div><div><p>two</div>"]
    parsed_df = parse_pages(
        make_pages_df(
            spark,
            [
                (1, "http://a.example/1", markup[0]),
                (2, "//me@A.example:80/2", markup[1]),
            ],
        )
    )
    actual = collect_sorted(
        build_site_style_tree(parsed_df).filter("chars > 0"),
        "n_pages",
        "chars",
        "presentation",
        "content",
    )
    assert actual == [pytest.approx((2, 3, 1, 1)), pytest.approx((2, 4, 0, 0))]


def test_style_tree_removes_boilerplate_without_markup_hints(spark):
    pages, expected = generate_sites(NON_SEMANTIC_LAYOUTS, 6)
    assert (
        collect_sorted(
            extract_main_text(make_pages_df(spark, pages), trust_markup=False),
            "page_id",
            "text",
        )
        == expected
    )


def test_optional_banner_does_not_misalign_other_nodes(spark):
    pages, expected = generate_sites(
        [
            NON_SEMANTIC_LAYOUTS[0],
            "<div>We are closed on Sundays.</div>" + NON_SEMANTIC_LAYOUTS[0],
        ],
        8,
    )
    same_site_pages = [
        (page_id, "https://one.example", markup) for page_id, _, markup in pages
    ]
    assert (
        collect_sorted(
            extract_main_text(make_pages_df(spark, same_site_pages)), "page_id", "text"
        )
        == expected
    )


def test_preserves_article_lists_tables_and_blockquotes(spark):
    rng, pages, expected = Random(0), [], []
    for page_id in range(12):
        title, lead, *cells, quote = (
            random_sentence(rng, n) for n in (5, 9, 3, 3, 40, 40, 30)
        )
        body = "<ul><li>{}<li>{}</ul><table><tr><td>{}<td>{}<td>Yes</table>".format(
            *cells
        )
        markup = f"<div>{MENU}</div><div><h1>{title}</h1><p>{lead}{body}<blockquote>{quote}</blockquote></div>"
        pages.append((page_id, "https://one.example", markup))
        expected.append((page_id, "\n".join([title, lead, *cells, "Yes", quote])))
    assert (
        collect_sorted(
            extract_main_text(make_pages_df(spark, pages)), "page_id", "text"
        )
        == expected
    )


@pytest.mark.parametrize("n_pages", [1, 5])
def test_removes_semantically_marked_boilerplate_even_if_it_varies(spark, n_pages):
    pages, expected = generate_sites(SEMANTIC_LAYOUTS, n_pages)
    assert (
        collect_sorted(
            extract_main_text(make_pages_df(spark, pages)), "page_id", "text"
        )
        == expected
    )


def test_extracts_text_from_edge_case_rows(spark):
    duplicate_markup = "<article><h1>Title</h1><p>Same line<p>Same line<ul><li>An item</ul></article><footer>Bye</footer>"
    cases = [
        (None, None, "bare text", "bare text"),
        (1, "https://a.example", None, ""),
        (2, "no host", "", ""),
        *[
            (
                3,
                "https://b.example",
                duplicate_markup,
                "Title\nSame line\nSame line\nAn item",
            )
        ]
        * 3,
        (
            4,
            "https://c.example",
            f"<nav>{MENU}</nav><article></article><footer>Bye</footer>",
            "",
        ),
        (5, "https://d.example", "<div><b>" * 20_000 + "deep", "deep"),
        (
            6,
            "https://e.example",
            "<p>line" * 50_000 + "<a " * 50_000,
            "\n".join(["line"] * 50_000),
        ),
    ]
    result_df = extract_main_text(make_pages_df(spark, [case[:3] for case in cases]))
    assert collect_sorted(result_df) == [
        (page_id, url, text) for page_id, url, _, text in cases
    ]
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def test_extracts_articles_from_stored_pages(spark, data_dir):
    expected = [
        (page_id, text, len(text)) for page_id, text in read_stored_articles(data_dir)
    ]
    assert (
        collect_sorted(
            queries.main_texts(spark, data_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_extracts_articles_from_stored_pages_without_markup_hints(spark, data_root):
    folder = str(data_root / "sf0.1")
    actual = collect_sorted(
        extract_main_text(
            read_corpus_table(spark, folder, "pages"), trust_markup=False
        ),
        "page_id",
        "text",
    )
    assert len({*actual} & {*read_stored_articles(folder)}) >= 0.99 * len(actual)
