"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import numpy as np
import pytest

from bookloom.llm import jobs
from bookloom.llm.corpus import read_corpus
from bookloom.llm.main_text import extract_main_text, build_suffix_array
from bookloom.llm.markup import extract_page_content
from tests.llm.odd import create_documents_df, prose
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
COOKIE_NOTICE = "We use small files to remember your visit to this site."


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a &amp;amp; b&#33;\n c<b>d</b><br>e<p> </p>1 < 2",
            ["a &amp; b! cd", "e", "1 < 2"],
        ),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>x --><STYLE>p{}</STYLE><p title='a>b'>x<!-- open",
            ["x"],
        ),
        (
            "<p>out<article><header><h1>Title</h1>by me</header><p>body<footer>f</footer></article>",
            ["Title", "body"],
        ),
        (
            "<header><h1>Site</h1></header><div class='has-sidebar'>text</div><div id=side-ad>buy</div>",
            ["text"],
        ),
        (
            "<main><p>text<div class='comments'><article>first!</article></div><form>Send</form></main>after",
            ["text"],
        ),
        (
            "<ul><li><a href=/>Home</a><li class=promo>Sale<li>Tip with <a href=/>a link</a></ul>",
            ["Tip with a link"],
        ),
        (
            "<p class=notice>Closed today<p>Open <span hidden>x</span>again</div></b><a href='cut",
            ["Open again"],
        ),
        ("<div>" * 20_000 + "deep" + "<a b='" * 20_000, ["deep"]),
    ],
    ids=range(8),
)
def test_removes_markup_and_tagged_boilerplate(page, blocks):
    assert extract_page_content(page).blocks == blocks


def test_suffix_array_is_sorted_up_to_max_depth():
    tokens = np.append([0, 1, 2], np.random.default_rng(1).integers(3, size=500))
    order, is_new_prefix = build_suffix_array(tokens, 5)
    prefixes = [tuple(tokens[i : i + 5]) for i in range(len(tokens))]
    assert order.tolist() == sorted(range(len(tokens)), key=prefixes.__getitem__)
    assert is_new_prefix.sum() == len(set(prefixes))


@pytest.mark.parametrize("shard_bytes", [1 << 20, 700])
def test_removes_untagged_host_template_regardless_of_shard_size(spark, shard_bytes):
    pages, expected = [], []

    def add_page(url, page_html, expected_text):
        pages.append((len(pages), url, page_html))
        expected.append((len(expected), url, expected_text, len(expected_text)))

    for n in range(20):
        news_text = f"{prose(n % 17, 30)}\nYes."
        news_html = (
            f"<div>{COOKIE_NOTICE}</div><p>{news_text.replace(chr(10), '<p>')}<p>{n}"
        )
        add_page(
            f"https://News.example/{n}",
            f"{news_html}<div>Share</div><div>Printed by Acme Ltd</div>",
            f"{news_text}\n{n}",
        )
        blog_text = f"{prose(n, 30)}\n{COOKIE_NOTICE}" if n % 2 else prose(n, 30)
        blog_html = f"<article><p>{blog_text.replace(chr(10), '<p>')}<p>Thanks for reading, and tell your friends.</article>"
        add_page(f"http://blog.example:80/{n}", blog_html, blog_text)
    for url in ("https://copies.example/a", "https://copies.example/b", None, None):
        add_page(url, f"<p>{COOKIE_NOTICE}", COOKIE_NOTICE)
    add_page(
        "https://other.example/",
        f"<p>{COOKIE_NOTICE}<p>{prose(1, 50_000)}",
        f"{COOKIE_NOTICE}\n{prose(1, 50_000)}",
    )
    add_page("https://news.example/null", None, "")
    add_page("not a url", "", "")
    pages, expected = [(None, None, "x"), pages[0], *pages], [
        (None, None, "x", 1),
        expected[0],
        *expected,
    ]

    result_df = extract_main_text(
        create_documents_df(spark, pages, PAGES_SCHEMA), shard_bytes=shard_bytes
    )
    assert collect_sorted_rows(result_df.drop("n_template_blocks")) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(create_documents_df(spark, [], PAGES_SCHEMA)).collect() == []
    )


def test_extracts_only_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, _, page_html in collect_sorted_rows(
        read_corpus(spark, sample_dir, "pages")
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        expected.append(
            (
                page_id,
                "\n".join(
                    " ".join(html.unescape(part).split())
                    for part in parts
                    if part.strip()
                ),
            )
        )
    assert (
        collect_sorted_rows(
            jobs.extract_page_texts(spark, sample_dir).select("page_id", "text")
        )
        == expected
    )
