"""Tests for HTML text extraction. All pages and hosts are synthetic, and some are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tendertrace.llm.extraction import extract_main_text, select_content_paths
from tendertrace.llm.jobs import page_texts
from tendertrace.llm.markup import parse
from tests.llm.corpus import (
    collect_multiset,
    collect_by_id,
    make_df,
    generate_text,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = generate_text(0, 60)


def extract_top_ranked_text(source):
    page = parse(source)
    return "".join(page.text_at(path) for path in page.ranked_paths()[:1])


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<article><h1>A &amp; B</h1><p><b>one\n two<br><p>th<i>r</i>ee&nbsp;&#x34;<br>five</article>",
            "A & B\n\none two\n\nthree 4 five",
        ),
        (
            "<head><title>t</title><style>p{}</style></head><p>a<script>x='</p>'</script>b<!-- <p>c -->",
            "ab",
        ),
        ("<P TITLE='a > b'>1 < 2 &lt;p&gt;</P>", "1 < 2 <p>"),
        (
            f"<nav>{LONG_TEXT}</nav><main><p>short</p></main><aside>{LONG_TEXT}</aside><footer>{LONG_TEXT}",
            "short",
        ),
        (
            f"<div class='cookie-notice'>{LONG_TEXT}</div>"
            "<article><p>a<div class='ad'>buy</div><p>b<form>c</form></article>",
            "a\n\nb",
        ),
        (
            f"<article><p>post</p><section id='comments'><article><p>{LONG_TEXT}</article></section></article>",
            "post",
        ),
        (
            "<header>site</header><article><header><h1>title</h1></header><ul><li>a<li>b</ul></article>",
            "title\n\na\n\nb",
        ),
        (
            f"<div class='post'><h1>title</h1><div><p>{LONG_TEXT}</div></div><div><a href=x>{LONG_TEXT}</a></div>",
            f"title\n\n{LONG_TEXT}",
        ),
        (
            "<body class='sidebar'><form><div class='has-sidebar'><article>wrapped</article></div></form>",
            "wrapped",
        ),
        (
            f"<form><div class='layout sidebar-left'><div class='content'><h1>title</h1><p>{LONG_TEXT}</div></div></form>",
            f"title\n\n{LONG_TEXT}",
        ),
        (
            "<p>seen<span hidden>not</span><p style='display: none'>nor<p>see <a href=x>this</a>",
            "seen\n\nsee this",
        ),
        (
            "<article><h2 id='related-work'>Related work</h2>"
            "<pre>x <span class='hljs-comment'># y</span></pre></article>",
            "Related work\n\nx # y",
        ),
        ("<nav>menu</nav><div class='ad'>buy</div><article></article>", ""),
        ("</div></p>bare <a href='cut", "bare"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:24],
)
def test_extracts_main_text_from_single_page(source, expected):
    assert extract_top_ranked_text(source) == expected


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>x", "<a href='", "<", "<!--", "<p>x</b>", '<i a="']
)
def test_long_malformed_pages_take_linear_time(piece):
    extract_top_ranked_text(piece * 50_000)


@given(
    st.lists(
        st.sampled_from(
            "<div> </div> <p> </p> <a> </a> <nav> <li> <svg> </svg> <h1> <article> < > ' x &".split()
        )
    )
)
def test_blocks_are_non_empty_with_normalised_whitespace(fragments):
    text = extract_top_ranked_text(" ".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def make_story_html(story_id, article, comments):
    return f"<div class='story item-{story_id}'><p>{article}</p></div><div class='talk'><p>{comments}</p></div>"


def test_host_content_paths_override_page_ranking(spark):
    misleading_html = make_story_html(9, "brief", LONG_TEXT)
    rows = [
        (n, f"https://News.example:443/{n}", make_story_html(n, LONG_TEXT, "first!"))
        for n in range(4)
    ]
    rows += [
        (n, f"http://news.example/{n}", f"<section><p>other layout {n}</section>")
        for n in (4, 5)
    ]
    rows += [
        (6, "http://news.example?x", misleading_html),
        (7, "http://alone.example/", misleading_html),
        (8, None, misleading_html),
    ]
    pages_df = make_df(spark, rows, PAGE_SCHEMA)
    assert [tuple(row) for row in select_content_paths(pages_df).collect()] == [
        ("news.example", ["body>section", "body>div.story"])
    ]
    assert collect_by_id(extract_main_text(pages_df), "text") == [LONG_TEXT] * 4 + [
        "other layout 4",
        "other layout 5",
        "brief",
        LONG_TEXT,
        LONG_TEXT,
    ]


def test_handles_nulls_duplicates_long_pages_and_column_collisions(spark):
    rows = [
        (None, None, None),
        (1, "not a url", ""),
        *[(2, "http://a.example", "<p>twice")] * 2,
        (3, "//b", "<p>x" * 50_000),
    ]
    result_df = extract_main_text(
        with_clashing_columns(make_df(spark, rows, PAGE_SCHEMA))
    )
    assert collect_multiset(result_df.select("page_id", "text", "host", "page")) == {
        (None, "", "mine", "mine"): 1,
        (1, "", "mine", "mine"): 1,
        (2, "twice", "mine", "mine"): 2,
        (3, "\n\n".join("x" * 50_000), "mine", "mine"): 1,
    }


def test_handles_empty_input(spark):
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_job_extracts_article_from_every_sample_page(spark, sample_tables, sample_rows):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in re.split("<p>|<h1>", article_html)
        )
        text = "\n\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    assert collect_multiset(page_texts(spark, str(sample_tables))) == {
        build_expected_row(page): 1 for page in sample_rows("pages")
    }
