"""Tests for main-text extraction, using synthetic pages."""

import re
from html import unescape

import pytest

from stayline.llm.boilerplate import (
    IMPORTANCE_THRESHOLD,
    extract_main_text,
    extract_page_text,
    build_site_style_trees,
)
from stayline.llm.dom import Page
from stayline.llm.queries import page_texts
from tests.llm.corpora import random_text, read_rows, with_colliding_columns
from tests.support import sort_rows, to_sorted_tuples

PAGE_DDL = "page_id bigint, url string, html string"


def make_article(seed):
    return [
        random_text(seed, 4),
        "Ingredients",
        random_text(1_000 + seed, 60),
        random_text(2_000 + seed, 30),
    ]


def make_non_semantic_page(seed, blocks):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    title, heading, *paragraphs = blocks or ["", ""]
    return (
        f"<div>Welcome to the site<br>of all sites</div><div>{random_text(seed % 3, 200)}</div>"
        f"<div><div><h1>{title}</h1><h2>{heading}</h2><p>{'<p>'.join(paragraphs)}"
        '<div class="x7">Did you like this?</div></div>'
        f"<div><p>The small print, which is the same on every page.<div>{seed}</div></div></div>"
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("plain  &lt;text&gt;\n1 < 2 &amp", "plain <text> 1 < 2 &"),
        (
            "<title>t</title><script>a='</p>'</script><!-- <p>x --><P>one<p><b>t</b>wo",
            "one\n\ntwo",
        ),
        (
            "<p title='a>b'>x<br>y&nbsp;z<span class='ad'>buy</span>.<style>unclosed",
            "x y z.",
        ),
        (
            "<header>site</header><nav>menu</nav><div>stray</div><article><header><h1>Title</h1>"
            "</header><p>Body <a href=x>link</a><aside>more</aside><form>mail</form><ul><li>a<li>b"
            "</ul></article><section id='userComments'><article><p>long long remark</article>",
            "Title\n\nBody link\n\na\n\nb",
        ),
        (
            "<div class=a><h1>Title</h1></div><div class=b><p>one two<p>three four</div><h2>On</h2>"
            "<div class=b><p>five</div><div class=c><div><p>a long remark</div><div><p>another one",
            "Title\n\none two\n\nthree four\n\nOn\n\nfive",
        ),
        ("<form><div class='has-sidebar'><main><p>text</main><footer>end", "text"),
        (
            "<main class='sidebar-left'><h2 id='social-life'>Social life</h2>",
            "Social life",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></p>", "a\n\nb\n\nc"),
        ("<ul><li><a href=1>only</a><li><a href=2>links</a></ul>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>" + "word " * 300_000 + "&#" + "9" * 5_000, "word " * 300_000 + "�"),
    ],
    ids=lambda text: text[:12],
)
def test_single_page_extraction_uses_markup_heuristics(html, expected):
    assert extract_page_text(Page(html), {}, IMPORTANCE_THRESHOLD) == expected


@pytest.mark.usefixtures("as_if_large")
def test_learns_template_from_pages_of_same_host(spark):
    pages = [
        (n, f"https://Big.example.com/{n}", make_non_semantic_page(n, make_article(n)))
        for n in range(60)
    ]
    expected = [(n, "\n\n".join(make_article(n))) for n in range(60)]
    edge_cases = [
        (100, "http://big.example.com:80/empty", make_non_semantic_page(0, []), ""),
        *[(101, "http://copies.example.com/", "<div><p>the same</div>", "the same")]
        * 8,
        (102, "http://big.example.com/null", None, ""),
        (103, None, "<p>no url", "no url"),
        (None, "not a url", "", ""),
    ]
    pages_df = with_colliding_columns(
        spark.createDataFrame(pages + [row[:3] for row in edge_cases], PAGE_DDL)
    )
    expected += [(row[0], row[3]) for row in edge_cases]
    actual = to_sorted_tuples(extract_main_text(pages_df), "page_id", "text", "host")
    assert actual == sort_rows((*row, "theirs") for row in expected)


@pytest.mark.usefixtures("as_if_large")
def test_removes_boilerplate_from_layout_on_under_one_percent_of_host_pages(spark):
    rare_pages = [
        (
            n,
            make_non_semantic_page(3 * n, make_article(n)),
            "\n\n".join(make_article(n)),
        )
        for n in range(7)
    ]
    rare_pages += [
        rare_pages[0],
        (
            None,
            make_non_semantic_page(21, make_article(7)),
            "\n\n".join(make_article(7)),
        ),
    ]
    common_pages = [
        (n, f"<main><p>{random_text(n, 20)}</main>", random_text(n, 20))
        for n in range(1_000)
    ]
    sites = {
        "//large.example.com/": rare_pages + common_pages,
        "//small.example.com/": rare_pages + common_pages[:20],
    }
    rows = [
        (n, url, html, text)
        for url, site_pages in sites.items()
        for n, html, text in site_pages
    ]
    pages_df = with_colliding_columns(
        spark.createDataFrame([row[:3] for row in rows], PAGE_DDL)
    )
    trees_df = build_site_style_trees(pages_df)
    result_df = extract_main_text(pages_df, trees_df)
    assert result_df.columns == [*pages_df.columns, "text"]
    expected = sort_rows((n, url, text) for n, url, _, text in rows)
    assert to_sorted_tuples(result_df, "page_id", "url", "text") == expected
    max_node_count = max(
        len(row.nodes) for row in trees_df.collect() if row.host == "large.example.com"
    )
    assert max_node_count == len(Page(common_pages[0][1]).elements)


def test_importance_baseline_can_come_from_rare_layout(spark):
    layouts = ["<p>same"] * 300 + [f"<main><p>{random_text(n, 50)}" for n in range(2)]
    pages = [(n, f"//host.example.com/{n}", html) for n, html in enumerate(layouts)]
    trees_df = build_site_style_trees(spark.createDataFrame(pages, PAGE_DDL))
    assert to_sorted_tuples(trees_df.select("yardstick").dropna()) == [(1.0,)]


def test_importance_is_entropy_of_layouts_and_texts(spark):
    layouts = ["<p>same", "<p>same", "<p>same<h1>one</h1>", "<p>same<h1>other</h1>"]
    pages = [(n, f"//host.example.com/{n}", html) for n, html in enumerate(layouts)]
    (tree,) = build_site_style_trees(spark.createDataFrame(pages, PAGE_DDL)).collect()
    importances = sorted(
        (round(node.presentation, 9), round(node.content, 9)) for node in tree.nodes
    )
    assert importances == [(0, 0.25), (0, 1), (0.5, 1)]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGE_DDL)).collect() == []


def test_page_texts_extracts_articles_from_realistic_pages(spark, large_sample):
    expected = []
    for page_id, url, html in read_rows(
        large_sample, "pages", "page_id", "url", "html"
    ):
        body = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", "", block) for block in re.split("<p>|<h1>", body))
        text = "\n\n".join(
            filter(None, (" ".join(unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_tuples(page_texts(spark, large_sample)) == sort_rows(expected)
