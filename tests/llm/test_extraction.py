"""Test main text extraction on small sites. All pages and reader comments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ampyard.llm.extraction import extract_main_text, main_text, build_site_style_tree
from ampyard.llm.page_tree import Page
from ampyard.session import create_single_partition_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal

# This markup has no semantic hints, so boilerplate can only be detected by comparing the site's pages.
OPAQUE = """<html><body><div class=a1>Home News Sport Weather and more</div>
<div><div>{title}</div><div class=b2>{paragraphs}</div><div class=c3><p>Try our {offer} today</p></div></div>
<div>Page {number} of a site that all its makers are proud of</div></body></html>"""
SEMANTIC_TEMPLATE = """<!DOCTYPE html><head><title>{title}</title><script>x = "</p>"</script></head>
<header>Site {offer}</header><nav><a href=/>Home</a></nav><div class="top-ad">{comment}</div>
<article><h1>{title}</h1>{paragraphs}<section id=readerComments><p>{comment}</section></article>
<aside>{comment}</aside><form><label>Mail</label></form><footer>&copy; {number}</footer>"""
# Reader comments identifiable only by their heading, or only by their position after the article.
COMMENTS_HEADING_TEMPLATE = "<div><h1>{title}</h1>{paragraphs}</div><div><h3>{number} Comments</h3><div>{comment}</div></div>"
TRAILING_COMMENT_TEMPLATE = "<main><h1>{title}</h1><article>{paragraphs}</article><div><p>{comment:.150}</div></main>"


def pages(spark, rows):
    df = create_single_partition_df(
        spark, rows, "page_id long, url string, html string"
    )
    return with_conflicting_columns(df.repartition(2))


def page(template, page_id, host, seed):
    """Return a `pages` row and its expected output. Some articles share a last line, which must be kept."""
    title, paragraphs = generate_text(seed, 5), [
        generate_text(10 * seed + i, 40) for i in range(1 + seed % 4)
    ]
    paragraphs += ["That is all for today."] * (seed % 2)
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    offer = ("tea", "tea", "jam")[page_id % 3]
    url = f"https://{host}/{page_id}"
    html = template.format(
        title=title,
        paragraphs=body,
        number=page_id,
        offer=offer,
        comment=generate_text(-page_id, 90),
    )
    return (page_id, url, html), (page_id, url, "\n".join([title, *paragraphs]))


@pytest.mark.parametrize("max_broadcast_nodes", [1000, 0])
def test_removes_boilerplate_and_preserves_articles(
    spark_at_scale, max_broadcast_nodes
):
    cases = [
        page(OPAQUE, page_id, "opaque.example", page_id) for page_id in range(1, 25)
    ]
    cases += [
        page(OPAQUE, page_id, "OPAQUE.example:80", 7) for page_id in range(30, 42)
    ]
    cases += [
        page(SEMANTIC_TEMPLATE, page_id, "semantic.example", page_id)
        for page_id in range(50, 60)
    ]
    cases += [
        page(SEMANTIC_TEMPLATE, page_id, "copies.example", 3)
        for page_id in range(60, 80)
    ]
    cases += [page(SEMANTIC_TEMPLATE, 80, "alone.example", 80)] * 2
    long_text = generate_text(0, 30_000)
    for edge_case_id, url, html, text in [
        (90, None, None, ""),
        (None, "junk", "", ""),
        (90, "", f"<p>{long_text}", long_text),
    ]:
        cases.append(((edge_case_id, url, html), (edge_case_id, url, text)))
    rows, expected = zip(*cases)
    result_df = extract_main_text(
        pages(spark_at_scale, rows), max_broadcast_nodes=max_broadcast_nodes
    )
    assert_rows_equal(result_df, expected)


def test_duplicate_article_content_is_not_treated_as_boilerplate(spark):
    quotation = generate_text(99, 12)
    blockquote_template = SEMANTIC_TEMPLATE.replace(
        "{paragraphs}", f"{{paragraphs}}<blockquote>{quotation}</blockquote>"
    )
    cases = [
        page(SEMANTIC_TEMPLATE, page_id, "news.example", page_id)
        for page_id in range(1, 21)
    ]
    for page_id in range(30, 40):
        row, (_, url, text) = page(blockquote_template, page_id, "news.example", 30)
        cases.append((row, (page_id, url, f"{text}\n{quotation}")))
    rows, expected = zip(*cases)
    assert_rows_equal(extract_main_text(pages(spark, rows)), expected)


def test_removes_reader_comments_without_class_or_id_hints(spark):
    cases = [
        page(COMMENTS_HEADING_TEMPLATE, page_id, "captioned.example", page_id)
        for page_id in range(1, 9)
    ]
    cases += [page(TRAILING_COMMENT_TEMPLATE, 10, "trailed.example", 10)]
    rows, expected = zip(*cases)
    assert_rows_equal(extract_main_text(pages(spark, rows)), expected)


def test_importance_is_low_for_boilerplate_and_high_for_varied_content(spark):
    rows = [
        page(OPAQUE, page_id, "opaque.example", page_id)[0] for page_id in range(1, 25)
    ]
    tree = {
        row.node: row for row in build_site_style_tree(pages(spark, rows)).collect()
    }
    _, menu, _, title, body, *_ = (
        tree[node.key] for node in Page(rows[0][2], "opaque.example").nodes
    )
    assert menu.pages == 24 and menu.presentation == 0 and menu.content < 0.1
    assert title.content == 1 and body.presentation > 0.3


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;amp; &lt;b&gt;&nbsp;&#233;\n\t c<br>d</p><P>e<b>f</b> <i>g",
            "a &amp; <b> é c d\nef g",
        ),
        (
            "<p title='>'>1 < 2<!-- <p>no --></p></div><style>p{}</style><ul><li>x<li>y",
            "1 < 2\nx\ny",
        ),
        (
            "<div>before<p>inside</p>after<hr>end</div><script>unclosed <p>",
            "before\ninside\nafter\nend",
        ),
        ("<p>seen</p><p hidden>no</p><div style='display: none'><p>no</div>", "seen"),
        (
            "<form><div class=sidebar-layout><article><header>Head</header><p>Body</article></form>",
            "Head\nBody",
        ),
        (
            "<div><a>Home</a> <a>About</a></div><p>Read <a>this</a> with care",
            "Read this with care",
        ),
        ("<p>An icon <svg><text>x</text></svg> in a line", "An icon in a line"),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            "<p>Syntax</p><div><h2>Comments</h2><p>They start with #",
            "Syntax\nComments\nThey start with #",
        ),
        (
            "<article>The longer post</article><article>Another</article>",
            "The longer post\nAnother",
        ),
        (
            "<article>A teaser</article><div>The text of the page</div>",
            "A teaser\nThe text of the page",
        ),
    ],
    ids=range(11),
)
def test_extracts_single_page_without_site_style_tree(html, text):
    assert main_text(Page(html, "host"), {}) == text


HTML_FRAGMENTS = [
    *"<>/&#;\"'= x9\n",
    "<p>",
    "</p>",
    "<a ",
    "<td>",
    "<svg>",
    "</h2>",
    "<article>",
    "<!--",
    "9" * 5000,
]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_produces_trimmed_non_empty_lines(fragments):
    text = main_text(Page("&#" + "".join(fragments), "host"), {})
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()
