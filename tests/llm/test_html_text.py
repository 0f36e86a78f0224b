"""Tests for HTML text extraction. All pages are synthetic, and none appear in the classifier's training data."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.html_blocks import extract_text_blocks
from starloom.llm.html_text import (
    extract_main_text,
    fit_block_classifier,
    load_labelled_blocks,
)
from tests.llm.corpus import generate_text
from tests.support import collect_multiset, collect_by_key

MENU = "".join(f'<li><a href="/{i}">{generate_text(2, i)}</a>' for i in range(5))
ASIDE = generate_text(45, 50)
FRAGMENTS = [
    *"<>/!&#;x9 '=[-?",
    "<p>",
    "</p>",
    "<a ",
    "<li>",
    "<body>",
    "</body>",
    "<script>",
]
LAYOUTS = {
    "elements": f"<header><h1>Site</h1><nav><ul>{MENU}</ul></nav></header><main><article>@</article>"
    f"<aside><p>{ASIDE}</aside><section id=comments><article><p>{ASIDE}</p></article></section></main><footer>{ASIDE}",
    "classes": f'<body class="sidebar-left"><div class="cookieBanner">{ASIDE}</div><div class="wrap has-sidebar">'
    f'<div class="post-body">@<div class="share-bar">Share this</div></div><div id="sidebar"><p>{ASIDE}</div></div>'
    f"<form><p>{ASIDE}</p><button>Send</button></form>",
    "meaningless classes": f'<div class="x1">{ASIDE}</div><article>@</article><div class="x2"><p>{ASIDE}</p></div>',
    "no marks": f"<div><ul>{MENU}</ul></div><div>@</div><div><h4>More</h4><ul>{MENU}</ul></div>"
    "<div>© 2020 Some Site</div>",
    "table": f"<table><tr><td><ul>{MENU}</ul><td>@<tr><td><a href=/a>About</a> | <a href=/b>Contact us</a></table>",
    "form around everything": f"<form id=aspnetForm><nav><ul>{MENU}</ul></nav><article>@</article><p>{ASIDE}</form>",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_block_classifier(load_labelled_blocks(spark))


def make_pages_df(spark, rows):
    schema = pa.schema({"url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).selectExpr(
        "*", "'x' AS text", "'x' AS blocks", "'x' AS page"
    )


def test_extracts_article_from_unseen_layouts(spark, classifier):
    paragraphs = [generate_text(count, count) for count in (40, 75, 3, 22, 130, 31)]
    article = f"<h1>{generate_text(6, 0)}</h1>" + "".join(
        f"<p>{paragraph}</p>" for paragraph in paragraphs
    )
    rows = [(name, html.replace("@", article)) for name, html in LAYOUTS.items()]
    extracted = extract_main_text(make_pages_df(spark, rows), classifier)
    assert collect_by_key(extracted, "url", "text") == dict.fromkeys(
        LAYOUTS, "\n\n".join([generate_text(6, 0), *paragraphs])
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p> a\n\t<b>b</b>c &amp;amp; &#233;&lt;i&gt; </p>", ["a bc &amp; é<i>"]),
        (
            "<title>t</title><style>p{}</style><script>var t='</p>x'</script><!-- <p>c -->seen",
            ["seen"],
        ),
        ("<p><b>one<br><p>two<br>lines<br> <br>three", ["one", "two lines", "three"]),
        ("<div>a<div>b</div>c</span></div>d", ["a", "b", "c", "d"]),
        (
            "<p title='a>b'>1 < 2<span hidden>no</span><svg><text>no</text></svg> yes",
            ["1 < 2 yes"],
        ),
        ("<p style='display: none'>no<p>yes<![if x]>!", ["yes!"]),
    ],
)
def test_blocks_contain_visible_text(html, blocks):
    assert [block.text for block in extract_text_blocks(html)] == blocks


def test_links_and_markup_hints_end_at_implicitly_closed_tags():
    blocks = extract_text_blocks(
        "<ul><li class=ad><a>one two<li>three <a>four</a></ul><p class=ad>five<p>six"
    )
    features = [(block.words, block.linked_words, block.mark) for block in blocks]
    assert features == [(2, 2, -1), (2, 1, 0), (1, 0, -1), (1, 0, 0)]


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_block_extraction_handles_malformed_markup(html):
    assert all(
        0 <= block.linked_words <= block.words > 0
        for block in extract_text_blocks(html)
    )


def test_handles_nulls_duplicate_rows_and_long_pages(spark, classifier):
    paragraphs = [generate_text(12, seed) for seed in range(20_000)]
    long_html = "<div>" * 5000 + "<article><p>" + "<p>".join(paragraphs)
    rows = [
        (None, None),
        ("a", ""),
        ("a", ""),
        ("b", f"<nav>{MENU}</nav>"),
        ("c", long_html),
    ]
    extracted = extract_main_text(make_pages_df(spark, rows), classifier)
    assert extracted.columns == ["url", "blocks", "page", "text"]
    expected = [
        (None, ""),
        ("a", ""),
        ("a", ""),
        ("b", ""),
        ("c", "\n\n".join(paragraphs)),
    ]
    assert collect_multiset(extracted, "url", "text") == Counter(expected)
    assert extract_main_text(make_pages_df(spark, []), classifier).isEmpty()


def test_inverting_training_labels_inverts_predictions(spark):
    inverted_classifier = fit_block_classifier(
        load_labelled_blocks(spark).selectExpr(
            "* EXCEPT (is_main)", "1 - is_main AS is_main"
        )
    )
    extracted = extract_main_text(
        make_pages_df(spark, [("a", f"<nav>menu</nav><article><p>{ASIDE}</article>")]),
        inverted_classifier,
    )
    assert collect_by_key(extracted, "url", "text") == {"a": "menu"}
