"""Tests for HTML block segmentation, the decision tree and main text extraction on unseen pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.llm import decision_tree, main_text, queries
from starcast.llm.decision_tree import Split
from starcast.llm.html_blocks import text_blocks
from tests.llm.corpus import create_df, collect_sorted, generate_text, read_sample_rows

ARTICLE = [
    generate_text(1, 6),
    generate_text(2, 45),
    generate_text(3, 3),
    generate_text(4, 60),
    generate_text(5, 25),
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{text}</p>" for text in ARTICLE[1:])
LINKS = (
    "<ul>"
    + "".join(f"<li><a href=/{i}>{generate_text(i, 2)}</a>" for i in range(5))
    + "</ul>"
)
ASIDE = f"<p>{generate_text(6, 30)}</p>"
# Synthetic reader comments.
COMMENTS = "".join(
    f"<div><b>Reader {i}</b><p>{generate_text(i, 70)}</p></div>" for i in range(4)
)
COMMENTS_WITH_AUTHOR_LINKS = "".join(
    f"<div><div><a href=/>Reader</a></div><p>{generate_text(i, 40)}</div>"
    for i in range(3)
)
UNLABELLED_BOILERPLATE = f"<div><h3>{generate_text(8, 2)}</h3>{COMMENTS_WITH_AUTHOR_LINKS}</div><div><h3>More</h3>{ASIDE}{LINKS}</div>"
OPENING, REST = BODY.split(f"<p>{ARTICLE[2]}</p>")
HTML_FUZZ_TOKENS = [" ", *"< > </ <!-- --> p a li td article h1 svg = ' & # x".split()]

LAYOUTS = [
    f"<header>{ASIDE}</header><nav>{LINKS}</nav><article>{BODY}</article><footer>{ASIDE}</footer>",
    f"<main>{BODY}<form>{ASIDE}<button>Go</button></form></main><aside>{ASIDE}</aside>",
    f"<div class=cookieBar>{ASIDE}</div><div id=content>{BODY}</div><div id=comments>{COMMENTS}",
    f"<article>{BODY}<section class='comment-list'>{COMMENTS}</section></article>",
    f"<div class='content-sidebar-wrap'><article class='tag-ads'>{BODY}</article>{LINKS}</div>",
    f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div><div>{generate_text(7, 5)}</div>",
    f"<div class=x1>{ASIDE}</div><ARTICLE>{BODY}</ARTICLE><div class=x2>{COMMENTS}</div>",
    f"<div>{LINKS}</div><div>{''.join(f'<div>{text}</div>' for text in ARTICLE)}</div>",
    f"<table><tr><td>{LINKS}<td>{BODY}<td class=sidebar>{ASIDE}</table>",
    f"<main><div>{BODY}</div>{UNLABELLED_BOILERPLATE}</main>",
    f"<div>{LINKS}</div><div>{BODY}</div>{UNLABELLED_BOILERPLATE}",
    f"<main><div>{OPENING}</div><div><p>{ARTICLE[2]}</p>{REST}</div>{UNLABELLED_BOILERPLATE}</main>",
    f"<main><section>{OPENING}</section><section><p>{ARTICLE[2]}</section>{REST}</main>",
    f"<div><h1>{generate_text(9, 2)}</h1>{ASIDE}</div>{LINKS}<article>{BODY.replace('h1', 'h2')}</article>",
    BODY,
]


@pytest.fixture(scope="module")
def tree(spark):
    return main_text.default_tree(spark)


def extract_texts(spark, tree, pages):
    pages_df = create_df(spark, list(enumerate(pages)), "page_id int, html string")
    return [
        row.text
        for row in collect_sorted(
            main_text.extract_main_text(pages_df, tree), "page_id"
        )
    ]


def used_features(tree):
    if not isinstance(tree, Split):
        return set()
    return {tree.feature} | used_features(tree.at_most) | used_features(tree.above)


def test_extracts_exact_article_text_from_sample_pages(spark, medium_tables):
    pages = read_sample_rows(medium_tables, "pages")
    for row in queries.page_texts(spark, medium_tables).collect():
        article = re.search(
            "<article>(.*)</article>", pages[row.page_id]["html"], re.DOTALL
        )[1]
        parts = re.split("</?(?:p|h1)>", re.sub("<br?>", " ", article))
        blocks = [" ".join(html.unescape(part).split()) for part in parts]
        assert row.text == "\n\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)


def test_extracts_article_from_unseen_layouts(spark, tree):
    assert extract_texts(spark, tree, LAYOUTS) == ["\n\n".join(ARTICLE)] * len(LAYOUTS)


def test_handles_empty_deeply_nested_and_long_repetitive_pages(spark, tree):
    boilerplate_page = (
        f"<nav>{LINKS}</nav><div class=ad>{ASIDE}</div><article></article>"
    )
    nested_page = f"<article>{'<div>' * 20_000}{BODY}"
    long_page = f"<article>{f'<p>{ARTICLE[1]}' * 10_000}"
    expected = ["", "", "", "\n\n".join(ARTICLE), "\n\n".join([ARTICLE[1]] * 10_000)]
    assert (
        extract_texts(spark, tree, [None, "", boilerplate_page, nested_page, long_page])
        == expected
    )


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a<b>b</b>\n c<br>d<p>e", ["ab c d", "e"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;&bogus; 1 < 2",
            ["<p> &amp; éA &bogus; 1 < 2"],
        ),
        ("a<script>'</p><p>x'</SCRIPT >b<style>p{}</style><!-- <p>c -->d", ["abd"]),
        (
            "<p title='>' a=\"<p>\">x</i></p><svg/>y<svg><text>z</text></svg>",
            ["x", "y"],
        ),
        ("<title>t</title><p hidden>a<p style='display: none'>b<p>c<script>d", ["c"]),
        (f"&#{'9' * 5000};<p>x<a href='", ["�", "x"]),
    ],
)
def test_splits_html_into_text_blocks(page, texts):
    assert [block.text for block in text_blocks(page)] == texts


def test_link_density_and_word_counts():
    first, second = text_blocks("<p>abcd <a href=/>efgh</a><p>漢字を読む人")
    assert (first.words, first.link_density, second.words, second.link_density) == (
        2,
        0.5,
        4,
        0,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FUZZ_TOKENS)))
def test_malformed_html_yields_non_empty_normalized_blocks(tokens):
    for block in text_blocks("".join(tokens)):
        assert block.text == " ".join(block.text.split()) != ""


def test_default_tree_uses_neighbour_and_link_density_features(tree):
    features = used_features(tree)
    assert "link_density" in features and any(
        name.startswith(("previous", "next")) for name in features
    )


def test_tree_learns_known_decision_rule():
    x, y = np.indices((10, 10)).reshape(2, -1)
    fitted_tree = decision_tree.build_tree(
        {"x": x, "y": y}, (x > 6) & (y <= 4), max_depth=4, min_leaf=1
    )
    assert fitted_tree == Split("x", 6.5, False, Split("y", 4.5, True, False))


def test_extraction_uses_tree_fitted_on_custom_labels(spark):
    pages_df = create_df(
        spark, [(f"{LINKS}<p>Short<p>Two words{LINKS}", 1)] * 3, "html string, text int"
    )
    blocks_df = main_text.block_table(pages_df)
    link_tree = main_text.fit_tree(
        blocks_df.withColumn("is_main", F.col("features.link_density") > 0)
    )
    assert extract_texts(spark, link_tree, ["<p>text<p><a href=/>link</a>"]) == ["link"]
