"""Test text block extraction and classification on held-out and hand-written pages. All pages are synthetic."""

import numpy as np
import pytest

from tests.llm.support import corpus, random_text
from tests.support.compare import assert_rows, table
from waybill.llm.decision_tree import Tree
from waybill.llm.html_blocks import FEATURES, extract_features, flatten
from waybill.llm.html_examples import example_pages
from waybill.llm.html_extraction import (
    extract_main_text,
    label_blocks,
    example_training_blocks,
    train_classifier,
)

PAGES_SCHEMA = "page_id bigint, html string"
LONG = random_text(1, 60)
LONGER = random_text(2, 90)
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Contact</a></ul>"


@pytest.fixture(scope="module")
def classifier(spark):
    return train_classifier(example_training_blocks(spark))


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<P>un<b>bro</b>ken<br>line<p>next", ["unbroken line", "next"]),
        (
            "<p> a&amp;b &lt;p&gt;&nbsp;\n&#233;&#x1F642; &amp;amp; 1 < 2 ",
            ["a&b <p> é\U0001f642 &amp; 1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        (
            '<p title="a > b" hidden>no</p><p style="display: none">no<p><button>no</button>yes<svg/>!',
            ["yes!"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></div>d<script>never closed",
            ["a", "b", "c", "d"],
        ),
        (f"a&#{'0' * 5000}66;&#{'9' * 5000};<a href='never closed", ["aB\ufffd"]),
    ],
    ids=["inline", "references", "raw", "hidden", "implied ends", "broken"],
)
def test_flatten_extracts_text_blocks(page, blocks):
    assert [block.text for block in flatten(page)] == blocks


def test_neighbour_features_respect_page_boundaries():
    pages = [flatten("<p>one <a href=x>two</a><p>a b c"), [], flatten("<p>alone")]
    assert extract_features(pages)[:, FEATURES.index("link_density") :].tolist() == [
        [0.5, 2, 0, 0, 0, 3],
        [0, 3, 0.5, 2, 0, 0],
        [0, 1, 0, 0, 0, 0],
    ]


def test_tree_learns_feature_interaction_and_respects_max_depth():
    features = np.random.default_rng(0).integers(0, 10, (400, 3)).astype(float)
    labels = (features[:, 0] > 6) != (features[:, 2] > 2)
    assert (
        Tree.fit(features[:300], labels[:300], 4, 1).predict(features[300:])
        == labels[300:]
    ).all()
    assert Tree.fit(features, labels, 1, 1).low.low is None


def test_accuracy_on_held_out_pages(spark, classifier):
    blocks = label_blocks(
        table(spark, "html string, main_text string", *example_pages(200, seed=1))
    ).toPandas()
    assert (
        classifier.predict(blocks[list(FEATURES)].to_numpy()) == blocks["is_content"]
    ).mean() > 0.97


def test_extracts_main_text_across_markup_styles(spark, classifier):
    pages = {
        f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><div class=cookieBanner>{LONG}</div><main><article>
            <header><h1>Title</h1></header><p>Short.<div class="ad">Buy now</div><p>{LONG}<ul><li>One</ul></article>
            <section id=comments><article><p>{LONGER}</article></section></main><aside>{LONGER}</aside>
            <form>Sign up</form><footer>© Site</footer>""": f"Title Short. {LONG} One",
        f"""<body class=has-sidebar><form><div id=menu>{LINKS}</div><div class="layout-sidebar">
            <div class="post tag-ads"><h1>Title</h1><p>{LONGER}<p>End.</div>
            <div class=widget>{LONG}</div></div></form>""": f"Title {LONGER} End.",
        f"<div>{LINKS}</div><div>{LONG}</div><article><p>{LONGER}</article><div>Imprint</div>": LONGER,
        f"<div>{LINKS}</div><div><p>{LONG}<p>{LONGER}</div><div>{LINKS}</div><div>© Site</div>": f"{LONG} {LONGER}",
        f"<nav>{LINKS}</nav><div class=ad>{LONG}</div><article><h1>A</h1><p><b>b<br><p>c</article>": "A b c",
        f"<nav>{LINKS}</nav><article><p>Only this.</article>": "Only this.",
        f"<article><h1><a href=/self>Linked title</a></h1></article><footer>{LINKS}</footer>": "Linked title",
        f"<nav>{LINKS}</nav><p>{LONG}": LONG,
    }
    extracted_df = extract_main_text(
        corpus(spark, enumerate(pages), PAGES_SCHEMA), classifier
    )
    assert_rows(extracted_df.select("html", "text"), pages.items())


def test_edge_case_rows_and_large_pages(spark, classifier):
    large_page = "<article>" + f"<div><p>{LONG}" * 5000 + "</span>" * 5000
    rows = [
        (1, None),
        (2, ""),
        (None, f"<nav>{LINKS}</nav>"),
        (3, LONG),
        (3, LONG),
        (4, large_page),
        (5, "<" * 50_000 + "a"),
    ]
    extracted_df = extract_main_text(
        corpus(spark, rows, PAGES_SCHEMA), classifier
    ).where("page_id IS DISTINCT FROM 5")
    expected = [
        (1, "", 0),
        (2, "", 0),
        (None, "", 3),
        (3, LONG, 1),
        (3, LONG, 1),
        (4, " ".join([LONG] * 5000), 5000),
    ]
    assert_rows(extracted_df.select("page_id", "text", "n_blocks"), expected)


def test_empty_tables(spark):
    untrained = train_classifier(
        label_blocks(table(spark, "html string, main_text string"))
    )
    assert (
        extract_main_text(
            corpus(spark, [(1, "<nav>a</nav>b")], PAGES_SCHEMA), untrained
        )
        .first()
        .text
        == "a b"
    )
    assert extract_main_text(corpus(spark, [], PAGES_SCHEMA), untrained).collect() == []
