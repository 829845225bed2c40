"""Tests for main-text extraction on handwritten pages, malformed HTML and the sample dataset."""

import html
import re

import numpy as np
import pytest

from arrbook.llm import queries
from arrbook.llm.decision_tree import DecisionTree
from arrbook.llm.html_blocks import split_blocks
from arrbook.llm.html_examples import generate_labelled_pages
from arrbook.llm.html_extraction import default_tree, extract_main_text, fit_block_tree
from arrbook.llm.html_features import FEATURES, extract_block_features
from tests.llm.support import with_conflicting_columns

_PAGES_SCHEMA = "page_id long, url string, html string"
_ARTICLE_TEXT = "The harbour reopened on Monday after three weeks of repairs to the northern wall and its two old cranes."
_COMMENT_TEXT = (
    "I have read this twice now and still do not agree with a single word of it."
)
_NAV_HTML = '<a href="/a">Home</a> <a href="/b">World news</a> <a href="/c">Sport</a>'

# Synthetic test cases: name -> (HTML, expected main text).
_CASES = {
    "semantic": (
        f"<header>The Daily</header><nav>{_NAV_HTML}</nav><div class=ad>Buy</div><article><h1>Open</h1><p>{_ARTICLE_TEXT}"
        f'<aside>{_ARTICLE_TEXT}</aside><p>Yes.</article><div id="comments"><p>{_ARTICLE_TEXT}</div><footer>Bye</footer>',
        f"Open {_ARTICLE_TEXT} Yes.",
    ),
    "unmarked": (
        f"<div>{_NAV_HTML}</div><div><h1>Open</h1><p>{_ARTICLE_TEXT}</p><p>{_ARTICLE_TEXT}</p></div><div>Made in 2020</div>",
        f"Open {_ARTICLE_TEXT} {_ARTICLE_TEXT}",
    ),
    "meaningless class names": (
        f"<div class=a1><p>{_COMMENT_TEXT}</p></div><div class=b2><div class=c3><h1>Open</h1><div>{_ARTICLE_TEXT}</div><div>Yes."
        f"</div><div>{_ARTICLE_TEXT}</div></div><div class=d4><h3>3 replies</h3>{f'<div><b>Al</b><p>{_COMMENT_TEXT}</div>' * 3}"
        f"</div></div><div class=e5><p>{_COMMENT_TEXT}</p>{_NAV_HTML}</div>",
        f"Open {_ARTICLE_TEXT} Yes. {_ARTICLE_TEXT}",
    ),
    "teasers marked as articles": (
        f'<h1>Open</h1><div class="post">{f"<p>{_ARTICLE_TEXT}" * 3}<table><tr><td>Ships<td>12</table></div>'
        f'<div><article><h2><a href="/">Next</a></h2><p>{_COMMENT_TEXT}</article></div>',
        f"Open {_ARTICLE_TEXT} {_ARTICLE_TEXT} {_ARTICLE_TEXT} Ships 12",
    ),
    "an article named after its comments": (
        f'<nav>{_NAV_HTML}</nav><article class="post comments-open"><header><h1>Open</h1></header><p>{_ARTICLE_TEXT}<p>{_ARTICLE_TEXT}'
        f'<div class="comments">{f"<p>{_COMMENT_TEXT}" * 9}</div></article>',
        f"Open {_ARTICLE_TEXT} {_ARTICLE_TEXT}",
    ),
    "wrappers named after the layout": (
        f'<div class="site nav-open"><div>{_NAV_HTML}</div><div class="widget"><div class="post"><h1>Open</h1><p>{_ARTICLE_TEXT}'
        f'<p>{_ARTICLE_TEXT}</div></div><div class="widget"><p>{_COMMENT_TEXT}</div></div><div>Made in 2020</div>',
        f"Open {_ARTICLE_TEXT} {_ARTICLE_TEXT}",
    ),
    "only a masthead": (
        f'<div class="header"><h1>The Daily</h1><p>{_COMMENT_TEXT}</div>',
        "",
    ),
    "names in camel case": (
        f'<div class="mainContent"><h1>Open</h1><p>{_ARTICLE_TEXT}<div class="commentList"><p>{_COMMENT_TEXT}</div>'
        '<div id="AdSlot2">Buy now</div><p style="visibility: Hidden">no</div>',
        f"Open {_ARTICLE_TEXT}",
    ),
    "generated names and anchors": (
        f'<article><p class="css-1ad9f">{_ARTICLE_TEXT}<h2 id="related-work">More</h2><p class="kAdXq">Yes.</article>',
        f"{_ARTICLE_TEXT} More Yes.",
    ),
    "a second-level headline": (
        f"<header><h1>The Daily</h1></header><article><header><h2>Open</h2></header><p>{_ARTICLE_TEXT}<p>{_ARTICLE_TEXT}</article>",
        f"Open {_ARTICLE_TEXT} {_ARTICLE_TEXT}",
    ),
    "a sentence that is mostly a link": (
        f'<article><p>{_ARTICLE_TEXT}<p>See <a href="/">the full report of the harbour board</a> for more.</article>',
        f"{_ARTICLE_TEXT} See the full report of the harbour board for more.",
    ),
    "misnested": (
        f"<b><article><p>{_ARTICLE_TEXT}</b><p>Yes.</article><div>Bye</div>",
        f"{_ARTICLE_TEXT} Yes.",
    ),
    "references and space": (
        "<article><p> a&amp;b\n\t&lt;c&gt;&nbsp;&#233;&#x1F600; <b>bo</b>ld<br>next &amp;lt;</p></article>",
        "a&b <c> é😀 bold next &lt;",
    ),
    "hidden": (
        '<title>T</title><article><script>x="</p>"</script><style>p{}</style><!-- <p>no</p> --><p hidden>no</p>'
        '<p title="a>b">Yes<form><label>Name</label><button>Go</button></form><p class="ad">no<p>too</article>',
        "Yes too",
    ),
    "wrapped in a form": (
        f'<form><div class="has-sidebar"><article><p>{_ARTICLE_TEXT}</article></div></form>',
        _ARTICLE_TEXT,
    ),
    "cut off": (
        f'<article><p>1 < 2</div></span> {_ARTICLE_TEXT}<a href="',
        f"1 < 2 {_ARTICLE_TEXT}",
    ),
    "only furniture": (f"<nav>{_NAV_HTML}</nav><footer>{_ARTICLE_TEXT}</footer>", ""),
    "huge reference": ("<article><p>a&#" + "9" * 5000 + ";b</article>", "a�b"),
    "deep and long": (
        "<div>" * 5000 + "<article>" + f"<p>{_ARTICLE_TEXT}" * 5000,
        " ".join([_ARTICLE_TEXT] * 5000),
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(None, name, page) for name, (page, _) in _CASES.items()]
    return extract_main_text(
        with_conflicting_columns(spark.createDataFrame(rows * 2, _PAGES_SCHEMA))
    ).collect()


@pytest.mark.parametrize("name", _CASES)
def test_extracts_main_text_for_each_duplicate_page(extracted, name):
    assert [row.text for row in extracted if row.url == name] == [_CASES[name][1]] * 2


def test_block_features_include_neighbour_word_count_and_link_density():
    features = extract_block_features(
        split_blocks('<p><a href="/">ab</a>cd<p>one two three<p><a href="/">x y</a>')
    )
    assert dict(zip(FEATURES[:6], features[1])) == {
        **{
            "words": 3,
            "link_density": 0,
            "previous_words": 1,
            "previous_link_density": 0.5,
        },
        **{"next_words": 2, "next_link_density": 1},
    }


def test_default_tree_is_accurate_on_held_out_pages():
    is_correct = []
    for page, _ in generate_labelled_pages(200, seed=99):
        blocks = split_blocks(page)
        is_correct.extend(
            default_tree().predict(extract_block_features(blocks))
            == ["story" in block.text for block in blocks]
        )
    assert np.mean(is_correct) > 0.98


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).random((400, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    assert (
        DecisionTree.fit(features, labels, depth=2, min_leaf=1).predict(features)
        == labels
    ).all()


def test_extraction_uses_tree_fitted_on_custom_labels(spark):
    page = f"<nav>{_NAV_HTML}</nav><p>{_ARTICLE_TEXT}</p>"
    labelled_pages = [(page, "Home World news Sport")] * 6 + [(None, None)]
    tree = fit_block_tree(
        spark.createDataFrame(labelled_pages, "html string, main_text string")
    )
    assert (
        extract_main_text(spark.createDataFrame([(1, "", page)], _PAGES_SCHEMA), tree)
        .first()
        .text
        == labelled_pages[0][1]
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], _PAGES_SCHEMA)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected_texts = {
        row.page_id: extract_article_text(row.html)
        for row in queries.read_table(spark, sample_dir, "pages").collect()
    }
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in queries.page_texts(spark, sample_dir).collect()
    }
    assert actual == {
        page_id: (text, len(text)) for page_id, text in expected_texts.items()
    }
