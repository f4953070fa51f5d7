"""Test main-text extraction on hand-written synthetic pages that differ from the training layouts."""

from itertools import product
from random import Random

import numpy as np
import pytest

from shelfrank.llm.html.dom import DomForest
from shelfrank.llm.html.extraction import (
    ExtractionModel,
    MainTextExtractor,
    select_content_nodes,
)
from shelfrank.llm.html.layouts import ARTICLE_MARKER, SyntheticLayout
from shelfrank.storage import create_local_df
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_same_rows

TITLE, *BODY = ARTICLE = [
    "Rain over the harbour",
    *prose(1, 120).split("\n"),
    "So it ends.",
]
PARAGRAPHS = "".join(f"<p>{line}</p>\n" for line in BODY)
ARTICLE_HTML = f"<h1>{TITLE}</h1>{PARAGRAPHS}"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "About us")
)
OTHER_TEXT = prose(2, 28)

PAGES = {
    "semantic": f"""<!DOCTYPE html><html><head><title>T</title></head><body>
        <header><h1>The Daily Example</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header>
        <main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>2 comments</h2><article><p>{OTHER_TEXT}</p></article></section></main>
        <aside><p>{OTHER_TEXT}</p></aside><footer><p>{OTHER_TEXT}</p></footer></body></html>""",
    "class names": f"""<body class="single has-sidebar"><div id="cookieBar">{OTHER_TEXT}</div>
        <div id="wrap"><ul class="top-menu">{NAV_LINKS_HTML}</ul><div class="post-body">{ARTICLE_HTML}</div>
        <div class="comment-list"><div class="comment"><p>{OTHER_TEXT}</p><p>{OTHER_TEXT}</p></div></div>
        <div class="sidebar"><p>{OTHER_TEXT}</p></div></div><div class="site-footer">{OTHER_TEXT}</div>""",
    "no names": f"""<html><body><div class="k1"><ul>{NAV_LINKS_HTML}</ul></div><div class="k2">{ARTICLE_HTML}</div>
        <div class="k3"><ul>{NAV_LINKS_HTML}</ul></div><div class="k4">&copy; Example</div></body></html>""",
    "insets": f"""<html><body><article><header><h1>{TITLE}</h1></header>
        <div class="advert">Buy two, get three</div>{PARAGRAPHS}
        <form><p>Get our letter</p><input name=mail><button>Go</button></form>
        <div style="display: none">{OTHER_TEXT}</div><aside><ul>{NAV_LINKS_HTML}</ul></aside></article>""",
    "table layout": f"""<html><body><table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}</table>""",
    "bare": ARTICLE_HTML,
}


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, "page_id bigint, html string")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    word_counts = [
        [rng.randint(1, 29) ** 2 // 8 + 1 for _ in range(9)] for _ in range(60)
    ]
    lines = [[prose(rng.random(), n_words) for n_words in page] for page in word_counts]
    rows = [(n, "".join(f"<p>{line}" for line in page)) for n, page in enumerate(lines)]
    return MainTextExtractor().fit(
        make_pages_df(spark, [*rows, (None, None), (0, "<div>")])
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<P>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;x &bogus;",
            ["<p> &amp; é😀 x &bogus;"],
        ),
        ('<script>a="</p>"</script>x<!-- <p>y --><style>p{}</style>z', ["xz"]),
        ("<div title='a>b' it's>1 < 2</div></span></div>3", ["1 < 2", "3"]),
        ("a<script>never closed", ["a"]),
        ("a<div never closed", ["a"]),
        ("&#" + "1" * 5_000 + ";", ["�"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_extracts_blocks_from_malformed_html(html, blocks):
    assert ExtractionModel(()).main_texts([html]) == ["\n".join(blocks)]


def test_implied_end_tags_and_tree_aggregations():
    forest = DomForest(["<ul><li>a<li><p>bc</ul>d", "e"])
    assert forest.parent.tolist() == [0, 0, 1, 2, 1, 4, 5, 0, 8, 8]
    assert forest.below(forest.chars).tolist() == [4, 3, 1, 1, 2, 2, 2, 1, 1, 1]
    assert (forest.above(np.ones(len(forest))) == forest.depth + 1).all()


def test_links_require_href_and_unclosed_links_end_at_block_boundary():
    forest = DomForest(
        ["<a name=top><p>a<li><a href=x>bc<li>d</li><a href=y><p>ef</p></a>g"]
    )
    assert forest.linked[forest.chars > 0].tolist() == [0, 2, 0, 2, 0]


def test_decoding_finds_optimal_consistent_labeling():
    rng = np.random.default_rng(0)
    labelings = np.array(list(product([False, True], repeat=9)))
    for _ in range(100):
        parents = np.r_[0, rng.integers(np.arange(1, 9))]
        scores = rng.normal(size=9)
        consistent = labelings[(labelings <= labelings[:, parents]).all(axis=1)]
        assert (
            select_content_nodes(parents, scores)
            == consistent[(consistent @ scores).argmax()].tolist()
        )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(model, name):
    assert model.main_texts([PAGES[name]])[0].split("\n") == ARTICLE


def test_model_save_load_round_trip(spark, model, tmp_path):
    pages = list(PAGES.values())
    for name, original in {"trained": model, "treeless": ExtractionModel(())}.items():
        original.save(spark, str(tmp_path / name))
        loaded = ExtractionModel.load(spark, str(tmp_path / name))
        assert len(loaded.trees) == len(original.trees)
        assert loaded.main_texts(pages) == original.main_texts(pages)


def test_precision_and_recall_on_unseen_layouts_and_language(model):
    paragraphs = [prose(n, 3 + n, "de") for n in range(60)]
    rng = Random(1)
    pages = [SyntheticLayout(paragraphs, rng).page() for _ in range(300)]
    extracted_blocks = [
        block for text in model.main_texts(pages) for block in text.split("\n")
    ]
    n_correct = sum(block.startswith(ARTICLE_MARKER) for block in extracted_blocks)
    assert n_correct / len(extracted_blocks) > 0.97
    assert n_correct / "".join(pages).count(ARTICLE_MARKER) > 0.97


def test_preserves_other_columns_on_edge_case_rows(spark, model):
    article = "\n".join(ARTICLE)
    long_article = "\n".join([TITLE, *BODY * 3_000])
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "<html><body><div></div>", ""),
        (4, f"<nav>{NAV_LINKS_HTML}</nav><footer>{OTHER_TEXT}</footer>", ""),
        (
            5,
            f"<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1>{PARAGRAPHS * 3_000}</article>",
            long_article,
        ),
        *[(None, PAGES["semantic"], article)] * 2,
    ]
    pages = with_conflicting_columns(make_pages_df(spark, [case[:2] for case in cases]))
    extracted = model.extract(pages.selectExpr("*", "1 AS text", "'mine' AS n_chars"))
    expected = [(page_id, text, len(text), "mine") for page_id, _, text in cases]
    assert_same_rows(extracted.select("page_id", "text", "n_chars", "score"), expected)


def test_extracts_after_fitting_on_two_extreme_size_pages(spark):
    long_text = prose(0, 300_000).replace("\n", " ")
    pages = make_pages_df(
        spark,
        [(1, f"<nav>{NAV_LINKS_HTML}</nav><article><p>{long_text}"), (2, "<p>Hi</p>")],
    )
    extracted = MainTextExtractor(n_layouts=600, n_trees=3).fit(pages).extract(pages)
    assert_same_rows(
        extracted.select("page_id", "n_chars"), [(1, len(long_text)), (2, 2)]
    )


def test_handles_empty_input(spark):
    pages = make_pages_df(spark, [])
    assert MainTextExtractor().fit(pages).extract(pages).isEmpty()
