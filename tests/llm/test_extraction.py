"""Tests for main-text extraction on pages not seen in training. The hand-written pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import random_text, create_df
from tests.support import read_rows
from worthcast.llm.boosting import fit_boosted
from worthcast.llm.corpus import read_table
from worthcast.llm.dom import parse_pages
from worthcast.llm.extraction import (
    decode_tree,
    extract_main_text,
    fit_extractor,
    generate_layout_examples,
)
from worthcast.llm.layouts import generate_page

TITLE = random_text(1, 6)
FIRST = random_text(2, 70)
SECOND = random_text(3, 40)
OTHER = random_text(4, 30)
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}</p>"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href='/c'>Contact</a></ul>"
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><main>{ARTICLE}</main><aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>",
    f"<div id=cookieNotice>{OTHER}</div><div class='post-body'>{ARTICLE}</div><div class=sidebar><p>{OTHER}</div>",
    f"<article>{ARTICLE}</article><div id=comments><h2>Replies</h2>"
    + f"<div class=comment><p>{OTHER * 4}</div>" * 9,
    f"<nav>{MENU}</nav><article><h1>{TITLE}</h1><p>{FIRST}</p><div class='ad-slot'>{OTHER}</div><p>{SECOND}</article>",
    f"<div class=a1>{MENU}</div><div class=a2><div>{ARTICLE}</div></div><div class=a3>{MENU}&copy; Site</div>",
    f"<table><tr><td class=menu>{MENU}<td class=content>{ARTICLE}</table><form><p>{OTHER}<button>Go</button></form>",
    f"<main><article>{ARTICLE}<section class=comments><article><p>{OTHER}</article></section></article></main>",
    f"<div class=menu>{MENU}</div><div id=content><h2>{TITLE}</h2>{FIRST}<br><br>{SECOND}</div><div id=footer>{OTHER}",
    f"<form><div class=header>{MENU}</div><div class=content>{ARTICLE}</div><div class=footer>{OTHER}</div></form>",
    f"<div class='layout has-sidebar'><article>{ARTICLE}</article><aside>{MENU}</aside></div>",
    ARTICLE,
]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_extractor(
        generate_layout_examples(read_table(spark, sample_dir, "pages"))
    )


def create_pages_df(spark, rows):
    return create_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def extract_texts(spark, model, html_pages: list[str]) -> list[str]:
    rows = [(page_id, None, source) for page_id, source in enumerate(html_pages)]
    return [
        row.text
        for row in sorted(
            extract_main_text(create_pages_df(spark, rows), model).collect()
        )
    ]


def test_extracts_articles_from_sample_pages(spark, model, larger_dir):
    html_pages = [row["html"] for row in read_rows(larger_dir, "pages")]
    articles = (
        re.sub("<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", source)[1])
        for source in html_pages
    )
    assert extract_texts(spark, model, html_pages) == [
        " ".join(html.unescape(text).split()) for text in articles
    ]


def test_extracts_articles_from_hand_written_layouts(spark, model):
    actual = extract_texts(spark, model, LAYOUTS)
    assert [
        i for i, text in enumerate(actual) if text != f"{TITLE} {FIRST} {SECOND}"
    ] == []


def test_exact_match_rate_on_unseen_layouts_exceeds_threshold(spark, model):
    html_pages, texts = zip(
        *(
            generate_page(random_text(seed, 200).split(), seed)
            for seed in range(5_000, 5_200)
        )
    )
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(
                    extract_texts(spark, model, html_pages), texts
                )
            ]
        )
        > 0.8
    )


def test_extracts_text_from_edge_case_rows(spark, model):
    paragraphs = [random_text(seed, 40) for seed in range(3_000)]
    rows = [
        (1, "a", None),
        (1, "a", None),
        (2, None, ""),
        (3, "c", "<script>x"),
        (None, "d", f"<article>{ARTICLE}"),
    ]
    rows += [
        (4, "e", f"<article><p>{'<p>'.join(paragraphs)}"),
        (5, "f", "<div>" * 5_000 + f"<article>{ARTICLE}"),
    ]
    expected_texts = [
        "",
        "",
        "",
        "",
        f"{TITLE} {FIRST} {SECOND}",
        " ".join(paragraphs),
        f"{TITLE} {FIRST} {SECOND}",
    ]
    actual = extract_main_text(create_pages_df(spark, rows), model).collect()
    assert actual == [
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    ]


def test_empty_input_returns_no_rows(spark):
    model = fit_extractor(
        generate_layout_examples(create_pages_df(spark, []), 10), trees=2
    )
    assert extract_main_text(create_pages_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<P>un<B>bro</b>ken<br/>line &amp;amp; &#x41;&eacute; \n end",
            ["unbroken line &amp; Aé end"],
        ),
        (
            "<p title='a>b'>1 < 2<!-- <p>no --></span></div><p>next<a href=",
            ["1 < 2", "next"],
        ),
        (
            "<title>no</title><script>'</p>'</SCRIPT ><svg/>one<hr>two<style>p{",
            ["one", "two"],
        ),
    ],
)
def test_parses_malformed_html_like_a_browser(source, blocks):
    assert [text for text in parse_pages([source]).texts if text] == blocks


def test_decode_tree_finds_optimal_consistent_labelling():
    nodes = parse_pages(["<div><p>a</p><ul><li>b<li>c</ul></div>d"])
    labellings = np.array(list(product([False, True], repeat=len(nodes.parent))))
    consistent = labellings[(labellings <= labellings[:, nodes.parent]).all(axis=1)]
    for log_odds in np.random.default_rng(0).normal(size=(200, len(nodes.parent))):
        assert (
            decode_tree(nodes, log_odds).tolist()
            == consistent[(consistent @ log_odds).argmax()].tolist()
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).integers(0, 10, (3, 2_000)).astype(np.float32)
    labels = (features[0] > 2) ^ (features[2] > 6)
    trees = fit_boosted(
        features[:, :1_000], labels[:1_000].astype(float), trees=15, depth=2, rate=0.5
    )
    assert np.array_equal(trees.log_odds(features) > 0, labels)
