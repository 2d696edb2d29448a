"""All test pages are synthetic and written independently of the extractor's training layouts."""

import html
import itertools
import re

import numpy as np
import pytest
from ordermill.llm.dom import parse_page
from ordermill.llm.extraction import (
    decode_tree,
    default_extractor,
    extract_main_text,
    fit_extractor,
    extract_page_texts,
)
from ordermill.llm.layouts import generate_example_pages
from tests.llm.corpus import documents, random_strings, random_text

A, B, C, OTHER = (
    random_text(seed, num_words) for seed, num_words in enumerate([70, 45, 90, 25])
)
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in "Home News Sport Contact".split()
)
PAGES = {
    "tags": f"""<header><h1>Daily</h1><nav><ul>{LINKS}</ul></nav></header><main><article><h1>Title</h1><p>{A}<p>{B}
        <aside>{OTHER}</aside><p>{C}</article><section id="comments"><article><p>{OTHER} {A} {C} {B}</article></section>
        </main><footer><p>{OTHER}</footer>""",
    "names": f"""<div id="cookieBanner">{OTHER}</div><div class="top-menu"><ul>{LINKS}</ul></div><div class="wrap">
        <div class="story"><h2>Title</h2><div>{A}</div><ins class="ad_box">{OTHER}</ins><div>{B}</div><div>{C}</div>
        </div><div class="sidebar"><p>{OTHER}</p></div></div><div class="foot">{OTHER}</div>""",
    "neither": f"""<div class="a"><ul>{LINKS}</ul></div><div class="b"><div class="c"><h1>Title</h1><p>{A}</p><p>{B}</p>
        <p>{C}</p></div><div class="d"><h3>More</h3><ul>{LINKS}</ul></div></div><div class="e">&copy; Nobody</div>""",
    "misleading": f"""<form id="page"><nav>{LINKS}</nav><div class="post tag-social"><header><h1>Title</h1></header>
        <p>{A}<p>{B}<div class="newsletter"><p>{OTHER}</div><p>{C}</div><footer>{OTHER}</footer></form>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1><p>{A}<p>{B}<p>{C}</table>
        <form><p>{OTHER}</p><input><button>Send</button></form>""",
}


def parse_text_runs(page):
    return [node.text for node in parse_page(page) if node.text]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp;lt; b&#233;&#x41; \n c<b>d</b><br>e<p>f", ["a &lt; béA cd e", "f"]),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c -->x",
            ["x"],
        ),
        (
            "<div>a<p hidden>h</p><span style='display: none'>h</span>b</div>c",
            ["a", "b", "c"],
        ),
        ("<b><p>a</b>b</p></div>c<a href='cut", ["ab", "c"]),
        (f"<![odd]>a &#{'9' * 5000}; 1 < 2 &amp", ["a � 1 < 2 &"]),
    ],
)
def test_parses_visible_text_from_malformed_html(page, expected):
    assert parse_text_runs(page) == expected


@pytest.mark.parametrize("marking", PAGES)
def test_extracts_article_across_markup_styles(marking):
    assert extract_page_texts([PAGES[marking]], default_extractor()) == [
        "\n\n".join(["Title", A, B, C])
    ]


def test_exact_match_rate_on_held_out_layouts():
    pages = generate_example_pages(300, seed=7)
    expected = [
        "\n\n".join(
            node.text for node in parse_page(page) if node.text and node.is_labelled
        )
        for page in pages
    ]
    assert (
        np.mean(np.array(extract_page_texts(pages, default_extractor())) == expected)
        >= 0.9
    )


def test_decode_tree_finds_most_likely_consistent_labels():
    rng = np.random.default_rng(0)
    for _ in range(200):
        parents, logits = [
            0,
            *(int(rng.integers(node)) for node in range(1, 8)),
        ], rng.normal(0.5, 2, 8)

        def log_likelihood(keep_mask, parents=parents, logits=logits):
            parents_of_kept = {parents[node] for node in range(1, 8) if keep_mask[node]}
            if parents_of_kept - {0} != {
                node for node in parents if node and keep_mask[node]
            }:
                return -np.inf
            signs = {
                node: 1 - 2 * keep_mask[node]
                for node in range(1, 8)
                if keep_mask[parents[node]]
            }
            return -sum(
                np.logaddexp(0, sign * logits[node]) for node, sign in signs.items()
            )

        expected = max(
            ([True, *rest] for rest in itertools.product([False, True], repeat=7)),
            key=log_likelihood,
        )
        assert decode_tree(parents, range(1, 8), logits[1:]) == expected


def test_fuzzed_markup_does_not_raise():
    fragments = [
        *"<p> </p> <div > </div> <a> <li> <td> <!-- <script> &# <![".split(),
        "x y",
        "\x00",
    ]
    assert (
        len(
            extract_page_texts(random_strings(fragments, 2000, 20), default_extractor())
        )
        == 2000
    )


def test_extract_main_text_handles_edge_cases(spark):
    nested_page = f"{'<div>' * 5000}<article><h1>Title</h1><p>{A}"
    long_page = f"<article><h1>Title</h1>{f'<p>{B}' * 5000}"
    pages = [
        (None, ""),
        ("", ""),
        ("<p>", ""),
        (f"<nav>{LINKS}</nav>", ""),
        (A, A),
        (A, A),
        (nested_page, f"Title\n\n{A}"),
    ]
    pages.append((long_page, "\n\n".join(["Title", *[B] * 5000])))
    df = documents(
        spark,
        [(*page, "old") for page in pages],
        "html string, expected string, text string",
    )
    assert [row.text == row.expected for row in extract_main_text(df).collect()] == [
        True
    ] * len(pages)


def test_fit_extractor_learns_from_custom_labels(spark):
    labelled = [
        (
            f"<article><p>{random_text(i, 40)}</article><footer data-main>{random_text(-i, 9)}</footer>",
        )
        for i in range(40)
    ]
    forest = fit_extractor(documents(spark, labelled, "html string"))
    assert extract_page_texts(
        [f"<article><p>{A}</article><footer>Small print</footer>"], forest
    ) == ["Small print"]
