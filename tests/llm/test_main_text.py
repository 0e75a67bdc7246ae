"""Tests for main text extraction on pages outside the training set. HTML fixtures are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carebeacon.llm.queries import page_texts, read_corpus_table
from carebeacon.llm.web.dom import parse_pages
from carebeacon.llm.web.layouts import generate_labelled_pages
from carebeacon.llm.web.main_text import (
    select_content_nodes,
    extract_main_text,
    fit_extractor,
    layout_model,
    extract_main_text_batch,
)
from tests.llm.corpus import table, collect_sorted_tuples, with_conflicting_columns

TITLE = "Clinic opens a night shift"
FIRST_PARAGRAPH = (
    "The district clinic will stay open until midnight from next month, after a year in which "
    "its waiting room was full most evenings. Two nurses and a doctor have been hired."
)
SECOND_PARAGRAPH = "Patients need no appointment, but should bring their health card, the manager said."
ASIDE_TEXT = "We have been writing about the district for years, and we would love to hear from you."
COMMENT_TEXT = (
    "I waited for four hours there last winter, so this is very welcome news indeed. "
    * 3
)
LINKS_HTML = (
    "<ul>" + "".join(f"<li><a href=/{n}>Section {n}</a>" for n in range(5)) + "</ul>"
)
BODY_HTML = (
    f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = "\n\n".join([TITLE, FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH])

PAGES = {
    "semantic": f"""<header><h1>Daily</h1><nav>{LINKS_HTML}</nav></header><main><article>{BODY_HTML}</article>
        <section id=comments><h2>Comments</h2><article><p>{COMMENT_TEXT}</p></article></section></main>
        <aside><p>{ASIDE_TEXT}</p></aside><footer><p>{ASIDE_TEXT}</p></footer>""",
    "named": f"""<div id=cookieBar>{ASIDE_TEXT}<button>OK</button></div><div class="page has-sidebar">
        <div class=topMenu>{LINKS_HTML}</div><div class=post-body>{BODY_HTML}</div>
        <div class=sidebar><p>{ASIDE_TEXT}</p></div><div class=comment-list><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}
        </div></div><div class=site-footer>{ASIDE_TEXT}</div>""",
    "no hints": f"""<div class=x1>{LINKS_HTML}</div><div class=x2><div class=x3>{BODY_HTML}</div>
        <div class=x4><h3>More</h3>{LINKS_HTML}</div></div><div class=x5><h3>2 replies</h3>
        {f"<div><div><a href=/u>kim</a></div><p>{COMMENT_TEXT}</p></div>" * 2}</div><div>© Daily""",
    "comments under a heading": f"""<main><article>{BODY_HTML}</article>
        <section><h2>Comments</h2><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</section></main>""",
    "wrapped paragraphs": f"""<div>{LINKS_HTML}</div><div>
        {BODY_HTML.replace("<p>", "<div><div><p>").replace("</p>", "</div></div>")}</div><p>© Daily""",
    "table layout": f"""<table><tr><td>{LINKS_HTML}<td>{BODY_HTML}<tr><td colspan=2>© Daily |
        <a href=/c>Contact</a></table>""",
    "clutter inside": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot">{ASIDE_TEXT}</div><p>Yes.</p><aside>{ASIDE_TEXT}</aside>
        <form><p>{ASIDE_TEXT}</p><input></form><p>{SECOND_PARAGRAPH}</p><p hidden>{ASIDE_TEXT}</p>
        <div class=share>{LINKS_HTML}</div><footer>Filed under news</footer>
        <div class=comments><div class=comment><p>{COMMENT_TEXT}</p></div></div></article>""",
    "page in a form": f"<form><div id=nav>{LINKS_HTML}</div><div id=content>{BODY_HTML}</div></form>",
    "loose in the body": f"<body><nav>{LINKS_HTML}</nav>{BODY_HTML}<footer>{ASIDE_TEXT}</footer></body>",
    "fragment": BODY_HTML,
}


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("a<b>b</b>\n c<br>d<br> <br>e", ["ab c d", "e"]),
        ("<p>&lt;p&gt; &amp;amp; &copy &#x1F600;&nbsp;1 < 2", ["<p> &amp; © 😀 1 < 2"]),
        (
            "<script>'</p>'</SCRIPT ><style>p{}</style><!-- <p>x --><title>t</title>y",
            ["y"],
        ),
        ("<p title='a>b'><b>x<p>y</b>z<div>w</div>v", ["x", "yz", "w", "v"]),
        (
            "<h1>a</h2>b<svg><text>c</text></svg><i style='display: none'>d</i><svg/>e",
            ["a", "be"],
        ),
        (f"&#{'9' * 5000};<a href='x", ["\ufffd"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [text for text in parse_pages([page]).texts if text] == blocks


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(["<div>", "</div>", "<p>", "x"]), max_size=9),
    st.integers(0, 99),
)
def test_node_selection_matches_brute_force_optimum(fragments, seed):
    forest = parse_pages(["".join(fragments)])
    n_nodes = len(forest.texts)
    logits = np.random.default_rng(seed).normal(size=n_nodes)

    def is_consistent(mask: np.ndarray) -> bool:
        has_content = np.isin(np.arange(n_nodes), forest.parent[1:][mask[1:]]) | (
            forest.chars > 0
        )
        return bool((mask[forest.parent] & has_content)[mask].all())

    candidate_masks = (np.array(bits, bool) for bits in np.ndindex(*[2] * n_nodes))
    best_mask = max(
        filter(is_consistent, candidate_masks), key=lambda mask: logits[mask].sum()
    )
    assert select_content_nodes(forest, logits).tolist() == best_mask.tolist()


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_from_handwritten_pages(name):
    assert extract_main_text_batch([PAGES[name]], layout_model()) == [ARTICLE_TEXT]


def test_page_without_article_returns_empty_text():
    page = f"<nav>{LINKS_HTML}</nav><div class=ad>{ASIDE_TEXT}</div><article></article><footer>{ASIDE_TEXT}"
    assert extract_main_text_batch([page], layout_model()) == [""]


def test_keeps_copyright_notice_inside_article():
    blocks = [*[FIRST_PARAGRAPH] * 70, "All rights reserved."]
    page = f"<nav>{LINKS_HTML}</nav><article><h1>{TITLE}</h1><p>{'<p>'.join(blocks)}</article>"
    assert extract_main_text_batch([f"{page}<footer>© Daily"], layout_model()) == [
        "\n\n".join([TITLE, *blocks])
    ]


def test_precision_and_recall_on_held_out_layouts():
    pages, texts = zip(*generate_labelled_pages(400, seed=99))
    n_extracted = n_expected = n_correct = 0
    for text, result in zip(texts, extract_main_text_batch(pages, layout_model())):
        n_extracted = n_extracted + len(result.split())
        n_expected = n_expected + len(text.split())
        n_correct += (Counter(result.split()) & Counter(text.split())).total()
    assert n_correct / n_extracted > 0.99 and n_correct / n_expected > 0.99


def test_page_texts_match_reference_on_sample_data(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_sorted_tuples(
        read_corpus_table(spark, sample_dir, "pages")
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in fragments))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(page_texts(spark, sample_dir)) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"
    nested_page = f"{'<div>' * 20_000}<article>{BODY_HTML}"
    cases = [
        (None, ""),
        ("", ""),
        (" <p> ", ""),
        (f"{FIRST_PARAGRAPH} 😀", f"{FIRST_PARAGRAPH} 😀"),
        (nested_page, ARTICLE_TEXT),
    ]
    cases += [
        (long_page, "\n\n".join([FIRST_PARAGRAPH] * 20_000)),
        (BODY_HTML, ARTICLE_TEXT),
        (BODY_HTML, ARTICLE_TEXT),
    ]
    pages_df = with_conflicting_columns(
        table(spark, "html string, wanted string", cases), "text", "n_chars"
    )
    rows = extract_main_text(pages_df).collect()
    assert [(row.text == row.wanted, row.n_chars) for row in rows] == [
        (True, len(text)) for _, text in cases
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_learns_site_specific_layout_from_labelled_pages(spark):
    def make_labelled_page(index: int) -> tuple[str, str]:
        text = SECOND_PARAGRAPH[: 30 + index % 50].strip()
        return f"<nav>{LINKS_HTML}</nav><aside><pre>{text}</pre></aside>", text

    model = fit_extractor(
        table(
            spark,
            "html string, text string",
            [make_labelled_page(n) for n in range(300)],
        )
    )
    assert extract_main_text_batch([make_labelled_page(7)[0]], layout_model()) == [""]
    assert extract_main_text_batch(
        [make_labelled_page(7)[0], PAGES["semantic"]], model
    ) == [make_labelled_page(7)[1], ARTICLE_TEXT]
