"""Test block parsing, CRF decoding against brute force, and text extraction on unseen pages.

All inline HTML in this module is synthetic.
"""

from __future__ import annotations

import html
import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdbook.llm import jobs
from holdbook.llm.crf import Crf, fit_crf
from holdbook.llm.dom_blocks import parse_leaf_blocks
from holdbook.llm.html_extraction import (
    extract_main_text,
    build_weakly_labelled_pages,
    train_extractor,
    with_main_text,
)
from tests.llm.corpora import table, with_conflicting_columns

TITLE = "Why the ferry was late"
FIRST_PARAGRAPH = "The morning ferry left the harbour an hour late on Tuesday, after fog closed the sound."
SECOND_PARAGRAPH = "Passengers were given tea & biscuits while they waited, and most said they did not mind."
ARTICLE_HTML = (
    f"<p>{FIRST_PARAGRAPH}</p><h2>Tea</h2><p>{html.escape(SECOND_PARAGRAPH)}</p>"
)
READER_COMMENT = (
    "I was on that boat, and I have to say that the biscuits were really rather stale."
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/s">Sport</a></ul>'
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Harbour Post</a></h1><nav>{MENU_HTML}</nav></header>
        <main><article><header><h1>{TITLE}</h1></header>{ARTICLE_HTML}<aside>Read our other stories
        about boats.</aside><div class=share-bar><a href=x>Share</a></div></article>
        <section id=comments><article><p>{READER_COMMENT}</p></article></section></main>
        <footer>&copy; Harbour Post</footer>""",
    "named": f"""<div class=cookieBanner>We use cookies to make this site work better.</div>
        <div id=top-menu>{MENU_HTML}</div><div class="post"><h1>{TITLE}</h1><div class=ad-slot>Buy a
        boat today, at half the price.</div><div class=entry-content>{ARTICLE_HTML}</div></div>
        <div class=comment-list><div class=comment><p>{READER_COMMENT}</p></div></div>
        <form><label>Your name</label><input></form><div id=footer>All rights reserved.</div>""",
    "nameless": f"""<div class=x1>{MENU_HTML}</div><div class=x2><div class=x3><h1>{TITLE}</h1>{ARTICLE_HTML}
        </div><div class=x4><h3>More</h3>{MENU_HTML}</div></div><div class=x5>&copy; 2024 Post</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td><h1>{TITLE}</h1>{ARTICLE_HTML}<tr><td>&copy; Post</table>",
    "misnamed article": f"""<nav>{MENU_HTML}</nav><article class="post has-comments"><h1>{TITLE}</h1>
        {ARTICLE_HTML}<div class=comments><article class=comment><p>{READER_COMMENT}</article></div></article>""",
    "misnamed sections": f"""<nav>{MENU_HTML}</nav><article><h1>{TITLE}</h1><section id=social-impact>
        <p>{FIRST_PARAGRAPH}</p></section><section id=legal-questions><h2>Tea</h2><p>{SECOND_PARAGRAPH}</p></section>
        </article><div class=harbour-comments><p>{READER_COMMENT}</p></div>""",
    "misnamed frame": f"""<div class=layout-with-sidebar><nav>{MENU_HTML}</nav><article class=sponsored>
        <h1>{TITLE}</h1>{ARTICLE_HTML}</article><div class=cookie-law-info>We use cookies.</div></div>""",
    "plain": f"<h1>{TITLE}</h1>{ARTICLE_HTML}",
}


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), html=pa.string())


@pytest.fixture(scope="module")
def model(spark, data_root):
    unlabelled_df = jobs.read_table(spark, str(data_root / "sf0.01"), "pages")
    return train_extractor(build_weakly_labelled_pages(unlabelled_df))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\t word<p>next", ["a bold word", "next"]),
        ("<div>one<br>line<br> <br>two</div>three", ["one line", "two", "three"]),
        ("&lt;p&gt; &amp;amp; &#233;&nbsp;&am", ["<p> &amp; é &am"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->shown',
            ["shown"],
        ),
        ('a<span hidden>b</span><i style="display: none"><div>c</div></i>d', ["ad"]),
        ("<p hidden>gone<p>here", ["here"]),
        ("</div></p>stray<p", ["stray"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (None, []),
    ],
    ids=range(9),
)
def test_parses_leaf_blocks(page, blocks):
    assert [block.text for block in parse_leaf_blocks(page)] == blocks


# The malformed markup in the next two tests is synthetic.
@pytest.mark.parametrize(
    ("broken", "shown"),
    [
        ("<![bogus]>", ""),
        ("<![ x]>", ""),
        ("<![CDATA[ never closed >", ""),
        ("<!-->", ""),
        ("<!--->", ""),
        ("<!-- a > b --!>", ""),
        (f"&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        (f"&#{'0' * 5000}65;", "A"),
        (f"<a title='&#{'9' * 5000};'>link</a>", "link"),
    ],
    ids=range(9),
)
def test_parser_recovers_from_malformed_markup(broken, shown):
    blocks = parse_leaf_blocks(f"<p>before ({broken})</p><p>after</p>")
    assert [block.text for block in blocks] == [f"before ({shown})", "after"]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from([*"<>![]-/?&#;='\" \0x9", "<!", "<p", "</", "<br>", "CDATA"])
    )
)
def test_preserves_text_before_arbitrary_markup(fragments):
    assert parse_leaf_blocks("<p>before</p>" + "".join(fragments))[0].text == "before"


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    for length in range(8):
        crf = Crf(
            dict(zip("abc", rng.normal(size=3))), rng.normal(size=(2, 2, 2)).tolist()
        )
        chain = [([*rng.choice([*"abcz"], 2)], rng.integers(2)) for _ in range(length)]

        def score(labels, crf=crf, chain=chain):
            return sum(
                crf.transitions[link_kind][prev_label][label]
                + label * sum(crf.weights.get(feature, 0) for feature in features)
                for (features, link_kind), prev_label, label in zip(
                    chain, (0, *labels), labels
                )
            )

        assert tuple(crf.decode(chain)) == max(
            product((0, 1), repeat=length), key=score
        )


def test_crf_learns_label_transitions():
    rng, chains = Random(0), []
    for _ in range(60):
        run_labels = [rng.random() < 0.5 for _ in range(rng.randint(1, 20))]
        steps = [
            step
            for label in run_labels
            for step in [([str(label)], 0)] + [(["same"], 1)] * 4
        ]
        chains.append((steps, [label for label in run_labels for _ in range(5)]))
    crf = fit_crf(chains[:40], link_kinds=2)
    assert all(crf.decode(steps) == labels for steps, labels in chains[40:])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, layout):
    assert extract_main_text(model, LAYOUTS[layout]).split("\n") == [
        TITLE,
        FIRST_PARAGRAPH,
        "Tea",
        SECOND_PARAGRAPH,
    ]


def reference_article_text(page: str | None) -> str:
    """Return a page's article text, assuming the single layout used by the sample tables."""
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1] if page else ""
    parts = re.split("</?(?:p|h1)>", article)
    lines = (
        " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
    )
    return "\n".join(filter(None, lines))


def test_extracts_exact_article_from_held_out_pages(model, data_root):
    for page in pq.read_table(data_root / "sf0.1" / "pages.parquet")[
        "html"
    ].to_pylist():
        assert extract_main_text(model, page) == reference_article_text(page)


def test_handles_null_empty_large_and_duplicate_pages(spark, model):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}</nav>"),
        (4, long_page),
        (5, f"<p>{FIRST_PARAGRAPH}"),
    ]
    rows += [rows[-1], (None, FIRST_PARAGRAPH)]
    actual = with_main_text(
        with_conflicting_columns(make_pages_df(spark, rows), "text"), model
    ).collect()
    assert [row.text for row in actual] == [
        "",
        "",
        "",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
        *[FIRST_PARAGRAPH] * 3,
    ]


def test_model_trained_on_empty_pages_extracts_nothing(spark):
    empty_model = train_extractor(
        build_weakly_labelled_pages(make_pages_df(spark, [(1, None), (2, "")]))
    )
    assert extract_main_text(empty_model, LAYOUTS["plain"]) == ""
    assert with_main_text(make_pages_df(spark, []), empty_model).isEmpty()


def test_trains_on_large_pages(spark):
    script = f"<script>{'track();' * 40_000}</script>"
    large_pages_df = make_pages_df(
        spark, [(n, f"{script}<!-- {n} -->{LAYOUTS['semantic']}") for n in range(5)]
    )
    fitted_model = train_extractor(
        build_weakly_labelled_pages(large_pages_df, layouts=100), max_blocks=9_600
    )
    texts = {row.text for row in with_main_text(large_pages_df, fitted_model).collect()}
    assert texts == {"\n".join([TITLE, FIRST_PARAGRAPH, "Tea", SECOND_PARAGRAPH])}
