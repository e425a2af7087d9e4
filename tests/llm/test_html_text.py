import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm import jobs
from riskframe.llm.html_blocks import extract_blocks
from riskframe.llm.html_text import BlockLabeller
from riskframe.llm.lstm import BidirectionalLstm
from riskframe.llm.page_layouts import generate_synthetic_pages
from riskframe.sources.local import create_local_table
from tests.llm.corpus import assert_rows, with_doc_ids, generate_text
from tests.llm.gradients import numeric_gradient
from tests.support import read_rows

A, B, C, NOISE = (" ".join(generate_text(seed, 35).split()) for seed in range(4))
NAV_LINKS = '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About</a>'
COOKIE_NOTICE = "We use cookies to improve this site. By going on you consent to our privacy policy."
PAGES = {
    f"""<header><h1>Site</h1><nav>{NAV_LINKS}</nav></header><div id=cookieNotice>{NOISE}</div><main>
    <article><h1>Title</h1><p>{A}<div class="ad-slot">{NOISE}</div><ul><li>one<li>two</ul><p>{B}
    </article><section class=comments><article><p>{NOISE}</article></section></main>
    <aside><p>{NOISE}</aside><form><label>Mail</label></form><footer>{NOISE}</footer>""": (
        f"Title {A} one two {B}"
    ),
    f"""<div class=menu>{NAV_LINKS}</div><div class=post-body><p>{A}<p>{B}<p>{C}</div>
    <div class=sidebar><p>{NOISE}</div><div id=footer>{NOISE}</div>""": f"{A} {B} {C}",
    f"<div>{NAV_LINKS}</div><div><h1>Title</h1><p>{A}<p>{B}<p>{C}</div>": f"Title {A} {B} {C}",
    f"""<div>{COOKIE_NOTICE}</div><div>{NAV_LINKS}</div><div><h1>Title</h1><p>{A}<p>{B}</div>
    <div><h3>3 Comments</h3><div><p>{NOISE}</div><div><p>{NOISE}</div></div>
    <div>Copyright 2020 Someone. All rights reserved.</div>""": f"Title {A} {B}",
    f"<article><h1>Cookies</h1><p>{COOKIE_NOTICE}<p>{A}</article>": f"Cookies {COOKIE_NOTICE} {A}",
    f"<article><p>{A}<p>{B}</article><div>{f'<p>{NOISE}' * 200}</div>": f"{A} {B}",
    f"""<div class="page has-sidebar overflow-hidden"><nav>{NAV_LINKS}</nav>
    <article class="post category-social"><p>{A}<p>{B}</article><aside>{NOISE}""": f"{A} {B}",
    f"""<form><nav>{NAV_LINKS}</nav><article><h1>Title</h1><p>{A}<p>{B}</article>
    <footer>{NOISE}</footer></form>""": f"Title {A} {B}",
    f"""<article><p>{A} <span class=advert>Buy <span>it</span> now</span>{B}<span hidden>no</span>
    <p>{C} <span class=highlight>kept</span></article>""": f"{A} {B} {C} kept",
    f"<article>{f'<p>{A}</p>' * 3_000}</article>": " ".join([A] * 3_000),
    f"{'<div>' * 20_000}<article><p>{A}": A,
    "<script>var x = '<p>never closed": "",
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def labeller():
    return BlockLabeller.fit(
        generate_synthetic_pages(generate_text("words", 2_000).split(), 1_500)
    )


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p>un<b>bro</B>ken<br>line\n&amp;lt; &#233;&nbsp;x</p>",
            ["unbroken line &lt; é x"],
        ),
        (
            '<title>t</title><p title="a>b">1 < 2<!-- <p>no --></p>after',
            ["1 < 2", "after"],
        ),
        ('<STYLE>p{}</style ><script>"</p>"</script><svg/>a</div><hr>b<p', ["a", "b"]),
        (f"&#{'0' * 5_000}65; &#{'9' * 5_000};", ["A \ufffd"]),
    ],
    ids=["inline", "attributes", "unread", "references"],
)
def test_parses_html_into_text_blocks(page, texts):
    assert [block.text for block in extract_blocks(page)] == texts


@given(
    st.lists(
        st.sampled_from([*"<>/=\"'&#; a1", "<p", "</p>", "<li>", "<!--", "<svg", "<a>"])
    )
)
def test_arbitrary_html_yields_trimmed_nonempty_blocks(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in extract_blocks("".join(fragments))
    )


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1])
    network = BidirectionalLstm(3, 2)
    network.vector = rng.normal(size=len(network.vector))
    inputs = rng.normal(size=(8, 3))
    labels = rng.random(8) < 0.5

    def compute_loss():
        return np.logaddexp(
            0, network.logits(inputs, lengths) * (1 - 2 * labels)
        ).mean()

    expected = numeric_gradient(compute_loss, network.vector)
    np.testing.assert_allclose(
        network.gradient(inputs, lengths, labels), expected, atol=1e-7
    )


def test_labeller_accuracy_on_unseen_layouts(labeller):
    pages, labels = zip(
        *generate_synthetic_pages(generate_text("other", 500).split(), 300, seed=1)
    )
    assert (
        np.mean(np.concatenate(labeller.label(pages)) == np.concatenate(labels)) >= 0.96
    )


def test_extracts_main_text_from_handwritten_and_edge_case_pages(spark, labeller):
    rows = [
        dict(page_id=n, html=page, text="extra") for n, page in enumerate(PAGES)
    ] * 2
    pages_df = create_local_table(
        spark, rows, "page_id bigint, text string, html string"
    )
    assert_rows(labeller.extract(pages_df), with_doc_ids(PAGES.values()) * 2)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def make_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = read_rows(sample_dir, "pages")
    assert_rows(
        jobs.extract_main_text(spark, sample_dir), map(make_expected_row, pages)
    )
