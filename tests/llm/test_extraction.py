"""The text extractor on labelled pages it hasn't seen, on exact probabilities, and on odd markup made up for the test."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from regsnap.llm.extraction import Page, extract_text, labelled_pages, learn_extractor, marginals


@pytest.fixture(scope="module")
def extractor():
    return learn_extractor(labelled_pages())


def labelled_text(html: str) -> str:
    page = Page(html)
    return "\n".join(page.texts(np.array(page.labels)))


def test_held_out_pages():
    """Four fifths of the pages teach the rest: most lines are told rightly, in both directions."""
    pages = labelled_pages()
    right = extra = missed = 0
    for fold in range(5):
        learned = learn_extractor([p for i, p in enumerate(pages) if i % 5 != fold])
        held_out = pages[fold::5]
        for got, page in zip(learned.texts(held_out), held_out, strict=True):
            found, wanted = set(got.split("\n")), set(labelled_text(page).split("\n"))
            right, extra, missed = right + len(found & wanted), extra + len(found - wanted), missed + len(wanted - found)
    assert right / (right + extra) > 0.85 and right / (right + missed) > 0.85


def test_messages_give_exact_marginals():
    """Two small trees against the sum over all labellings."""
    parents, levels = np.array([-1, 0, 0, 2, -1, 4]), np.array([0, 1, 1, 2, 0, 1])
    rng = np.random.default_rng(1)
    scores, ties = rng.normal(size=(6, 2)), rng.normal(size=(6, 2, 2))
    total, sums = 0.0, np.zeros(6)
    for states in itertools.product((0, 1), repeat=6):
        weight = np.exp(sum(scores[i, s] + (ties[i, states[parents[i]], s] if levels[i] else 0) for i, s in enumerate(states)))
        total += weight
        sums += weight * np.array(states)
    beliefs, both = marginals(scores, parents, levels, ties)
    assert np.allclose(np.exp(beliefs[:, 1]), sums / total)
    assert np.allclose(np.exp(both[levels > 0]).sum(axis=(1, 2)), 1)


PAGE = (
    '<html><head><title>No</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Menu</a></ul></nav>'
    '<div class="ad">Buy now.</div><article><h1>A &amp; B&nbsp;&copy;</h1><p><b>One  line<br>of text<p>Two &lt;b&gt;</p>'
    "<!-- no --><style>p{}</style>Three</article><footer>Imprint</footer>"
)


def test_markup_becomes_blocks(spark, extractor):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "</p></div>"), (None, "x", "<article><p>Cut of")]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    got = {(r.page_id, r.url): r.text for r in extract_text(pages, extractor).collect()}
    assert got == {
        (1, "u"): "A & B ©\nOne line of text\nTwo <b>\nThree",
        (2, None): "",
        (3, "v"): "",
        (4, "w"): "",
        (None, "x"): "Cut of",
    }
    assert extract_text(pages, extractor).count() == 6 and extract_text(pages.limit(0), extractor).count() == 0


def test_very_deep_and_very_long_pages(extractor):
    sentence = "Deep down there is a sentence of some length."
    deep = [f"<article><h1>Deep</h1>{'<div>' * n}{sentence}" for n in (5, 5000)]
    long = "<article>" + "<p>Some words in a paragraph, again and again.</p>" * 20_000 + "</article>"
    found = extractor.texts([*deep, long])
    assert found[0] == f"Deep\n{sentence}" and found[1].startswith("Deep")
    assert found[2] == "\n".join(["Some words in a paragraph, again and again."] * 20_000)
