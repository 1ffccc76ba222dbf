"""The main text of web pages, by a graphical model over their elements.

An element either belongs to the main text or not.  Its tag, names, text and
links speak for one or the other, and a potential ties it to its parent, as
main text mostly goes on below an element and menus do too.  Sum-product
messages, first from the leaves to the root and then back, give each element
the probability that it is main text, given the whole page.  The weights are
learned from labelled pages by the same messages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.llm.common import text_slices

#: Elements that don't part a line of text; all others start a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag that hold nothing.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is no part of a page's text.
UNSEEN = set("script style title template noscript textarea select button svg math iframe object canvas audio video".split())
#: A new element of these kinds ends an open one of its group, up to the nearest of the elements that may hold it.
ENDS = {
    **dict.fromkeys(["li"], (("li",), ("ul", "ol"))),
    **dict.fromkeys(["dt", "dd"], (("dt", "dd"), ("dl",))),
    **dict.fromkeys(["td", "th"], (("td", "th"), ("tr", "table"))),
    **dict.fromkeys(["tr"], (("tr",), ("table",))),
}
HOLDS_P = ("table", "td", "th", "caption", "body")
SECTIONS = {"article", "aside", "footer", "header", "main", "nav", "section", "form"}
#: Marks main text on labelled pages.
LABEL = "data-main"
HTML_BYTES = 16 << 20


class Page(HTMLParser):
    """The block elements of a page as a tree, and its text as blocks in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.levels, self.features, self.labels = [-1], [0], [["tag=root"]], [0]
        self.named = [0]
        self.blocks: list[tuple[int, list[str]]] = []
        self.words, self.linked = [0], [0]
        #: Open elements: tag and node; links and unseen elements have their parent's node.
        self.open = [("root", 0)]
        self.unseen = self.links = 0
        self.feed(html)
        self.close()
        self._describe()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE - {"a"} or tag in VOID:
            if tag == "br":
                self._text(" ")
            elif tag == "hr":
                self.blocks.append((self.open[-1][1], []))
            return
        node = self.open[-1][1]
        if tag not in INLINE and tag not in UNSEEN:
            self._end(("p",), HOLDS_P)
            if tag in ENDS:
                self._end(*ENDS[tag])
            node = self._node(tag, dict(attrs))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"
        self.open.append((tag, node))

    def _node(self, tag: str, attrs: dict[str, str | None]) -> int:
        parent = self.open[-1][1]
        names = " ".join(attrs.get(a) or "" for a in ("class", "id", "role")).lower()
        words = {w.removesuffix("s") for w in re.findall(r"[^\W\d_]+", names)}
        self.parents.append(parent)
        self.levels.append(self.levels[parent] + 1)
        self.features.append([f"tag={tag}", *(f"name={w}" for w in words)])
        self.named.append(int(bool(words) or tag in SECTIONS))
        label = attrs.get(LABEL)
        self.labels.append(self.labels[parent] if label is None else int(label == "yes"))
        self.words.append(0)
        self.linked.append(0)
        self.blocks.append((len(self.parents) - 1, []))
        return len(self.parents) - 1

    def _end(self, tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        """Close the innermost open element of ``tags``, and all in it, unless one of ``within`` lies between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                for tag, _ in self.open[i:]:
                    self.unseen -= tag in UNSEEN
                    self.links -= tag == "a"
                blocks = any(tag not in INLINE for tag, _ in self.open[i:])
                del self.open[i:]
                if blocks:
                    self.blocks.append((self.open[-1][1], []))
                return
            if self.open[i][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        self._end((tag,))

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self._text(data)

    def _text(self, data: str) -> None:
        node = self.open[-1][1]
        if not self.blocks:
            self.blocks.append((node, []))
        self.blocks[-1][1].append(data)
        words = len(data.split())
        self.words[node] += words
        self.linked[node] += words if self.links else 0

    def _describe(self) -> None:
        """Add how much text each element holds itself and in all, and how much of that is links."""
        words, linked = self.words.copy(), self.linked.copy()
        for i in range(len(words) - 1, 0, -1):
            words[self.parents[i]] += words[i]
            linked[self.parents[i]] += linked[i]
        for i, found in enumerate(self.features):
            found.append(f"words={min(self.words[i], 64).bit_length()}")
            found.append(f"all={min(words[i], 1024).bit_length()}")
            found.append(f"links={4 * linked[i] // words[i] if words[i] else 'none'}")

    def texts(self, main: np.ndarray) -> Iterator[str]:
        """The blocks of the chosen elements, with single spaces, without empty ones."""
        for node, parts in self.blocks:
            if main[node] and (text := " ".join("".join(parts).split())):
                yield text


def marginals(
    scores: np.ndarray, parents: np.ndarray, levels: np.ndarray, ties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum-product over trees: each node's log-probabilities of both states, and each node's with its parent's.

    ``scores`` (nodes, 2) speak for a node's states and ``ties`` (nodes, 2, 2)
    for a parent's state with a node's own; both are logarithms.  Roots have
    level 0, and nodes of one level pass their messages together.
    """
    order = np.argsort(levels, kind="stable")
    by_level = np.split(order, np.searchsorted(levels[order], np.arange(1, levels.max(initial=0) + 1)))
    below, sent = scores.copy(), np.zeros_like(scores)
    for nodes in by_level[:0:-1]:
        sent[nodes] = np.logaddexp.reduce(ties[nodes] + below[nodes][:, None, :], axis=2)
        np.add.at(below, parents[nodes], sent[nodes])
    belief, both = below, np.zeros_like(ties)
    for nodes in by_level[1:]:
        above = belief[parents[nodes]] - sent[nodes]
        both[nodes] = above[:, :, None] + ties[nodes] + below[nodes][:, None, :]
        belief[nodes] = np.logaddexp.reduce(both[nodes], axis=1)
    total = np.logaddexp.reduce(belief, axis=1)
    return belief - total[:, None], both - total[:, None, None]


class Forest:
    """The trees of several pages side by side."""

    def __init__(self, pages: list[Page], index: dict[str, int]):
        sizes = [len(p.parents) for p in pages]
        self.starts = np.cumsum([0, *sizes])
        self.parents = np.concatenate([np.array(p.parents) + s for p, s in zip(pages, self.starts)])
        self.levels = np.concatenate([p.levels for p in pages])
        self.named = np.concatenate([p.named for p in pages])
        self.labels = np.concatenate([p.labels for p in pages])
        known = [(n, index[f]) for n, found in enumerate(f for p in pages for f in p.features) for f in found if f in index]
        self.of_node, self.feature = np.array(known, np.int64).reshape(-1, 2).T

    def infer(self, weights: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        speaks = np.bincount(self.of_node, weights[self.feature], len(self.parents))
        return marginals(np.stack([np.zeros_like(speaks), speaks], axis=1), self.parents, self.levels, ties[self.named])


@dataclass
class Extractor:
    """Weights of what speaks for main text, and of each pair of states of parent and child, for elements without and with names."""

    index: dict[str, int]
    weights: np.ndarray
    ties: np.ndarray

    def texts(self, htmls: list[str | None]) -> list[str]:
        """The main text of each page, its blocks joined by line ends."""
        if not htmls:
            return []
        pages = [Page(h or "") for h in htmls]
        forest = Forest(pages, self.index)
        beliefs, _ = forest.infer(self.weights, self.ties)
        main = beliefs[:, 1] > beliefs[:, 0]
        return ["\n".join(p.texts(main[s:])) for p, s in zip(pages, forest.starts)]


def labelled_pages() -> list[str]:
    """The labelled pages that come with the library."""
    text = files("regsnap.llm").joinpath("labelled_pages.html").read_text("utf-8")
    return re.split("(?=<!doctype html>)", text)[1:]


def learn_extractor(labelled: list[str], steps: int = 300, rate: float = 0.3, decay: float = 0.01) -> Extractor:
    """An extractor learned from pages whose elements say where main text starts and ends (``data-main``).

    Maximises the probability of the labels by gradient steps, each of which
    passes messages over all pages.
    """
    pages = [Page(h) for h in labelled]
    index = {f: i for i, f in enumerate(sorted({f for p in pages for found in p.features for f in found}))}
    forest = Forest(pages, index)
    inner = forest.levels > 0
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (forest.named[inner], forest.labels[forest.parents[inner]], forest.labels[inner]), 1)
    weights, ties = np.zeros(len(index)), np.zeros((2, 2, 2))
    past_weights, past_ties = np.full_like(weights, 1e-6), np.full_like(ties, 1e-6)
    for _ in range(steps):
        beliefs, both = forest.infer(weights, ties)
        missed = forest.labels - np.exp(beliefs[:, 1])
        up = np.bincount(forest.feature, missed[forest.of_node], len(index)) - decay * weights
        expected = np.zeros_like(ties)
        np.add.at(expected, forest.named[inner], np.exp(both[inner]))
        up_ties = seen - expected - decay * ties
        past_weights += up**2
        past_ties += up_ties**2
        weights += rate * up / np.sqrt(past_weights)
        ties += rate * up_ties / np.sqrt(past_ties)
    return Extractor(index, weights, ties)


def extract_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """``(page_id, url, text)``: every page's main text, from its whole ``html``.

    Blocks come in page order, one a line, with character references decoded
    and white space inside them turned into single spaces.  Broken markup is
    read as far as it goes; null and empty pages, and those without main text,
    have the text ``''``.  Repeated rows are read each; other columns are not.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    schema = rows.select("page_id", "url", F.col("html").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, HTML_BYTES, "html"):
            texts = extractor.texts(batch.column("html").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], schema.names)

    return rows.mapInArrow(run, schema)
