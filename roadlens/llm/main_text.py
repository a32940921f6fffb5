"""Main text of web pages: a linear-chain conditional random field over their text blocks.

A block is a stretch of text between two block-level tags. Its features are the tags around
it, words in their ``class``, ``id`` and ``role`` attributes, and what its text looks like:
length, share of link text, end of sentence. The field weighs these features together with the
label of the block before, and the Viterbi algorithm finds the best labelling of a page. The
weights are learned from labelled pages (see ``page_samples``).
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadlens.llm.page_samples import LABEL, labelled_pages
from roadlens.llm.texts import limit_batches
from roadlens.sources.tables import read_table

# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset("""address article aside blockquote button caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu nav ol option
    p pre section select summary table tbody td tfoot th thead tr ul""".split())
# Elements whose text a reader never sees.
UNSEEN_TAGS = frozenset("script style title template noscript noframes noembed iframe object svg textarea".split())
# Elements without an end tag.
VOID_TAGS = frozenset(["hr"])
# Elements that end when one of the given kind begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"},
            "th": {"td", "th"}, "tr": {"td", "th", "tr"}}


class Context(NamedTuple):
    """What the open elements around a place say about it."""

    tag: str = "body"
    region: str = "body"
    around: frozenset = frozenset()
    nearest: frozenset = frozenset()
    unseen: bool = False
    label: str = ""


class Block(NamedTuple):
    text: str
    linked: int
    context: Context


@cache
def attribute_words(value: str) -> frozenset:
    """Lower-case words of an attribute, cut at capitals and signs, without a plural's s."""
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value[:200]).lower())
    return frozenset(w[:-1] if len(w) > 3 and w.endswith("s") else w for w in words)


def inner_context(outer: Context, tag: str, names: str, label: str) -> Context:
    """The context inside an element: that around it and what the element adds."""
    regions = {"main", "article", "section", "header", "footer", "aside", "nav", "form", "table", "blockquote", "figure"}
    words = attribute_words(names)
    added, nearest = {f"in {tag}"} | {f"named {w}" for w in words}, {f"nearest {w}" for w in words}
    if tag in regions:
        added.add(f"{tag} in {outer.region}")
        nearest.add(f"nearest {tag}")
    return Context(tag, tag if tag in regions else outer.region, outer.around | added,
                   frozenset(nearest) or outer.nearest, outer.unseen or tag in UNSEEN_TAGS, label or outer.label)


class PageReader(HTMLParser):
    """Cuts a page into text blocks, forgiving unclosed and stray tags."""

    def __init__(self, contexts: dict):
        super().__init__(convert_charrefs=True)
        self.contexts, self.blocks, self.pieces = contexts, [], []
        self.open, self.depth = [Context()], {}
        self.link, self.linked = False, 0

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text and not self.open[-1].unseen:
                self.blocks.append(Block(text, self.linked, self.open[-1]))
            self.pieces, self.linked = [], 0

    def leave(self) -> None:
        self.depth[self.open.pop().tag] -= 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in BLOCK_TAGS and tag not in UNSEEN_TAGS:
            self.link = tag == "a" or self.link
            if tag == "br":
                self.pieces.append(" ")
            elif tag == "body":
                self.open[0] = self.open[0]._replace(label=dict(attrs).get(LABEL) or "")
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            ended = ENDED_BY.get(tag, ())
            while self.open[-1].tag == "p" or self.open[-1].tag in ended:
                self.leave()
            if tag in VOID_TAGS:
                return
        elif not self.open[-1].unseen:
            self.end_block()
        values = dict(attrs)
        names = " ".join(values[k] for k in ("class", "id", "role") if values.get(k))
        key = self.open[-1], tag, names, values.get(LABEL) or ""
        if key not in self.contexts:
            if len(self.contexts) > 20_000:
                self.contexts.clear()
            self.contexts[key] = inner_context(*key)
        self.open.append(self.contexts[key])
        self.depth[tag] = self.depth.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in UNSEEN_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        elif self.depth.get(tag):
            self.end_block()
            while self.open[-1].tag != tag:
                self.leave()
            self.leave()

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        if self.link:
            self.linked += len(data.strip())


def read_blocks(html: str | None, contexts: dict | None = None) -> list[Block]:
    """The text blocks of a page in page order; none for a null or empty page."""
    reader = PageReader({} if contexts is None else contexts)
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


def text_features(block: Block) -> list[str]:
    """What a block's own tag and text look like."""
    text, words = block.text, block.text.count(" ") + 1
    length = next((str(most) for most in (2, 5, 12, 30) if words <= most), "more")
    linked = "none" if not block.linked else "all" if block.linked >= 0.8 * len(text) else "some"
    ends = text.endswith((".", "!", "?", "…", ":", "\"", "”", "»", "。", "！", "？"))
    return [f"tag {block.context.tag}", f"words {length}", f"links {linked}", f"sentence {ends}",
            f"sentence {ends} words {length} links {linked}", f"rights {'©' in text}"]


class TextField(NamedTuple):
    """A fitted field: a weight for each feature, and one for each pair of neighbouring labels
    (0: other, 1: main text; row 2 holds those of a page's first block)."""

    weights: dict[str, float]
    steps: np.ndarray

    def main_blocks(self, blocks: list[Block], sums: dict | None = None) -> list[bool]:
        """The most likely labelling of a page (Viterbi)."""
        sums = {} if sums is None else sums
        (stay0, to1), (to0, stay1), (score0, score1) = self.steps.tolist()
        came = []
        for i, block in enumerate(blocks):
            context = block.context
            if context not in sums:
                if len(sums) > 20_000:
                    sums.clear()
                sums[context] = sum(self.weights.get(f, 0.0) for f in context.around | context.nearest)
            own = sums[context] + sum(self.weights.get(f, 0.0) for f in text_features(block))
            if i:
                came.append((score1 + to0 > score0 + stay0, score1 + stay1 > score0 + to1))
                score0, score1 = max(score0 + stay0, score1 + to0), max(score0 + to1, score1 + stay1)
            score1 += own
        label = score1 > score0
        labels = [label] if blocks else []
        for step in reversed(came):
            label = step[label]
            labels.append(label)
        return labels[::-1]


def fit_field(pages: Iterable[str], rounds: int = 200, decay: float = 1e-5) -> TextField:
    """Fit the field to labelled pages by maximum likelihood (gradient ascent with momentum).

    In a labelled page the attribute ``data-label`` of an element says whether the text inside
    is ``main`` or ``other``; an inner label overrides an outer one, and text without any is other.
    """
    contexts: dict = {}
    read = [blocks for html in pages if (blocks := read_blocks(html, contexts))]
    names: dict[str, int] = {}
    size, longest = len(read), max(map(len, read))
    truth = np.zeros((size, longest), int)
    inside = np.zeros((size, longest), bool)
    places, cells, columns = [], [], []
    for p, blocks in enumerate(read):
        for t, block in enumerate(blocks):
            inside[p, t], truth[p, t] = True, block.context.label == "main"
            for feature in (*sorted(block.context.around | block.context.nearest), *text_features(block)):
                cells.append(len(places))
                columns.append(names.setdefault(feature, len(names)))
            places.append((p, t))
    seen = np.zeros((len(places), len(names)), np.float32)
    seen[cells, columns] = 1
    weights, steps = np.zeros(len(names)), np.zeros((3, 2))
    first, second = np.zeros(len(names) + 6), np.zeros(len(names) + 6)
    for turn in range(1, rounds + 1):
        own = np.zeros((size, longest, 2))
        own[inside, 1] = seen @ weights.astype(np.float32)
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0] + steps[2]
        for t in range(1, longest):
            ahead[:, t] = own[:, t] + np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1])
        for t in range(longest - 2, -1, -1):
            onward = (own[:, t + 1] + behind[:, t + 1])[:, None] + steps[:2]
            behind[:, t] = np.where(inside[:, t + 1, None], np.logaddexp(onward[..., 0], onward[..., 1]), 0)
        whole = np.logaddexp(*(ahead[:, 0] + behind[:, 0]).T)[:, None]
        likely = np.exp(ahead[..., 1] + behind[..., 1] - whole)
        missed = np.where(inside, truth - likely, 0)
        change = np.zeros((3, 2))
        change[2] = -missed[:, 0].sum(), missed[:, 0].sum()
        both = inside[:, 1:]
        for a in (0, 1):
            for b in (0, 1):
                pair = np.exp(ahead[:, :-1, a] + steps[a, b] + own[:, 1:, b] + behind[:, 1:, b] - whole)
                change[a, b] = (((truth[:, :-1] == a) & (truth[:, 1:] == b)) - pair)[both].sum()
        slope = np.concatenate([missed[inside].astype(np.float32) @ seen, change.ravel()]) / inside.sum()
        slope -= decay * np.concatenate([weights, steps.ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.1 * first / (1 - 0.9 ** turn) / (np.sqrt(second / (1 - 0.99 ** turn)) + 1e-8)
        weights, steps = weights + move[:-6], steps + move[-6:].reshape(3, 2)
    return TextField(dict(zip(names, weights.tolist(), strict=True)), steps)


@cache
def usual_field(pages: int = 600) -> TextField:
    """The field fitted to so many labelled pages of ``page_samples``; the same in every run."""
    return fit_field(labelled_pages(pages))


def main_text(html: Column | str, field: TextField | None = None) -> Column:
    """The main text of a page: its main blocks, joined by empty lines; empty if there are none.

    Character references are decoded and white space inside a block is one space. A null page
    is an empty one. Nothing else is dropped or cut, however long the page.
    """
    field = field or usual_field()

    @F.pandas_udf(StringType())
    def extract(pages: pd.Series) -> pd.Series:
        contexts: dict = {}
        sums: dict = {}
        texts = []
        for page in pages:
            blocks = read_blocks(page, contexts)
            chosen = field.main_blocks(blocks, sums)
            texts.append("\n\n".join(b.text for b, main in zip(blocks, chosen, strict=True) if main))
        return pd.Series(texts, dtype=object)

    return extract(html)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length in characters of every page of the folder: page_id, url, text, n_chars."""
    limit_batches(spark)
    pages = read_table(spark, folder, "pages", ("page_id", "url", "html"))
    return (pages.select("page_id", "url", main_text("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
