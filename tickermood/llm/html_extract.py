"""The main text of web pages, by a linear-chain conditional random field.

A page is read as the sequence of its leaf blocks: runs of text between block-level
tags. Each block is described by the tags and class names around it and by the
look of its text, and the field labels the whole sequence at once, so neighbours
support each other. It is fitted on pages whose blocks are labelled by a
``data-label`` attribute; ``page_examples`` has such pages in many layouts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import text_or_empty

#: Tags that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol option p pre section select summary table tbody td textarea tfoot th thead title tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose text isn't part of what a page says: never shown, beside the text, or a form's controls.
HIDDEN_TAGS = frozenset("script style template noscript head svg iframe object aside button datalist label legend select textarea".split())
#: Tags that can stand in a head or leave it open. Its end tag may be left out: any other one ends it.
HEAD_TAGS = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: A new tag ends an open one of these kinds, as their end tags may be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_NOT_BEYOND = frozenset("ul ol dl table article section div main".split()) | HIDDEN_TAGS
NAME_PARTS = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    features: frozenset[str]
    label: str | None


class BlockReader(HTMLParser):
    """Collects the leaf blocks of one page; bad markup ends up as some block, too."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Open elements, each with the features and the label of the blocks in it.
        self.open: list[tuple[str, frozenset[str], str | None]] = []
        self.text: list[str] = []
        self.linked = self.hidden = 0

    def handle_starttag(self, tag, attrs):
        if self.hidden and tag not in HEAD_TAGS:
            self.close_head(tag == "body")
        if tag in BLOCK_TAGS:
            if not self.hidden:
                self.end_block()
            self.close_implied({"p"} | ENDS.get(tag, set()))
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID_TAGS:
            return
        given = {k: v or "" for k, v in attrs}
        # What a whole page is called says nothing about a block in it.
        named = " ".join(given.get(k, "") for k in ("class", "id", "role")).lower() if tag not in ("html", "body") else ""
        _, around, label = self.open[-1] if self.open else ("", frozenset(), None)
        new = {f"in {tag}", *(f"named {n}" for n in NAME_PARTS.findall(named))}
        self.open.append((tag, around if new <= around else around | new, given.get("data-label") or label))
        self.hidden += tag in HIDDEN_TAGS

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS and not self.hidden:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                # What is hidden doesn't part the text around it, but the end of its parent does.
                if self.hidden and tag in BLOCK_TAGS and not any(t in HIDDEN_TAGS for t, *_ in self.open[:i]):
                    self.end_block()
                return self.close_to(i)
            if tag not in BLOCK_TAGS and self.open[i][0] in BLOCK_TAGS:
                return None
        return None

    def handle_data(self, data):
        if self.hidden and not data.isspace():
            self.close_head()
        if not self.hidden:
            self.text.append(data)
            if any(tag == "a" for tag, *_ in self.open[-3:]):
                self.linked += len(data)

    def close_head(self, whole=False):
        """End an open head; one with an open element in it only if ``whole``, as
        tags and text may belong to that element."""
        if whole or self.open[-1][0] == "head":
            at = next((i for i, (tag, *_) in enumerate(self.open) if tag == "head"), None)
            if at is not None:
                self.close_to(at)

    def close_implied(self, tags):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                return self.close_to(i)
            if self.open[i][0] in ENDS_NOT_BEYOND:
                return None
        return None

    def close_to(self, i):
        self.hidden -= sum(tag in HIDDEN_TAGS for tag, *_ in self.open[i:])
        del self.open[i:]

    def end_block(self):
        raw = "".join(self.text)
        text = " ".join(raw.split())
        if text:
            _, around, label = self.open[-1] if self.open else ("", frozenset(), None)
            self.blocks.append(Block(text, around | look(text, self.linked / len(raw)), label))
        self.text, self.linked = [], 0


def look(text: str, linked: float) -> set[str]:
    """What a block's text looks like."""
    words = text.count(" ") + 1
    found = {f"words {min(words, 64).bit_length()}", f"linked {round(2 * linked)}"}
    found |= {"sentence"} if text[-1] in ".!?" else set()
    return found | ({"rights"} if "©" in text else set())


def read_blocks(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


@dataclass
class Field:
    """Log weights for "this block is main text" against "it is not"."""

    feature: dict[str, float]
    bias: float
    step: list[list[float]]

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks, by Viterbi."""
        (aa, ab), (ba, bb) = self.step
        other = main = 0.0
        came: list[tuple[bool, bool]] = []
        for k, block in enumerate(blocks):
            gain = self.bias + sum(map(self.feature.get, block.features & self.feature.keys()))
            if k:
                came.append((main + ba > other + aa, main + bb > other + ab))
                other, main = max(other + aa, main + ba), max(other + ab, main + bb)
            main += gain
        labels = [main > other] if blocks else []
        for from_other, from_main in reversed(came):
            labels.append(from_main if labels[-1] else from_other)
        return labels[::-1]


def fit(pages: list[str], steps: int = 200, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """A field for labelled pages, by Adam on the exact log likelihood.

    A block is main text if the nearest ``data-label`` around it says ``main``.
    """
    read = [b for b in map(read_blocks, pages) if b]
    names = sorted({f for blocks in read for b in blocks for f in b.features})
    at, longest = {n: i for i, n in enumerate(names)}, max(map(len, read))
    x = np.zeros((len(read), longest, len(names) + 1), np.float32)
    y, there = np.zeros((len(read), longest), int), np.zeros((len(read), longest), bool)
    for i, blocks in enumerate(read):
        for t, b in enumerate(blocks):
            x[i, t, [*(at[f] for f in b.features), -1]] = 1
            y[i, t], there[i, t] = b.label == "main", True
    w, step = np.zeros(len(names) + 1), np.zeros((2, 2))
    together = there[:, 1:] & there[:, :-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][together], y[:, 1:][together]), 1)
    mean, square = [0, 0], [0, 0]
    for n in range(1, steps + 1):
        gain = np.stack([np.zeros(there.shape), x @ w], 2) * there[..., None]
        ahead, back = np.zeros_like(gain), np.zeros_like(gain)
        ahead[:, 0] = gain[:, 0]
        for t in range(1, longest):
            on = np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, axis=1) + gain[:, t]
            ahead[:, t] = np.where(there[:, t, None], on, ahead[:, t - 1])
            s = longest - 1 - t
            on = np.logaddexp.reduce(step + (gain[:, s + 1] + back[:, s + 1])[:, None, :], axis=2)
            back[:, s] = np.where(there[:, s + 1, None], on, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        main = np.exp(ahead[..., 1] + back[..., 1] - total[:, None]) * there
        pairs = np.exp(ahead[:, :-1, :, None] + step + (gain + back)[:, 1:, None, :] - total[:, None, None, None]) * together[..., None, None]
        slopes = np.tensordot(main - y * there, x, 2) / len(read) + decay * w, (pairs.sum((0, 1)) - seen) / len(read) + decay * step
        for i, (p, g) in enumerate(zip((w, step), slopes, strict=True)):
            mean[i], square[i] = 0.9 * mean[i] + 0.1 * g, 0.99 * square[i] + 0.01 * g**2
            p -= rate * (mean[i] / (1 - 0.9**n)) / (np.sqrt(square[i] / (1 - 0.99**n)) + 1e-8)
    return Field({n: float(v) for n, v in zip(names, w, strict=False)}, float(w[-1]), step.tolist())


def main_text(html: str, field: Field) -> str:
    blocks = read_blocks(html)
    return "\n".join(b.text for b, main in zip(blocks, field.main_blocks(blocks), strict=True) if main)


def with_main_text(pages: DataFrame, field: Field, html: str = "html", text: str = "text") -> DataFrame:
    """Add the page's main text: character references decoded, white space within a
    block made one space, blocks in page order on lines of their own. Null pages and
    pages without main text give an empty string."""

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, field) for h in column], dtype=object)

    return pages.withColumn(text, extract(text_or_empty(html)))
