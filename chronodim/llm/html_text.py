"""Main text of web pages, by a conditional random field over the page's text blocks.

A page is cut into leaf blocks: runs of text between block-level tags, in page
order.  Each block is described by the tags and the class, id and role words of
its ancestors and by the look of its text.  A linear-chain conditional random
field, trained on labelled pages, finds the likeliest split of the chain into
article and surroundings (Viterbi).

A null or empty page has no text.  Broken markup is read as far as it makes
sense; unclosed elements end with their parent.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose text flows on in the surrounding block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never shown as text.
_HIDDEN = frozenset("script style template noscript iframe object svg".split())
# An element of these kinds ends an open one of the same kind.
_REPEATING = frozenset("p li dt dd tr td th option".split())
# Marks the article in labelled pages.
LABEL = "data-main"


@dataclass
class Block:
    text: str
    features: list[str]
    main: bool


@dataclass
class _Element:
    tag: str
    words: frozenset[str]
    main: bool


class _Blocks(HTMLParser):
    """Collects the leaf blocks of a page.

    With ``known``, only names that are among these features are kept, so that
    long attributes cost nothing in the blocks below them.
    """

    def __init__(self, known: Container[str] | None = None):
        super().__init__(convert_charrefs=True)
        self.known = known
        self.open: list[_Element] = []
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self._describe(text), any(e.main for e in self.open)))
        self.parts, self.linked = [], 0

    def _describe(self, text: str) -> list[str]:
        out = {f"in {e.tag}" for e in self.open if e.tag not in _INLINE}
        out.update(f"named {w}" for e in self.open for w in e.words)
        out.add(f"size {min(6, len(text).bit_length() // 2)}")
        out.add("mostly links" if self.linked * 2 > len(text) else "mostly text")
        if text[-1] in ".!?":
            out.add("ends a sentence")
        if "\u00a9" in text:
            out.add("copyright sign")
        return sorted(out)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in _INLINE and tag != "br":
            self.flush()
        if tag in _VOID:
            self.parts.append(" ")
            return
        if tag in _REPEATING:
            self._close(tag)
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "aria-label"))
        words = frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))
        if self.known is not None:
            words = frozenset(w for w in words if f"named {w}" in self.known)
        self.open.append(_Element(tag, words, any(k == LABEL for k, _ in attrs)))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        """``<div/>`` opens a division like ``<div>``, but drawings and formulas can end at once."""
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and any(e.tag in ("svg", "math") for e in self.open):
            self._close(tag)

    def _close(self, tag: str) -> None:
        """End the innermost open ``tag``, unless a list or table lies in between."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if tag in _REPEATING and self.open[i].tag in ("ul", "ol", "dl", "table", "select", "article", "section", "div"):
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.flush()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not any(e.tag in _HIDDEN for e in self.open):
            self.parts.append(data)
            if any(e.tag == "a" for e in self.open):
                self.linked += len(data)


def blocks_of(html: str | None, known: Container[str] | None = None) -> list[Block]:
    parser = _Blocks(known)
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


@dataclass
class ArticleModel:
    """Log weights of features by state (0 surroundings, 1 article) and of state changes."""

    weights: dict[str, tuple[float, float]] = field(default_factory=dict)
    change: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def states(self, blocks: list[Block]) -> list[int]:
        """The likeliest states of the chain."""
        if not blocks:
            return []
        (stay, leave), (enter, remain) = self.change[0], self.change[1]
        outside = inside = 0.0
        back: list[tuple[int, int]] = []
        for i, block in enumerate(blocks):
            known = [w for f in block.features if (w := self.weights.get(f))]
            a, b = sum(w[0] for w in known), sum(w[1] for w in known)
            if i:
                to_out, to_in = (outside + stay, inside + enter), (outside + leave, inside + remain)
                back.append((int(to_out[1] > to_out[0]), int(to_in[1] > to_in[0])))
                a, b = a + max(to_out), b + max(to_in)
            outside, inside = a, b
        path = [int(inside > outside)]
        for step in reversed(back):
            path.append(step[path[-1]])
        return path[::-1]

    def text(self, html: str | None) -> str:
        blocks = blocks_of(html, self.weights)
        return " ".join(b.text for b, state in zip(blocks, self.states(blocks)) if state)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train(pages: Iterable[str], steps: int = 200, rate: float = 0.1, penalty: float = 0.002) -> ArticleModel:
    """Fit on pages whose article elements carry the attribute ``data-main``.

    Maximises the conditional likelihood of all labels; the forward and
    backward sums run over all pages side by side.
    """
    chains = [b for p in pages if (b := blocks_of(p))]
    names = sorted({f for c in chains for b in c for f in b.features})
    column = {f: i for i, f in enumerate(names)}
    longest, n = max(map(len, chains)), len(chains)
    known, truth, x = np.zeros((longest, n), bool), np.zeros((longest, n), int), np.zeros((longest, n, len(names)), np.float32)
    for j, chain in enumerate(chains):
        for i, block in enumerate(chain):
            known[i, j], truth[i, j] = True, int(block.main)
            x[i, j, [column[f] for f in block.features]] = 1
    truth_share = np.eye(2)[truth] * known[:, :, None]
    both = known[1:] & known[:-1]
    changes = np.einsum("tna,tnb->ab", truth_share[:-1] * both[:, :, None], truth_share[1:])
    weights, change = np.zeros((len(names), 2)), np.zeros((2, 2))
    speed = [np.zeros_like(weights), np.zeros_like(change)]
    for _ in range(steps):
        score = x @ weights
        ahead, behind = np.zeros((longest, n, 2)), np.zeros((longest, n, 2))
        ahead[0] = score[0]
        for t in range(1, longest):
            step = _log_sum(ahead[t - 1][:, :, None] + change, 1) + score[t]
            ahead[t] = np.where(known[t][:, None], step, ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            step = _log_sum(change + (score[t + 1] + behind[t + 1])[:, None, :], 2)
            behind[t] = np.where(known[t + 1][:, None], step, 0.0)
        total = _log_sum(ahead[-1], 1)
        share = np.exp(ahead + behind - total[None, :, None]) * known[:, :, None]
        pair = (ahead[:-1, :, :, None] + change + (score[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None])
        pair = np.exp(np.where(both[:, :, None, None], pair, -np.inf)).sum(axis=(0, 1))
        slopes = (np.einsum("tnf,tns->fs", x, truth_share - share) / n - penalty * weights, (changes - pair) / n - penalty * change)
        for value, slope, seen in zip((weights, change), slopes, speed):
            seen += slope * slope
            value += rate * slope / (np.sqrt(seen) + 1e-8) * 3
    return ArticleModel({f: tuple(map(float, weights[i])) for f, i in column.items()}, change)


def main_text(model: ArticleModel, html: Column) -> Column:
    """The article in ``html``: its blocks in page order, joined by single spaces."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(model.text)

    return extract(html)
