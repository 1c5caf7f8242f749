"""Benchmark passages inside documents, found by the q-gram lemma and banded alignment.

Texts are compared by their letters and digits only, in lower case.  A passage
of ``m`` such bytes that occurs in a document with at most ``e`` edits shares at
least ``m - q + 1 - q * e`` of its q-grams with it, all on diagonals (document
position minus passage position) that lie within ``e`` of each other.  So shared
q-grams are counted in overlapping bands of diagonals; bands with enough of them
are kept, joined where they overlap, and verified by aligning the whole passage inside.
Equal q-grams that a passage repeats close to each other are counted as one entry,
and a text's counts are added up piece by piece.  So a long table of zeros costs
little more than other text, also if the benchmark has one.

Documents are read once, whole, and never shuffled.  The benchmark travels to
the tasks in blocks of bounded size.  A null or empty document holds no
passage.  Benchmark items with fewer than ``MIN_SIZE`` letters and digits are found only
as they are, between the same word borders, and never make ``without_passages`` drop a
document: they are too short to prove a leak.  Items with fewer than ``Q``, or a
null text, are not searched.  Items without an id are searched like all others and
reported with a null id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.llm.staging import stored

# Bytes of a q-gram.
Q = 8
MIN_SIZE = 24
# Edits allowed for each byte of a passage.
EDIT_SHARE = 0.1
# Characters of benchmark text sent to the tasks at once.
BLOCK_CHARACTERS = 8_000_000

# Shared q-grams counted at once.
PAIRS = 1 << 20

_DROPPED = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))
_FILTER_BITS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def lettered(text: str | None) -> bytes:
    """The letters and digits of ``text`` in lower case, as UTF-8."""
    return _lower(text or "").encode("utf-8", "replace").translate(None, _DROPPED)


def _lower(text: str) -> str:
    """Lower case with the same number of characters, so that positions stay true."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c if len(c.lower()) != 1 else c.lower() for c in text)


def qgrams(data: bytes) -> np.ndarray:
    """Every run of ``Q`` bytes as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(data) - Q + 1, "<u8", data, strides=(1,)).astype(np.uint64)


def edit_budget(size: int) -> int:
    """Edits allowed in a passage; small enough that at least one q-gram must be shared."""
    return min(int(size * EDIT_SHARE), (size - Q) // Q) if size >= MIN_SIZE else 0


def align(passage: np.ndarray, region: np.ndarray, width: int, slack: int | None = None) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into a part of ``region``, and where that part ends."""
    cost = alignments(passage, region, width, slack)
    best = int(np.argmin(cost))
    return int(cost[best]), min(best + len(passage) - (slack or 0), len(region))


def alignments(passage: np.ndarray, region: np.ndarray, width: int, slack: int | None = None) -> np.ndarray:
    """Fewest edits that turn ``passage`` into a part of ``region`` that ends on each diagonal.

    The alignment may start at any of the first ``width`` positions of the
    region and stays on as many diagonals.  With ``slack`` it starts at the very
    first position and may fall behind by as many bytes.
    """
    steps, ahead = np.arange(width), slack or 0
    region = np.concatenate([np.full(ahead, -1, np.int16), region])
    padded = np.concatenate([region.astype(np.int16), np.full(max(0, len(passage) + width - len(region)), -1, np.int16)])
    cost = np.zeros(width, np.int64) if slack is None else np.where(steps < ahead, len(passage) + width, steps - ahead)
    for i, byte in enumerate(passage):
        change = cost + (padded[i:i + width] != byte)
        change[:-1] = np.minimum(change[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(change - steps) + steps
    return cost


@dataclass
class Passages:
    """Benchmark passages with an index of their q-grams."""

    ids: list[int | None]
    data: list[np.ndarray]

    def __post_init__(self):
        self.budget = np.array([edit_budget(len(d)) for d in self.data], np.int64)
        self.needed = np.array([len(d) - Q + 1 for d in self.data], np.int64) - Q * self.budget
        grams = [qgrams(d.tobytes()) for d in self.data]
        gram = np.concatenate([*grams, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        cell = np.concatenate([np.arange(len(g)) // (e + 1) for g, e in zip(grams, self.budget)] or [np.zeros(0, np.int64)])
        order = np.lexsort([cell, item, gram])
        gram, item, cell = gram[order], item[order], cell[order]
        # Places of a q-gram in one passage that lie in the same cell of (budget + 1) bytes are one entry.
        new = np.flatnonzero(np.append(True, (gram[1:] != gram[:-1]) | (item[1:] != item[:-1]) | (cell[1:] != cell[:-1]))[:len(gram)])
        self.item, self.cell, self.places = item[new], cell[new], np.diff(np.append(new, len(gram)))
        self.gram, self.first, self.times = np.unique(gram[new], return_index=True, return_counts=True)
        self.present = np.zeros(1 << _FILTER_BITS, bool)
        self.present[self._slot(self.gram)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * _MIX) >> np.uint64(64 - _FILTER_BITS)

    @classmethod
    def of(cls, ids: list, texts: list, shortest: int = Q) -> Passages:
        kept = [(None if i is None else int(i), np.frombuffer(d, np.uint8)) for i, t in zip(ids, texts) if len(d := lettered(t)) >= shortest]
        return cls([i for i, _ in kept], [d for _, d in kept])

    def bands(self, data: bytes) -> list[tuple[int, int, int]]:
        """(item, first, last diagonal) of the bands with enough shared q-grams, those that overlap joined."""
        grams = qgrams(data)
        at = np.flatnonzero(self.present[self._slot(grams)])
        if not len(at) or not len(self.gram):
            return []
        row = np.minimum(np.searchsorted(self.gram, grams[at]), len(self.gram) - 1)
        same = self.gram[row] == grams[at]
        at, row = at[same], row[same]
        span = len(data) + 3 + max(map(len, self.data))
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        pairs = np.cumsum(self.times[row])
        cuts = np.searchsorted(pairs, np.arange(PAIRS, pairs[-1] if len(pairs) else 0, PAIRS))
        for at, row in zip(np.split(at, cuts), np.split(row, cuts)):
            times = self.times[row]
            hit = np.repeat(self.first[row] - (np.cumsum(times) - times), times) + np.arange(times.sum())
            item = self.item[hit]
            # Cells apart: passages with diagonals d to d + budget have three neighbouring values.
            apart = np.repeat(at, times) // (self.budget[item] + 1) - self.cell[hit]
            keys = np.concatenate([keys, item * (2 * span) + apart + span])
            keys, place = np.unique(keys, return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, self.places[hit]]), len(keys)).astype(np.int64)
        total = counts.copy()
        for i in (1, 2):
            total[:-i] += np.where(keys[i:] - keys[:-i] <= 2, counts[i:], 0)
        enough = total >= self.needed[keys // (2 * span)]
        joined: list[tuple[int, int, int]] = []
        for item, apart in zip((keys[enough] // (2 * span)).tolist(), (keys[enough] % (2 * span) - span).tolist()):
            step = int(self.budget[item]) + 1
            first, last = (apart - 2) * step, (apart + 2) * step
            if joined and joined[-1][0] == item and first <= joined[-1][2]:
                first = joined.pop()[1]
            joined.append((item, first, last))
        return joined

    def find(self, text: str | None) -> list[list[int | None]]:
        """[item id, first character, end, edits] of each passage found in ``text``; those of one item don't overlap."""
        data = lettered(text)
        found: list[tuple[int, int, int, int]] = []
        letters = np.frombuffer(data, np.uint8)
        for item, first, last in self.bands(data):
            passage, budget = self.data[item], int(self.budget[item])
            size, begin = len(passage), max(0, first)
            width = last - begin + budget + 1
            if width <= 0:
                continue
            region = letters[begin:begin + size + width]
            cost = alignments(passage, region, width)
            while (edits := int(cost.min())) <= budget:
                best = int(cost.argmin())
                end = min(best + size, len(region))
                tail = region[max(0, end - size - 2 * budget - 1):end]
                _, length = align(passage[::-1], tail[::-1], 2 * budget + 1, slack=budget)
                cost[max(0, best - length + 1):best + length] = size
                here = (item, begin + end - length, begin + end, edits)
                near = [f for f in found[-3:] if f[0] == item and f[1] < here[2] and here[1] < f[2]]
                if all(edits < f[3] for f in near):
                    found = [f for f in found if f not in near] if near else found
                    found.append(here)
        return self._placed(text, found) if found else []

    def _placed(self, text: str, found: list[tuple[int, int, int, int]]) -> list[list[int | None]]:
        """Findings with positions in ``text``; short items only where words begin and end as in the item."""
        spans = _in_characters(text, [f[1:3] for f in found])
        whole = [len(self.data[item]) >= MIN_SIZE or not (text[max(0, a - 1):a].isalnum() or text[b:b + 1].isalnum())
                 for (item, *_), (a, b) in zip(found, spans)]
        placed = [[self.ids[f[0]], *span, f[3]] for f, span, ok in zip(found, spans, whole) if ok]
        return sorted(placed, key=lambda f: (f[0] is not None, f[0] or 0, *f[1:]))


def _in_characters(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Positions among letters and digits turned into positions in ``text``."""
    raw = np.frombuffer(_lower(text).encode("utf-8", "replace"), np.uint8)
    dropped = np.isin(raw, np.frombuffer(_DROPPED, np.uint8))
    kept = np.flatnonzero(~dropped)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    return [(int(character[kept[a]]), int(character[kept[b - 1]]) + 1) for a, b in spans]


def benchmark_blocks(benchmark: DataFrame, characters: int = BLOCK_CHARACTERS, shortest: int = Q):
    """The benchmark (``item_id``, ``text``) as ``Passages`` of about ``characters`` characters each.

    Items with fewer than ``shortest`` letters and digits are left out.
    """
    total = benchmark.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts = -(-total // characters)
    for part in range(parts):
        block = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        rows = block.select(F.col("item_id").cast("long"), "text").collect()
        yield Passages.of([r[0] for r in rows], [r[1] for r in rows], shortest)


def passages_in(passages: Passages, text: Column) -> Column:
    """[item id, first character, end, edits] of each benchmark passage in ``text``."""

    @F.pandas_udf("array<array<long>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([passages.find(t) for t in texts], dtype=object)

    return find(text)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """One row for each benchmark passage found in a document.

    Columns: ``doc_id``, ``item_id``, ``start`` and ``end`` (characters of the
    original text) and ``edits``.
    """
    out = docs.sparkSession.createDataFrame([], docs.select(F.col(id_column).alias("doc_id")).schema.add(
        "item_id", "long").add("start", "long").add("end", "long").add("edits", "long"))
    for passages in benchmark_blocks(benchmark, characters):
        found = (docs.select(F.col(id_column).alias("doc_id"),
                             F.explode(passages_in(passages, F.col(text_column))).alias("found"))
                 .select("doc_id", *[F.col("found")[i].alias(name)
                                     for i, name in enumerate(("item_id", "start", "end", "edits"))]))
        out = out.unionByName(stored(found, "passages"))
    return out


def without_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark passage of at least ``MIN_SIZE`` letters and digits is found."""
    for passages in benchmark_blocks(benchmark, shortest=MIN_SIZE):
        docs = docs.where(F.size(passages_in(passages, F.col(text_column))) == 0)
    return docs
