"""Stupid-backoff scores of documents against all other documents of the corpus.

Two tables of n-gram counts (words and word pairs) are spread over slices of the
hash range.  Documents are dealt into blocks; each block sends its distinct
n-grams to the slices, a slice sums the counts of all blocks and joins them back
to what each block asked for, and the block sums its documents' scores.

n-grams travel packed: a slice's own bits are left out of the hashes it gets, so
an n-gram costs about four bytes and no n-gram, however frequent, is sent more
than once by a block.  The number of slices and blocks grows with the corpus, so
that every task keeps its size.

A word pair seen in other documents scores its share among the pairs that begin
with the same word; otherwise the second word's share of all words, times
``BACKOFF``.  Words seen nowhere else count half an occurrence.  A document's own
n-grams are taken out of the counts first.  Documents without words have no
score (null).  Repeated rows are documents of their own and support each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.llm.mixing import word_count

BACKOFF = 0.4
# Words of a block of documents, and n-grams that a slice of the tables receives, about.
BLOCK_WORDS = 400_000
SLICE_WORDS = 4_000_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word (run without ASCII white space, A-Z in lower case)."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)


def pair_hashes(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of neighbouring words of one document, and the position of their second word."""
    first = np.zeros(len(words), bool)
    first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    second = np.flatnonzero(~first)
    mixed = words[second - 1] * np.uint64(0x9E3779B97F4A7C15) ^ words[second]
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9), second


class Counted:
    """Distinct n-grams of a block in hash order, with each occurrence's place among them."""

    def __init__(self, hashes: np.ndarray, bits: int):
        # Only the bits that travel tell n-grams apart.
        self.distinct, self.place, self.times = np.unique(hashes >> np.uint64(32 - bits), return_inverse=True,
                                                          return_counts=True)
        self.bits = bits

    def slices(self):
        """(slice, packed n-grams, packed counts) for each slice concerned."""
        number = (self.distinct >> np.uint64(32)).astype(np.int64)
        bounds = np.searchsorted(number, np.arange((1 << self.bits) + 1))
        for k in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[k], bounds[k + 1])
            yield int(k), self.distinct[own].astype(np.uint32).tobytes(), self.times[own].astype(np.uint32).tobytes()


def _block(texts: pd.Series, bits: int) -> tuple[np.ndarray, Counted, Counted, np.ndarray]:
    words = [word_hashes(t) for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    joined = np.concatenate(words)
    pairs, second = pair_hashes(joined, lengths)
    return lengths, Counted(joined, bits), Counted(pairs, bits), second


def _sum_slice(rows: pd.DataFrame) -> pd.DataFrame:
    """Total counts for every block's n-grams, in the order the block sent them."""
    grams = [np.frombuffer(g, np.uint32) for g in rows["grams"]]
    times = np.concatenate([np.frombuffer(t, np.uint32) for t in rows["times"]])
    distinct, place = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(place, times, len(distinct)).astype(np.float32)[place]
    parts = np.split(totals, np.cumsum([len(g) for g in grams])[:-1])
    return pd.DataFrame({"block": rows["block"], "size": rows["size"], "slice": rows["slice"],
                         "totals": [p.tobytes() for p in parts]})


def _others(counted: Counted, answers: pd.DataFrame, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each occurrence: the n-gram's count in the whole corpus, and in its own document."""
    totals = np.concatenate([np.frombuffer(t, np.float32) for t in answers.sort_values("slice")["totals"]] or [np.zeros(0)])
    key = owner * max(1, len(counted.distinct)) + counted.place
    _, place, own = np.unique(key, return_inverse=True, return_counts=True)
    return totals[counted.place].astype(np.float64), own[place].astype(np.float64)


def score(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_words: int = BLOCK_WORDS,
          slice_words: int = SLICE_WORDS) -> DataFrame:
    """``doc_id``, ``words``, ``log_score`` (sum of natural logarithms), ``score`` (its mean by word)
    and ``known_pairs`` (share of word pairs seen in other documents)."""
    corpus_words = docs.agg(F.sum(word_count(F.col(text_column)))).first()[0] or 0
    blocks = -(-corpus_words // block_words) or 1
    bits = max(0, int(corpus_words // slice_words).bit_length())
    dealt = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                        F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks)).alias("block"))
    id_type = dealt.schema["doc_id"].dataType.simpleString()

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        _, words, pairs, _ = _block(rows["text"], bits)
        block = rows["block"].iloc[0]
        return pd.DataFrame([(block, size, *part) for size, counted in ((1, words), (2, pairs)) for part in counted.slices()],
                            columns=["block", "size", "slice", "grams", "times"])

    def answer(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        lengths, words, pairs, second = _block(rows["text"], bits)
        owner = np.repeat(np.arange(len(rows)), lengths)
        total, own = _others(words, answers[answers["size"] == 1], owner)
        pair_total, pair_own = _others(pairs, answers[answers["size"] == 2], owner[second])
        elsewhere = np.maximum(total - own, 0.5)
        value = np.log(elsewhere / np.maximum(corpus_words - lengths[owner], 1.0))
        known = pair_total > pair_own
        value[second] += np.log(BACKOFF)
        seen = second[known]
        value[seen] = np.log((pair_total - pair_own)[known] / np.maximum(elsewhere[seen - 1], (pair_total - pair_own)[known]))
        sums = np.bincount(owner, value, len(rows))
        hits = np.bincount(owner[seen], minlength=len(rows))
        some = lengths > 0
        return pd.DataFrame({"doc_id": rows["doc_id"], "words": lengths, "log_score": np.where(some, sums, np.nan),
                             "score": np.where(some, sums / np.maximum(lengths, 1), np.nan),
                             "known_pairs": np.where(lengths > 1, hits / np.maximum(lengths - 1, 1), np.nan)})

    asked = dealt.groupBy("block").applyInPandas(ask, "block long, size int, slice int, grams binary, times binary")
    # Both uses of the dealt documents lie in one query, so Spark shuffles their texts once.
    answers = asked.groupBy("size", "slice").applyInPandas(_sum_slice, "block long, size int, slice int, totals binary")
    scored = (dealt.groupBy("block").cogroup(answers.groupBy("block"))
              .applyInPandas(answer, f"doc_id {id_type}, words long, log_score double, score double, known_pairs double"))
    return scored.select("doc_id", "words", *[F.when(~F.isnan(c), F.col(c)).alias(c)
                                              for c in ("log_score", "score", "known_pairs")])
