"""Fill-in-the-middle examples: a text cut in three, with its middle moved to the end.

A model trained on such texts learns to fill a gap from what stands before and
after it.  Texts are cut between lines or between characters.  Cuts are found in the
UTF-8 bytes of a whole batch of texts at once: only characters of several bytes are
listed, with the bytes they take beyond one, so that turning a byte position into
a character position is a search in a list that is empty for plain ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# What marks the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
_PIECES = "units long, prefix_chars long, middle_chars long, prefix string, middle string, suffix string"


class WideCharacters:
    """Where a buffer of UTF-8 text holds characters of several bytes, and how many bytes these add."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.added = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))]).astype(np.int64)

    def characters(self, position: np.ndarray) -> np.ndarray:
        """Characters before a byte position that lies between two characters."""
        return position - self.added[np.searchsorted(self.at, position)]

    def position(self, characters: np.ndarray) -> np.ndarray:
        """The byte position after so many characters."""
        return characters + self.added[np.searchsorted(self.at - self.added[:-1], characters)]


def _by_line(data: np.ndarray, wide: WideCharacters, start: np.ndarray, end: np.ndarray):
    breaks = np.flatnonzero(data == 10)
    first, whole = np.searchsorted(breaks, start), np.searchsorted(breaks, end)
    whole -= first
    ends = np.concatenate([breaks + 1, [0]])
    open_end = (end > start) & ((whole == 0) | (ends[first + whole - 1] < end))

    def cut(lines):
        return np.where(lines == 0, start, np.where(lines > whole, end, ends[first + np.minimum(lines, whole) - 1]))

    return whole + open_end, cut


def _by_character(data: np.ndarray, wide: WideCharacters, start: np.ndarray, end: np.ndarray):
    before = wide.characters(start)
    return wide.characters(end) - before, lambda count: wide.position(before + count)


# Each counts the units of texts and finds the byte position after a number of them.
UNITS: dict[str, Callable] = {"lines": _by_line, "characters": _by_character}


def cut_texts(texts: pa.Array, one: np.ndarray, other: np.ndarray, unit: str) -> pa.StructArray:
    """Cut each text after ``one`` and ``other`` units, both modulo their number plus one."""
    offsets, buffer = texts.buffers()[1:]
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(buffer or b"", np.uint8)
    start, end = bounds[:-1], bounds[1:]
    wide = WideCharacters(data)
    units, cut = UNITS[unit](data, wide, start, end)
    one, other = one % (units + 1), other % (units + 1)
    first, second = cut(np.minimum(one, other)), cut(np.maximum(one, other))
    # The pieces lie one after the other in the texts' own bytes, so nothing is copied to name them.
    edges = np.append(np.column_stack([start, first, second]), end[-1:]).astype(np.int32)
    pieces = pa.StringArray.from_buffers(3 * len(texts), pa.py_buffer(edges), buffer)
    chars = [wide.characters(b) - wide.characters(a) for a, b in ((start, first), (first, second))]
    every = np.arange(len(texts)) * 3
    return pa.StructArray.from_arrays(
        [pa.array(units), *map(pa.array, chars), *[pieces.take(pa.array(every + i)) for i in range(3)]],
        ["units", "prefix_chars", "middle_chars", "prefix", "middle", "suffix"])


def _check_marks(marks: tuple[str, str, str]) -> None:
    """Marks must be found again wherever they stand: none may lie in another or begin where one ends."""
    for i, a in enumerate(marks):
        for j, b in enumerate(marks):
            if (i != j and b in a) or any(a.endswith(b[:n]) for n in range(1, len(b))):
                raise ValueError(f"marks {a!r} and {b!r} could be mistaken for each other")


def fill_in_middle(text: Column, key: Column, unit: str = "lines", percent: int = 100, suffix_first: int = 50,
                   seed: int = 7, marks: tuple[str, str, str] = MARKS) -> Column:
    """A training example from each text.

    ``percent`` of the texts are cut; of these, ``suffix_first`` percent put the
    suffix first (form ``spm``: suffix, prefix, middle) and the others the prefix
    (``psm``: prefix, suffix, middle).  The others stay as they are (``plain``), and so
    do empty and null texts (as an empty text) and texts that hold one of the marks.
    All draws come from a hash of ``seed`` and ``key``, so reruns agree; a null key
    counts as empty, and rows that repeat a key are drawn alike.

    Gives a struct of ``units`` (lines or characters of the text), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``.
    """
    _check_marks(marks)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(text, F.lit(""))

    @F.arrow_udf(_PIECES)
    def cut(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        return cut_texts(texts, one.to_numpy(), other.to_numpy(), unit)

    pieces = cut(text, draw[0], draw[1])
    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains(text, F.lit(mark))
    form = (F.when((text == "") | marked | (draw[2] % 100 >= percent), "plain")
            .when(draw[3] % 100 < suffix_first, "spm").otherwise("psm"))
    prefix, suffix, middle = [F.concat(F.lit(mark), pieces[name]) for mark, name in zip(marks, ("prefix", "suffix", "middle"))]
    output = (F.when(form == "plain", text).when(form == "spm", F.concat(suffix, prefix, middle))
              .otherwise(F.concat(prefix, suffix, middle)))
    return F.struct(pieces["units"].alias("units"), form.alias("form"),
                    *[F.when(form != "plain", pieces[c]).alias(c) for c in ("prefix_chars", "middle_chars")],
                    output.alias("output"))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)
    return (F.when(form == "plain", output).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.concat(parts[1], parts[3], parts[2])))
