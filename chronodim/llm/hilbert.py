"""Positions on a Hilbert curve, as column expressions.

The curve visits every cell of a grid, and each step leads to a neighbouring
cell.  So rows that are close on the curve are close in every dimension, and a
run of them spans a small range of each.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ones_at_end(value: int) -> int:
    return (value ^ (value + 1)).bit_length() - 1


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Position of a cell, given by one number of ``bits`` bits in each dimension.

    Walks from the whole grid down to the cell.  Each level halves every
    dimension, and the halves' corners are visited along a Gray code path that is
    turned so that it starts where the level above came in and ends where it goes on.
    """
    size = len(cells)
    if size * bits > 62:
        raise ValueError("the position would not fit into a long")
    corners = range(1 << size)
    number = lambda values: F.array(*[F.lit(v) for v in values])
    gray = [i ^ i >> 1 for i in corners]
    place = number([gray.index(corner) for corner in corners])
    start = number([0, *[gray[(i - 1) // 2 * 2] for i in corners[1:]]])
    axis = number([0, *[_ones_at_end(i if i % 2 else i - 1) % size for i in corners[1:]]])
    shift = lambda way, value, by: F.call_function(way, value, by)

    def turned(value: Column, left: Column, right: Column) -> Column:
        """``value`` rotated among ``size`` bits."""
        return shift("shiftleft", value, left).bitwiseOR(shift("shiftright", value, right)).bitwiseAND(len(corners) - 1)

    def deeper(state: Column, corner: Column) -> Column:
        by = state["axis"] + 1
        step = F.element_at(place, turned(corner.bitwiseXOR(state["start"]), size - by, by) + 1)
        return F.struct(
            F.shiftleft(state["index"], size).bitwiseOR(step.cast("long")).alias("index"),
            state["start"].bitwiseXOR(turned(F.element_at(start, step + 1), by, size - by)).alias("start"),
            ((state["axis"] + F.element_at(axis, step + 1) + 1) % size).alias("axis"))

    def corner(level: int) -> Column:
        return reduce(Column.bitwiseOR, [F.shiftleft(F.shiftright(cell.cast("int"), level).bitwiseAND(1), i)
                                         for i, cell in enumerate(cells)])

    whole = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("start"), F.lit(0).alias("axis"))
    return F.aggregate(F.array(*[corner(level) for level in reversed(range(bits))]), whole, deeper,
                       lambda state: state["index"])
