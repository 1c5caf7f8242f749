"""Cutting a table into shards that can be skipped by several columns at once.

Each dimension is cut into ranges that hold about equally many rows, the rows are
ordered along a Hilbert curve through the grid of these ranges, and the order is
cut into runs.  A run spans few values of every dimension, so a reader that
filters by any of them skips most shards by their smallest and largest values.

The order is computed without sorting the table in one task: rows are cut into
ranges of the curve, each is sorted on its own, and the ranges' sizes say where each
begins.  Rows at the same place on the curve, such as those of one hot source, are
ordered by a hash, so they too are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronodim.llm.hilbert import hilbert_index
from chronodim.llm.staging import stored
from chronodim.operators.ordered import prefix_sums

# Each dimension has 2 ** GRID_BITS ranges.
GRID_BITS = 4
# ``monotonically_increasing_id`` counts a partition's rows in this many bits, below the partition's number.
_ROW_BITS = 33


def range_starts(rows: DataFrame, column: str, ranges: int) -> list:
    """The smallest value of each of at most ``ranges`` ranges of ``column`` with about equally many rows.

    A value is never split: one that many rows share has a range of its own.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("held"))
    total = counts.agg(F.sum("held")).first()[0]
    if not total:
        return []
    placed = prefix_sums(counts, [column], ["held"])
    part = F.floor(F.col("_before_held") * ranges / total)
    return [r["start"] for r in placed.groupBy(part).agg(F.min(column).alias("start")).orderBy("start").collect()]


def grid_cell(rows: DataFrame, column: str, bits: int = GRID_BITS) -> Column:
    """Number of the range that a value of ``column`` lies in; nulls are in the first."""
    later = range_starts(rows, column, 1 << bits)[1:]
    return reduce(add, [F.coalesce(F.col(column) >= F.lit(start), F.lit(False)).cast("int") for start in later], F.lit(0))


def curve_shards(rows: DataFrame, dimensions: Sequence[str], shards: int, bits: int = GRID_BITS) -> DataFrame:
    """``rows`` with their ``shard`` (from 0), ``slot`` in it (from 0, without gaps) and place on the ``curve``.

    Shards differ by at most one row.  The result doesn't depend on how the
    rows are laid out, and equal rows get slots side by side.  Columns of
    ``rows`` with one of the three names are replaced.  An empty table stays empty.
    """
    rows = rows.drop("shard", "slot", "curve")
    cells = [grid_cell(rows, d, bits) for d in dimensions]
    in_order = (rows.withColumns({"curve": hilbert_index(cells, bits), "_tie": F.xxhash64(*rows.columns)})
                .repartitionByRange("curve", "_tie").sortWithinPartitions("curve", "_tie"))
    held = stored(in_order.withColumn("_at", F.monotonically_increasing_id()), "curve-order")
    part = F.shiftright("_at", _ROW_BITS)
    sizes = held.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # One row for each partition.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"),
                          F.sum("_size").over(Window.partitionBy()).alias("_total"))
    ranked = (held.withColumn("_part", part).join(F.broadcast(starts), "_part")
              .withColumn("_rank", F.col("_start") + F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1))
              .withColumn("shard", F.expr(f"int(_rank * {shards} div _total)")))
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return ranked.select(*rows.columns, "shard", (F.col("_rank") - first).alias("slot"), "curve")
