"""Differences between two large tables, found without comparing all rows.

Both tables are cut into the same ranges of a key, and each range is summed up in a
digest that doesn't depend on the order of rows or files.  Where the digests
agree, the rows do.  The other ranges are cut again, and so on, until so few rows are
left that comparing them costs less than reading both tables again; only these are compared with each other.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ranges of each level.
RANGES = 64
# So many rows, or this share of the table if it is more, are compared without narrowing further.
FEW_ROWS = 1_000_000
FEW_SHARE = 1 / 8
MOST_LEVELS = 8
# Each level draws so many keys to find ranges of about equal size.
DRAWN_KEYS = 4096


def range_bounds(rows: DataFrame, key: str, ranges: int) -> list:
    """Keys that cut the distinct keys of ``rows`` into about ``ranges`` equal ranges.

    One key is drawn from each of ``DRAWN_KEYS`` groups by hash, so a key that many rows share counts once.
    """
    group = F.pmod(F.xxhash64(key), F.lit(DRAWN_KEYS))
    drawn = (rows.where(F.col(key).isNotNull()).groupBy(group.alias("_group"))
             .agg(F.min_by(key, F.xxhash64(F.lit(1), key)).alias("_key")).collect())
    keys = sorted(r["_key"] for r in drawn)
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def range_number(key: Column, bounds: list, first: int = 0) -> Column:
    """How many of the sorted ``bounds`` are not greater than ``key``, by halving them."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return (F.when(key < F.lit(bounds[middle]), range_number(key, bounds[:middle], first))
            .otherwise(range_number(key, bounds[middle + 1:], first + middle + 1)))


def _digests(rows: DataFrame, number: Column) -> DataFrame:
    """Rows and the sum of their hashes in each range; a row that is there twice counts twice.

    Both halves of the hashes are summed for themselves, which whole numbers can hold.
    """
    value = F.xxhash64(*[part for c in rows.columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))])
    halves = F.struct(F.sum(F.shiftright("_hash", 32)), F.sum(F.col("_hash").bitwiseAND(F.lit(0xFFFFFFFF))))
    return (rows.select(number.alias("range"), value.alias("_hash")).groupBy("range")
            .agg(F.count(F.lit(1)).alias("rows"), halves.alias("digest")))


def differing_ranges(source: DataFrame, target: DataFrame, key: str, few_rows: int | None = None,
                     ranges: int = RANGES) -> Column | None:
    """A condition on ``key`` that holds for all rows in which the tables differ, and for few others.

    None if the tables hold the same rows.  Conditions are ranges, so a table
    clustered by the key reads only the files they touch.  Ranges are narrowed until at most
    ``few_rows`` rows are left, by default ``FEW_ROWS`` or ``FEW_SHARE`` of the table.
    """
    scope = None
    for _ in range(MOST_LEVELS):
        a, b = [df if scope is None else df.where(scope) for df in (source, target)]
        bounds = range_bounds(a.select(key).unionByName(b.select(key)), key, ranges)
        number = F.when(F.col(key).isNull(), -1).otherwise(range_number(F.col(key), bounds))
        pairs = (_digests(a, number).alias("a").join(_digests(b, number).alias("b"), "range", "full")
                 .select("range", F.struct("a.rows", "a.digest").eqNullSafe(F.struct("b.rows", "b.digest")).alias("same"),
                         F.greatest("a.rows", "b.rows").alias("rows")).collect())
        if few_rows is None:
            few_rows = max(FEW_ROWS, int(FEW_SHARE * sum(r["rows"] for r in pairs)))
        found = [r for r in pairs if not r["same"]]
        if not found:
            return None
        scope_now = reduce(or_, [_within(key, bounds, r["range"]) for r in found])
        scope = scope_now if scope is None else scope & scope_now
        if sum(r["rows"] for r in found) <= few_rows or len(found) == len(pairs):
            break
    return scope


def _within(key: str, bounds: list, number: int) -> Column:
    if number < 0:
        return F.col(key).isNull()
    inside = F.col(key).isNotNull()
    if number:
        inside = inside & (F.col(key) >= F.lit(bounds[number - 1]))
    return inside & (F.col(key) < F.lit(bounds[number])) if number < len(bounds) else inside


def differences(source: DataFrame, target: DataFrame, key: str, few_rows: int | None = None) -> DataFrame:
    """Each distinct row that the tables hold a different number of times, with ``source_copies`` and ``target_copies``.

    NULL equals NULL, and text is compared exactly.  Both tables need the same columns.
    """
    if source.columns != target.columns:
        raise ValueError(f"columns {source.columns} and {target.columns} differ")
    scope = differing_ranges(source, target, key, few_rows)
    scope = F.lit(False) if scope is None else scope
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = (source.where(scope).select("*", one.alias("source_copies"), none.alias("target_copies"))
            .unionByName(target.where(scope).select("*", none.alias("source_copies"), one.alias("target_copies"))))
    return (both.groupBy(*source.columns)
            .agg(F.sum("source_copies").alias("source_copies"), F.sum("target_copies").alias("target_copies"))
            .where(F.col("source_copies") != F.col("target_copies")))
