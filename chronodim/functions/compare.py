"""Comparisons of a batch row with a stored version.

The merge's change test follows SQL three-valued logic: a version is changed
only when some tracked attribute is non-NULL on both sides and differs.
Differences to or from NULL alone never count, and text compares exactly.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(a: Column, b: Column) -> Column:
    """True when both are non-NULL and unequal; never NULL."""
    return F.coalesce(a != b, F.lit(False))


def changed(new: dict[str, Column], old: dict[str, Column], tracked: list[str]) -> Column:
    """True when some tracked column is non-NULL on both sides and differs."""
    return reduce(or_, [differs(new[c], old[c]) for c in tracked])


def _names_where(conditions: list[tuple[str, Column]]) -> Column:
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in conditions])
    return F.filter(flagged, lambda x: x.isNotNull())


def changed_columns(new: dict[str, Column], old: dict[str, Column], tracked: list[str]) -> Column:
    """Names of tracked columns non-NULL on both sides and different, in order."""
    return _names_where([(c, differs(new[c], old[c])) for c in tracked])


def null_columns(new: dict[str, Column], old: dict[str, Column], tracked: list[str]) -> Column:
    """Names of tracked columns NULL on exactly one side, in order."""
    return _names_where([(c, new[c].isNull() != old[c].isNull()) for c in tracked])


def distinct_columns(new: dict[str, Column], old: dict[str, Column], tracked: list[str]) -> Column:
    """Names of tracked columns that differ with NULL equal to NULL, in order."""
    return _names_where([(c, ~new[c].eqNullSafe(old[c])) for c in tracked])


def same_values(new: dict[str, Column], old: dict[str, Column], columns: list[str]) -> Column:
    """NULL-safe equality of all listed columns."""
    return reduce(lambda a, b: a & b, [new[c].eqNullSafe(old[c]) for c in columns])


def side(prefix: str, columns: list[str]) -> dict[str, Column]:
    """Columns of one join side renamed with ``prefix``."""
    return {c: F.col(f"{prefix}{c}") for c in columns}
