"""Key lookups against the (large) dimension, sized before broadcasting.

Every lookup has two plans.  When the caller knows that the probe side takes at
most ``BROADCAST_BYTES`` in memory, the keys are broadcast and the dimension is
scanned once, map-side, with no shuffle.  Otherwise the dimension's keys are first
reduced with a partial aggregation (so a hot key collapses to one row per
task) and joined by shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest table that is broadcast, in bytes of memory it takes on each executor.
BROADCAST_BYTES = 256 * 1024 * 1024
# What a broadcast row takes besides its columns, and a column besides its text.
ROW_BYTES, COLUMN_BYTES = 64, 16


def row_size(df: DataFrame) -> F.Column:
    """Bytes that a row of ``df`` takes at most when broadcast."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)).cast("bigint") for f in df.schema.fields
             if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    return reduce(add, texts, F.lit(ROW_BYTES + COLUMN_BYTES * len(df.columns)).cast("bigint"))


def table_size(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df``, and the bytes they take at most when broadcast; one pass."""
    rows, size = df.agg(F.count(F.lit(1)), F.sum(row_size(df))).first()
    return rows, size or 0


def fits_broadcast(bound: int | None, limit: int = BROADCAST_BYTES) -> bool:
    """Whether a table of at most ``bound`` bytes may be broadcast; never when its size is unknown."""
    return bound is not None and bound <= limit


def keys_in_table(table: DataFrame, probe: DataFrame, key: str,
                  bound: int | None = None) -> DataFrame:
    """Distinct non-NULL keys of ``probe`` that occur in ``table`` (any row)."""
    wanted = probe.select(key).where(F.col(key).isNotNull()).distinct()
    if fits_broadcast(bound):
        return table.select(key).join(F.broadcast(wanted), key, "left_semi").distinct()
    return (table.select(key).where(F.col(key).isNotNull()).distinct()
            .join(wanted, key, "left_semi"))
