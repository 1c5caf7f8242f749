"""Intermediate tables in shared storage, and joins that keep hot keys apart."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.config import checkpoint_root

# A key with more than this part of all rows is hot; so there are fewer hot keys than its inverse.
HOT_SHARE = 1 / 1000


def new_folder(spark, purpose: str) -> str:
    """A fresh path in the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to shared storage and read back.

    Later steps read the files instead of repeating the work, also after
    executors are lost.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join each row with its group (one row for each ``key``, with its row count in ``size``).

    Rows of hot groups meet a broadcast table of at most ``1 / HOT_SHARE``
    groups where they are; only the others are shuffled by key.  Both inputs
    are read twice, so pass stored tables.

    The merge hint keeps the other groups out of a broadcast: Spark would judge them by
    the size of their files, and in the driver's memory they take many times as much.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = groups.where(F.col(size) > F.lit(total * HOT_SHARE) + 1)
    apart = rows.join(F.broadcast(hot), key)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return apart.unionByName(others.join(groups.hint("merge"), key))
