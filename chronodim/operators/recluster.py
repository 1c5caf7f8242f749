"""Which files to rewrite so that few key ranges overlap anywhere.

After many merges, a key lies in the ranges of many files, and a lookup has to open
all of them.  Files are kept, the largest first, as long as no key lies in too many
ranges; only the others need rewriting.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.operators.ordered import prefix_sums


def kept(first: np.ndarray, last: np.ndarray, most: int) -> np.ndarray:
    """For ranges in order of preference, whether each is kept while fewer than ``most`` kept ones share a key.

    Ranges include both ends, so the most that overlap do so at the start of one.
    """
    starts = np.unique(first)
    low, high = np.searchsorted(starts, first), np.searchsorted(starts, last, side="right")
    held, keep = np.zeros(len(starts), np.int64), np.zeros(len(first), bool)
    for i, (a, b) in enumerate(zip(low, high)):
        keep[i] = held[a:b].max() < most - 1
        held[a:b] += keep[i]
    return keep


def overlap_groups(ranges: DataFrame) -> DataFrame:
    """Number ranges (``data_file``, ``first_key``, ``last_key``) so that those of different ``group``s lie apart."""
    reached = prefix_sums(ranges, ["first_key", "data_file"], ["last_key"], combine=F.max)
    opens = F.coalesce(F.col("first_key") > F.col("_before_last_key"), F.lit(True))
    marked = reached.withColumn("_opens", opens.cast("long")).drop("_before_last_key")
    return (prefix_sums(marked, ["first_key", "data_file"], ["_opens"])
            .withColumn("group", F.col("_before__opens") + F.col("_opens")).drop("_opens", "_before__opens"))


def files_to_rewrite(rows: DataFrame, most: int, key: str = "id", file: str = "data_file") -> DataFrame:
    """Names (``data_file``) of the files to rewrite so that no key lies in ``most`` or more of the kept ranges.

    Files are considered from most rows to fewest, then by name.  A file with
    fewer than two distinct keys has no range and is never rewritten.  Only
    files whose ranges overlap are considered together, by one task for each such group.
    """
    files = (rows.groupBy(F.col(file).alias("data_file"))
             .agg(F.count(F.lit(1)).alias("rows"), F.min(key).alias("first_key"), F.max(key).alias("last_key")))
    ranges = files.where(F.col("first_key") < F.col("last_key"))

    def decide(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["rows", "data_file"], ascending=[False, True])
        first, last = (group[c].to_numpy(dtype=object) for c in ("first_key", "last_key"))
        return group.loc[~kept(first, last, most), ["data_file"]]

    return overlap_groups(ranges).groupBy("group").applyInPandas(decide, "data_file string")
