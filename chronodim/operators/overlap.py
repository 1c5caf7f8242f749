"""How many keys two tables' parts share, estimated from small summaries.

A summary (a theta sketch) holds a uniform sample of the distinct keys of a batch or
file: all of them up to 4,096, later a shrinking share.  Summaries of parts are
combined without reading their rows again, and two of them tell how many keys both
hold: exactly while the samples are complete, then with a standard error of about
1.6% of ``sqrt(shared * together)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.operators.keys import fits_broadcast, table_size

# A summary samples up to 2 ** SUMMARY_BITS keys.
SUMMARY_BITS = 12


def key_summaries(rows: DataFrame, part: str, key: str = "id") -> DataFrame:
    """One summary of the non-NULL keys of each ``part``, with the smallest and largest key."""
    return (rows.where(F.col(key).isNotNull()).groupBy(part)
            .agg(F.theta_sketch_agg(F.xxhash64(key), SUMMARY_BITS).alias("keys"),
                 F.min(key).alias("first_key"), F.max(key).alias("last_key")))


def combined_summaries(summaries: DataFrame, part: str) -> DataFrame:
    """One summary for each ``part`` that has several."""
    return summaries.groupBy(part).agg(F.theta_union_agg("keys", SUMMARY_BITS).alias("keys"),
                                       F.min("first_key").alias("first_key"), F.max("last_key").alias("last_key"))


def shared_keys(batches: DataFrame, files: DataFrame, name: str = "keys_estimate") -> DataFrame:
    """For each two parts that share keys, how many; ``batches`` is the smaller table of summaries.

    Parts whose key ranges lie apart are never compared.
    """
    small = F.broadcast(batches) if fits_broadcast(table_size(batches)[1]) else batches
    near = (files["first_key"] <= small["last_key"]) & (files["last_key"] >= small["first_key"])
    names = [c for df in (batches, files) for c in df.columns if c not in ("keys", "first_key", "last_key")]
    both = F.theta_sketch_estimate(F.theta_intersection(files["keys"], small["keys"]))
    return files.join(small, near).select(*names, both.alias(name)).where(F.col(name) > 0)
