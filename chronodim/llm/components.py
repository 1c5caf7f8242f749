"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.llm.staging import stored


def _stars(links: DataFrame, around: str) -> DataFrame:
    """Re-attach the neighbours of each node to the smallest node among them and itself.

    ``around="large"`` moves the larger neighbours, ``"small"`` the smaller
    ones and the node itself; either way nodes stay connected.
    """
    both = links if around == "small" else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = both.join(low.hint("merge"), "a")
    if around == "large":
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for each node with a link.

    ``links`` has two integer columns ``a`` and ``b``, in any direction and
    with repeats.  Alternates star operations until every node hangs directly
    from the smallest of its component.  Each round is a few joins over the
    links, written to shared storage, so no component meets in one task.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    mark = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == mark or not seen[0]:
            break
        mark = tuple(seen)
        links = stored(_stars(_stars(links, "large"), "small"), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
