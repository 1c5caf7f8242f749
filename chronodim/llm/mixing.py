"""Mixing sources to target shares of words.

Each source gets a target number of words.  A target beyond the source's own
size is met by complete passes over the source; the remaining fraction of a
pass is a weighted sample without replacement (Efraimidis and Spirakis):
documents are ordered by exponential keys divided by their quality weight, and
taken from the front until the budget is used up.  The document at which it ends
is taken in part, so that sources meet their targets to the word.

The order is found without sorting a source in one task: keys are cut into
narrow bins, words are summed by bin, and only inside a bin are documents
ordered.  Keys come from hashes of the document, so reruns agree.

A null text has no words and is never taken.  A null source is a source of its
own, ordered last.  A null id is hashed like any other value; rows repeated
with the same id and text count and are ordered one after the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronodim.llm.staging import stored

# Documents of a source that one bin holds on average.
BIN_DOCUMENTS = 2000
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, shares: Sequence[float], most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row for each ``source`` with its ``source_size``.

    Sources in order take the weights in ``shares``, over and over, and divide
    the sum of all sizes by weight.  A target stops at ``most_repeats`` times
    the source's size, and what is left over is shared by weight among the
    others.  So a source is capped exactly if raising everybody to the level
    that fills it would not use more than there is.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(s)) for s in shares]), (position % len(shares) + 1).cast("int"))
    ranked = (sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
              .withColumn("level", F.col("most") / F.col("weight")))
    everything, up_to = Window.partitionBy(), Window.orderBy("level")
    spent = F.sum("most").over(up_to) + F.col("level") * (F.sum("weight").over(everything) - F.sum("weight").over(up_to))
    capped = ranked.withColumn("total", F.sum("source_size").over(everything)).withColumn("full", spent <= F.col("total"))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least("most", left * F.col("weight") / open_weight))
    return capped.select("source", "source_size", "documents", target.alias("target"))


def mix(docs: DataFrame, shares: Sequence[float], quality: DataFrame | None = None, seed: int = 1,
        most_repeats: int = MOST_REPEATS) -> DataFrame:
    """How many words of each document enter the mix.

    ``quality`` may give a positive ``weight`` for a ``doc_id``; others weigh
    1.  Returns one row for each row of ``docs``: ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` (words wanted from the
    source) and ``taken`` (words taken, repeats counted): as many whole copies
    as fit into ``taken``, then the text's first words.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    if quality is None:
        rows = rows.withColumn("weight", F.lit(1.0))
    else:
        known = quality.groupBy("doc_id").agg(F.max("weight").alias("weight"))
        rows = stored(rows, "sizes").join(known.hint("merge"), "doc_id", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    uniform = (F.shiftrightunsigned("draw", 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    rows = stored(rows.withColumn("key", -F.log(uniform) / F.col("weight")), "keys")

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(source_targets(sizes, shares, most_repeats).withColumn("passes", passes.cast("long"))
                  .withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size"))
                  .withColumn("bins", F.ceil(F.col("documents") / F.lit(BIN_DOCUMENTS))), "mix-plan")

    # 1 - exp(-key) grows with the key and spreads it over 0 to 1.
    bin_of = F.floor((1 - F.exp(-F.col("key"))) * F.col("bins"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    placed = (rows.join(plan.withColumnRenamed("source", "_source"), same).drop("_source").withColumn("bin", bin_of))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (placed.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
            .select(F.col("source").alias("_source"), F.col("bin").alias("_bin"),
                    F.coalesce(F.sum("bin_size").over(before), F.lit(0)).alias("earlier")))
    inside = (Window.partitionBy("source", "bin").orderBy("key", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ordered = (placed.withColumn("within", F.sum("size").over(inside))
               .join(bins, same & (F.col("bin") == F.col("_bin"))))
    left = F.round(F.col("budget")) - F.col("earlier") - (F.col("within") - F.col("size"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), left.cast("long")))
    return ordered.select("doc_id", "source", "size", "source_size", "target",
                          (F.col("passes") * F.col("size") + part).alias("taken"))
