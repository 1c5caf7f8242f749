"""Clustering files on two columns at once (Z-order on quantile buckets).

Each column is mapped to a bucket number that follows its sort order and
splits its rows into near-equal parts (exact quantile buckets from
distributed prefix sums, so a hot value never skews the buckets' sizes
unboundedly: one value never spans buckets, but buckets stay contiguous).  The
two bucket numbers are bit-interleaved into one Z value; range partitioning
on it puts rows that are close in either column into few files, so lookups by
either column skip most files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.operators.compare_tables import range_number
from chronodim.operators.ordered import prefix_sums

BUCKET_BITS = 8


def quantile_buckets(df: DataFrame, column: str, bits: int = BUCKET_BITS) -> DataFrame:
    """Distinct values of ``column`` (NULL first) with an order-preserving bucket number."""
    value = F.col(column)
    counts = (df.groupBy(value.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_null_first", F.col("_v").isNotNull()))
    ranked = prefix_sums(counts, ["_null_first", "_v"], ["_n"])
    total = counts.agg(F.sum("_n").alias("_total"))
    bucket = F.floor(F.lit(1 << bits) * F.col("_before__n") / F.col("_total")).cast("int")
    return ranked.crossJoin(total).select(F.col("_v").alias(column), bucket.alias(f"_b_{column}"))


def interleave(a: Column, b: Column, bits: int = BUCKET_BITS) -> Column:
    """Z value: bits of ``a`` on odd positions, bits of ``b`` on even positions."""
    parts = []
    for i in range(bits):
        parts.append(F.shiftleft(F.shiftright(a, i).bitwiseAND(1), 2 * i + 1))
        parts.append(F.shiftleft(F.shiftright(b, i).bitwiseAND(1), 2 * i))
    return reduce(lambda x, y: x.bitwiseOR(y), parts)


def bucket_number(df: DataFrame, column: str, bits: int = BUCKET_BITS) -> Column:
    """The bucket of ``column`` in ``quantile_buckets``, found by comparing with the first value of each bucket.

    There are at most ``2 ** bits`` buckets, so their first values are part of the
    plan and no row is moved to learn its bucket, however many share its value.
    """
    number = F.col(f"_b_{column}")
    starts = (quantile_buckets(df, column, bits).where(F.col(column).isNotNull())
              .groupBy(number.alias("number")).agg(F.min(column).alias("first")).orderBy("number").collect())
    if not starts:
        return F.lit(0)
    place = range_number(F.col(column), [r["first"] for r in starts[1:]])
    return F.when(F.col(column).isNull(), 0).otherwise(F.get(F.array(*[F.lit(r["number"]) for r in starts]), place))


def with_zorder(df: DataFrame, first: str, second: str, bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``_z``: the Z value of (``first``, ``second``) quantile buckets."""
    numbered = df.withColumns({"_b_first": bucket_number(df, first, bits), "_b_second": bucket_number(df, second, bits)})
    return (numbered.withColumn("_z", interleave(F.col("_b_first"), F.col("_b_second"), bits))
            .drop("_b_first", "_b_second"))


def file_column_ranges(table: DataFrame, columns: list[str]) -> DataFrame:
    """Per stored file: rows and the min and max of each column (the statistics readers prune on)."""
    path = F.col("_metadata.file_path")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return (table.select("*", path.alias("_path"))
            .groupBy(F.element_at(F.split("_path", "/"), -1).alias("data_file")).agg(*aggs))
