"""Per-key ordered computations that stay balanced when one key is hot.

A window partitioned by key sends every row of a key to one task; in a
dimension where one product holds a large share of all versions that task
would carry that whole share.  Here each key is cut into *chunks* of
consecutive start times.  Ordinary keys form one chunk.  Hot keys (more than
``target_rows`` rows) are cut at quantiles of their times, into chunks of
about ``target_rows`` rows however the times are spread.  Rows are exchanged once, to
as many tasks as keep each one's share at that size; windows then run per (key, chunk) where the
rows are.  A small per-chunk summary, ordered per key, carries values across chunk
boundaries.  Only hot keys have one, so it is broadcast, and the rows of other keys are
neither read nor exchanged for it.

The hot-key table is broadcast only with a proven bound: at most
``total / threshold`` keys can each exceed ``threshold`` rows, and the
threshold is raised until that bound is at most ``MAX_HOT_KEYS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronodim.config import checkpoint_root

# Rows one task handles comfortably in a single sorted window group.
TARGET_CHUNK_ROWS = 250_000
# Largest hot-key table that is broadcast.
MAX_HOT_KEYS = 100_000
# Keys are first counted in so many groups by hash; only groups that are large enough can hold a hot key.
_KEY_GROUPS = 4096

ORDER = "_us"
CHUNK = "_chunk"


def _count_hot(df: DataFrame, key: str, target_rows: int, order: str | None = None) -> tuple[DataFrame, int]:
    """The hot keys with ``_n``, and the number of all rows that have a key.

    With ``order``, a column of numbers, also ``_bounds``: where to cut each key's rows into chunks.
    """
    group = F.pmod(F.xxhash64(key), F.lit(_KEY_GROUPS))
    keyed = df.where(F.col(key).isNotNull())
    sizes = dict(keyed.groupBy(group).agg(F.count(F.lit(1))).collect())
    total = sum(sizes.values())
    threshold = max(target_rows, -(-total // MAX_HOT_KEYS))
    large = [g for g, n in sizes.items() if n > threshold]
    found, most = [F.count(F.lit(1)).alias("_n")], -(-max(sizes.values(), default=0) // target_rows)
    if order:
        found.append(F.percentile_approx(order, [i / most for i in range(1, most)] or [1.0]).alias("_bounds"))
    hot = keyed.where(group.isin(large)).groupBy(key).agg(*found).where(F.col("_n") > threshold)
    rows = hot.collect() if large else []
    if order:
        # Bounds were asked for as many chunks as the largest group could need.
        rows = [(k, n, sorted(set(bounds[::max(1, most * target_rows // n)]))) for k, n, bounds in rows]
    return df.sparkSession.createDataFrame(rows, hot.schema), total


def hot_keys(df: DataFrame, key: str, target_rows: int = TARGET_CHUNK_ROWS) -> DataFrame:
    """Keys with more than ``max(target_rows, rows / MAX_HOT_KEYS)`` rows, with ``_n``.

    At most ``MAX_HOT_KEYS`` keys can pass that threshold, so the result is
    small enough to collect or broadcast.  The result is a local DataFrame:
    it is computed once, here.
    """
    return _count_hot(df, key, target_rows)[0]


def cut_keys(df: DataFrame, key: str, order: str, target_rows: int = TARGET_CHUNK_ROWS) -> tuple[DataFrame, bool, int]:
    """``with_chunks`` without the exchange; also returns the number of tasks that the rows are for."""
    rows = df.withColumn(ORDER, F.unix_micros(F.col(order)))
    hot, total = _count_hot(rows.select(key, ORDER), key, target_rows, ORDER)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-total // max(target_rows, TARGET_CHUNK_ROWS)))
    if hot.isEmpty():
        return rows.withColumn(CHUNK, F.lit(0).cast("bigint")), False, tasks
    passed = F.size(F.filter("_bounds", lambda bound: bound <= F.col(ORDER)))
    chunk = F.when(F.col("_bounds").isNull(), F.lit(0)).otherwise(passed + 1).cast("bigint")
    cut = rows.join(F.broadcast(hot.select(key, "_bounds")), key, "left").withColumn(CHUNK, chunk)
    return cut.select(*rows.columns, CHUNK), True, tasks


def laid_out(chunked: DataFrame, key: str, split: bool, tasks: int) -> DataFrame:
    """The rows of each key and chunk together, in one exchange.

    The number of tasks is fixed: left to itself, Spark joins small-looking parts of
    well compressed rows until one task has to sort gigabytes.
    """
    return chunked.repartition(tasks, key, *([CHUNK] if split else []))


def with_chunks(df: DataFrame, key: str, order: str,
                target_rows: int = TARGET_CHUNK_ROWS) -> tuple[DataFrame, bool]:
    """Add ``_us`` (order column in microseconds) and ``_chunk`` to non-NULL keyed rows.

    ``df`` must have non-NULL ``key`` and ``order`` (a timestamp column), and is read up to three times.
    Returns the rows and whether any key was split.  Keys that were not have chunk
    0, the chunks of hot keys are numbered from 1.  When none was split, the helpers below,
    given ``split=False``, reduce to plain per-key windows without carrying values between chunks.
    Rows that share key and time share a chunk.
    """
    rows, split, tasks = cut_keys(df, key, order, target_rows)
    return laid_out(rows, key, split, tasks), split


def cut_rows(chunked: DataFrame) -> DataFrame:
    """The rows of hot keys, which Spark reads without those of the others."""
    return chunked.where(F.col(CHUNK) > 0)


def in_turn(rows: DataFrame, group: list[str], order: list[str | F.Column], turn: str = "_turn") -> DataFrame:
    """``rows`` laid out for one ordered pass: each group together, in ``order``, numbered from 1 in ``turn``.

    Functions for ``mapInArrow`` may rely on it as long as they read ``turn``.  They
    demand no layout themselves, so Spark may drop a ``repartition`` in front of
    them and later re-read the input in another layout; a window it must honour.
    """
    return rows.withColumn(turn, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))


def next_greater(chunked: DataFrame, key: str, name: str = "_next_us", split: bool = True) -> DataFrame:
    """Add ``name``: the smallest ``_us`` of the same key strictly greater than the row's."""
    # A growing frame over descending order: Spark updates it incrementally,
    # where a frame running to the end of the group is recomputed per row.
    inside = (Window.partitionBy(key, CHUNK).orderBy(F.col(ORDER).desc())
              .rangeBetween(Window.unboundedPreceding, -1))
    local = chunked.withColumn("_local_next", F.min(ORDER).over(inside))
    if not split:
        return local.withColumnRenamed("_local_next", name)
    firsts = cut_rows(chunked).groupBy(key, CHUNK).agg(F.min(ORDER).alias("_first"))
    per_key = Window.partitionBy(key).orderBy(CHUNK)
    carry = firsts.select(key, CHUNK, F.lead("_first").over(per_key).alias("_carry"))
    return (local.join(F.broadcast(carry), [key, CHUNK], "left")
            .withColumn(name, F.coalesce("_local_next", "_carry"))
            .drop("_local_next", "_carry"))


def previous_smaller(chunked: DataFrame, key: str, name: str = "_prev_us", split: bool = True) -> DataFrame:
    """Add ``name``: the greatest ``_us`` of the same key strictly smaller than the row's."""
    inside = Window.partitionBy(key, CHUNK).orderBy(ORDER).rangeBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local_prev", F.max(ORDER).over(inside))
    if not split:
        return local.withColumnRenamed("_local_prev", name)
    lasts = cut_rows(chunked).groupBy(key, CHUNK).agg(F.max(ORDER).alias("_last"))
    per_key = Window.partitionBy(key).orderBy(CHUNK)
    carry = lasts.select(key, CHUNK, F.lag("_last").over(per_key).alias("_carry"))
    return (local.join(F.broadcast(carry), [key, CHUNK], "left")
            .withColumn(name, F.coalesce("_local_prev", "_carry"))
            .drop("_local_prev", "_carry"))


def neighbours(chunked: DataFrame, key: str, split: bool = True) -> DataFrame:
    """Add ``_prev_us`` and ``_next_us``, the ``_us`` of the key's rows before and after; NULL if there is none.

    Assumes ``_us`` is unique per key, so that both come from one sorted pass.
    """
    inside = Window.partitionBy(key, CHUNK).orderBy(ORDER)
    local = chunked.withColumns({"_prev_us": F.lag(ORDER).over(inside), "_next_us": F.lead(ORDER).over(inside)})
    if not split:
        return local
    ends = cut_rows(chunked).groupBy(key, CHUNK).agg(F.min(ORDER).alias("_first"), F.max(ORDER).alias("_last"))
    per_key = Window.partitionBy(key).orderBy(CHUNK)
    carry = ends.select(key, CHUNK, F.lag("_last").over(per_key).alias("_before"), F.lead("_first").over(per_key).alias("_after"))
    return (local.join(F.broadcast(carry), [key, CHUNK], "left")
            .withColumns({"_prev_us": F.coalesce("_prev_us", "_before"), "_next_us": F.coalesce("_next_us", "_after")})
            .drop("_before", "_after"))


def previous_row(chunked: DataFrame, key: str, carried: list[str], split: bool = True) -> DataFrame:
    """Add ``_prev_<c>`` for each carried column, taken from the previous row by ``_us``.

    Assumes ``_us`` is unique per key.  The first row of a chunk takes the
    values of the last row of the key's previous non-empty chunk.
    """
    inside = Window.partitionBy(key, CHUNK).orderBy(ORDER)
    local = chunked.withColumn("_has_prev", F.lag(F.lit(True)).over(inside))
    for c in carried:
        local = local.withColumn(f"_prev_{c}", F.lag(c).over(inside))
    if not split:
        return local.withColumn("_has_prev", F.coalesce(F.col("_has_prev"), F.lit(False)))
    lasts = cut_rows(chunked).groupBy(key, CHUNK).agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in carried]), F.col(ORDER)).alias("_last"))
    per_key = Window.partitionBy(key).orderBy(CHUNK)
    carry = lasts.select(key, CHUNK, F.lag("_last").over(per_key).alias("_carry"))
    out = local.join(F.broadcast(carry), [key, CHUNK], "left")
    for c in carried:
        out = out.withColumn(f"_prev_{c}", F.when(F.col("_has_prev"), F.col(f"_prev_{c}"))
                             .otherwise(F.col(f"_carry.{c}")))
    out = out.withColumn("_has_prev", F.coalesce(F.col("_has_prev"), F.col("_carry").isNotNull()))
    return out.drop("_carry")


def running_max(chunked: DataFrame, key: str, value: str, name: str, split: bool = True) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over rows of the key up to this row's ``_us``."""
    inside = (Window.partitionBy(key, CHUNK).orderBy(ORDER)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = chunked.withColumn("_local_max", F.max(value).over(inside))
    if not split:
        return local.withColumnRenamed("_local_max", name)
    per_chunk = cut_rows(chunked).groupBy(key, CHUNK).agg(F.max(value).alias("_chunk_max"))
    before = (Window.partitionBy(key).orderBy(CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_chunk.select(key, CHUNK, F.max("_chunk_max").over(before).alias("_carry"))
    return (local.join(F.broadcast(carry), [key, CHUNK], "left")
            .withColumn(name, F.greatest("_local_max", "_carry"))
            .drop("_local_max", "_carry"))


def prefix_sums(df: DataFrame, order: list[str], values: list[str],
                partitions: int | None = None, combine=F.sum) -> DataFrame:
    """Add ``_before_<v>``: ``combine`` (sum or max) of ``v`` over rows strictly earlier in ``order``.

    ``order`` must be unique per row.  The rows are range-partitioned on
    ``order`` (no single-task global window); each partition computes local
    running sums, and the per-partition totals (one row per partition, so a
    bounded broadcast) supply each partition's offset.  The partitioned rows are
    checkpointed: sums and totals must see the same partition boundaries, and
    Spark chooses them anew each time it computes the rows.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    before = (Window.partitionBy("_pid").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged
    for v in values:
        local = local.withColumn(f"_local_{v}", combine(v).over(before))
    totals = ranged.groupBy("_pid").agg(*[combine(v).alias(f"_total_{v}") for v in values])
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[combine(f"_total_{v}").over(earlier)
                                      .alias(f"_offset_{v}") for v in values])
    out = local.join(F.broadcast(offsets), "_pid")
    for v in values:
        if combine is F.sum:
            joined = F.coalesce(F.col(f"_local_{v}"), F.lit(0)) + F.coalesce(F.col(f"_offset_{v}"), F.lit(0))
        else:
            joined = combine_columns(combine, F.col(f"_local_{v}"), F.col(f"_offset_{v}"))
        out = out.withColumn(f"_before_{v}", joined)
    return out.drop("_pid", *[f"_local_{v}" for v in values], *[f"_offset_{v}" for v in values])


def smallest_k(df: DataFrame, k: int, coarse: str, fine: list[str]) -> DataFrame:
    """Exactly the ``k`` rows first in ``(coarse, *fine)`` order, without a global sort.

    ``coarse`` must take a bounded number of values (its per-value counts are
    broadcast).  Whole coarse groups before the cut pass unchanged; only the
    one group holding the cut is ordered, within itself.
    """
    counts = df.groupBy(coarse).agg(F.count(F.lit(1)).alias("_count"))
    earlier = Window.orderBy(coarse).rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0)))
    tagged = df.join(F.broadcast(cum), coarse)
    whole = tagged.where(F.col("_before") + F.col("_count") <= F.lit(k))
    cut = tagged.where((F.col("_before") < F.lit(k)) & (F.col("_before") + F.col("_count") > F.lit(k)))
    within = Window.partitionBy(coarse).orderBy(*fine)
    edge = (cut.withColumn("_rn", F.row_number().over(within))
            .where(F.col("_rn") <= F.lit(k) - F.col("_before")).drop("_rn"))
    return whole.unionByName(edge).drop("_count", "_before")


def combine_columns(combine, a: F.Column, b: F.Column) -> F.Column:
    """Two partial results of ``combine`` merged, NULL meaning no rows."""
    if combine is F.max:
        return F.greatest(a, b)
    if combine is F.min:
        return F.least(a, b)
    raise ValueError("only sum, max and min prefixes are supported")


def first_after(times: DataFrame, moments: DataFrame, time: str, moment: str, name: str = "_next") -> DataFrame:
    """Add to ``moments`` the earliest of ``times`` that is later than ``moment``; NULL if there is none.

    Both columns are numbers.  Times and moments are ordered together in one pass
    over ranges, latest first, so no moment is compared with all times.
    """
    marks = moments.select("*", (-F.col(moment)).alias("_back"), F.lit(0).alias("_kind"))
    points = times.select((-F.col(time)).alias("_back"), F.lit(1).alias("_kind"), F.col(time).cast("bigint").alias("_time"))
    both = marks.unionByName(points, allowMissingColumns=True)
    return (prefix_sums(both, ["_back", "_kind"], ["_time"], combine=F.min).where(F.col("_kind") == 0)
            .select(*moments.columns, F.col("_before__time").alias(name)))
