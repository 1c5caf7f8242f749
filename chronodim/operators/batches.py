"""Hygiene of raw update batches before they reach a merge.

A batch is whole rows with no operation code.  Rows delivered twice are
collapsed, rows without a start time are quarantined, and keys that repeat in a
batch with different values are quarantined when the key already exists in the
dimension (a merge could not tell which version wins).  Everything else is
accepted exactly as given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronodim.functions.time import MICROS_PER_HOUR
from chronodim.operators.keys import fits_broadcast, keys_in_table
from chronodim.operators.ordered import first_after, next_greater, with_chunks
from chronodim.spec import PRODUCT_SPEC, Scd2Spec

ACCEPTED = "accepted"
NULL_START = "null_start"
REPEATED_KEY = "repeated_key"


def collapse_repeats(updates: DataFrame, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """One row per distinct raw update row (NULL equal to NULL)."""
    return updates.select(*spec.update_columns).dropDuplicates()


def versions_per_key(distinct: DataFrame, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Distinct rows of each batch and key, as ``versions``.

    Counted inside the tasks first, so a key that fills a batch is never gathered.
    """
    return distinct.groupBy(spec.batch, spec.key).agg(F.count(F.lit(1)).alias("versions"))


def _repeated(distinct: DataFrame, spec: Scd2Spec) -> DataFrame:
    return versions_per_key(distinct.where(F.col(spec.key).isNotNull()), spec).where(F.col("versions") >= 2)


def _repeated_keys(updates: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Batches and keys with two or more distinct rows, told apart by their hashes, so that no whole row is exchanged."""
    mark = F.xxhash64(*[part for c in spec.update_columns for part in (F.col(c).isNull(), F.col(c))])
    return (updates.where(F.col(spec.key).isNotNull()).groupBy(spec.batch, spec.key)
            .agg(F.min(mark).alias("_least"), F.max(mark).alias("_most")).where("_least != _most").select(spec.batch, spec.key))


def dedupe_updates(updates: DataFrame, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Distinct update rows with ``copies``: how many raw rows carried each."""
    cols = spec.update_columns
    return updates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).select(*cols, "copies")


def update_status(spec: Scd2Spec, blocked: F.Column) -> F.Column:
    return (F.when(F.col(spec.start).isNull(), F.lit(NULL_START)).when(blocked, F.lit(REPEATED_KEY))
            .otherwise(F.lit(ACCEPTED)))


def quarantine_updates(updates: DataFrame, target: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                       bound: int | None = None) -> DataFrame:
    """Every distinct update row with ``status`` and ``reason``.

    ``null_start``: no start time.  ``repeated_key``: the key occurs in two or
    more distinct rows of the batch and in the dimension.  Otherwise
    ``accepted`` with a NULL reason.  ``bound`` is an upper bound on the size
    of the update rows in bytes, used to decide whether keys can be broadcast.
    """
    rows = collapse_repeats(updates, spec)
    repeated = _repeated_keys(updates, spec)
    blocked = (repeated.join(keys_in_table(target, repeated, spec.key, bound), spec.key, "left_semi")
               .withColumn("_blocked", F.lit(True)))
    joined = rows.join(F.broadcast(blocked) if fits_broadcast(bound) else blocked, [spec.batch, spec.key], "left")
    return (joined.withColumn("status", update_status(spec, F.col("_blocked")))
            .withColumn("reason", F.when(F.col("status") != ACCEPTED, F.col("status")))
            .select(*spec.update_columns, "status", "reason"))


def accepted_updates(updates: DataFrame, target: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                     bound: int | None = None) -> DataFrame:
    """The accepted rows of ``quarantine_updates``, with the raw update columns."""
    return (quarantine_updates(updates, target, spec, bound)
            .where(F.col("status") == ACCEPTED).select(*spec.update_columns))


def batch_times(updates: DataFrame, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Per batch: earliest start (the time that ends closed versions) and counts."""
    start = F.col(spec.start)
    return (updates.groupBy(spec.batch)
            .agg(F.min(start).alias("batch_time"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_if(start.isNull()).alias("null_starts"),
                 F.count_distinct(start).alias("distinct_starts")))


# Data-quality rules reported per batch, in report order.
RULES = ["rows", "repeated_rows", "null_id", "null_start", "null_flag", "arrived_closed",
         "off_time_start", "late_start", "null_tracked", "text_variant", "repeated_key"]


def nominal_times(updates: DataFrame, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Per batch, the most frequent non-NULL start time, the earliest on ties."""
    counts = (updates.where(F.col(spec.start).isNotNull())
              .groupBy(spec.batch, spec.start).agg(F.count(F.lit(1)).alias("_n")))
    best = F.max_by(F.col(spec.start), F.struct(F.col("_n"), -F.unix_micros(F.col(spec.start))))
    return counts.groupBy(spec.batch).agg(best.alias("nominal_time"))


# White space includes Unicode separators such as the no-break space.
WHITE_SPACE = r"[\s\p{Z}]"


def _text_variant(c: F.Column) -> F.Column:
    """Leading or trailing white space, or an upper-case letter."""
    edge = c.rlike(f"^{WHITE_SPACE}|{WHITE_SPACE}$")
    return F.coalesce(edge | (F.lower(c) != c), F.lit(False))


def validate_updates(updates: DataFrame, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """One row per batch and rule with the number of raw rows breaking it."""
    start = F.col(spec.start)
    # One row per batch.
    raw = updates.join(F.broadcast(nominal_times(updates, spec)), spec.batch, "left")
    tracked_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.tracked])
    variant = _text_variant(F.col("brand")) | _text_variant(F.col("category")) \
        if {"brand", "category"} <= set(spec.tracked) else F.lit(False)
    day = F.lit(24 * MICROS_PER_HOUR)
    raw_counts = raw.groupBy(spec.batch).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(spec.key).isNull()).alias("null_id"),
        F.count_if(start.isNull()).alias("null_start"),
        F.count_if(F.col(spec.current).isNull()).alias("null_flag"),
        F.count_if(F.coalesce(~F.col(spec.current), F.lit(False)) | F.col(spec.end).isNotNull())
        .alias("arrived_closed"),
        F.count_if(start.isNotNull() & (start != F.col("nominal_time"))).alias("off_time_start"),
        F.count_if(F.unix_micros(start) < F.unix_micros("nominal_time") - day).alias("late_start"),
        F.count_if(tracked_null).alias("null_tracked"),
        F.count_if(variant).alias("text_variant"),
    )
    repeats = F.col(spec.key).isNotNull() & (F.col("versions") >= 2)
    distinct_counts = versions_per_key(collapse_repeats(updates, spec), spec).groupBy(spec.batch).agg(
        F.sum("versions").alias("_distinct"),
        F.sum(F.when(repeats, F.col("versions")).otherwise(0)).alias("repeated_key"))
    wide = (raw_counts.join(distinct_counts, spec.batch)
            .withColumn("repeated_rows", F.col("rows") - F.col("_distinct")))
    pairs = ", ".join(f"'{r}', `{r}`" for r in RULES)
    return (wide.select(spec.batch, F.expr(f"stack({len(RULES)}, {pairs}) AS (rule, row_count)"))
            .select(spec.batch, "rule", F.col("row_count").cast("bigint").alias("row_count")))


def repeated_batch_keys(updates: DataFrame, target: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                        bound: int | None = None) -> DataFrame:
    """Keys in two or more distinct rows of one batch, and whether the dimension has them."""
    repeated = _repeated(collapse_repeats(updates, spec), spec)
    known = keys_in_table(target, repeated, spec.key, bound).withColumn("in_target", F.lit(True))
    return (repeated.join(known, spec.key, "left")
            .select(spec.batch, spec.key, "versions",
                    F.coalesce(F.col("in_target"), F.lit(False)).alias("in_target")))


def batch_key_overlap(updates: DataFrame, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Keys updated by more than one batch, which must therefore be applied in order."""
    per_batch = (updates.where(F.col(spec.key).isNotNull())
                 .groupBy(spec.key, spec.batch).agg(F.count(F.lit(1)).alias("_rows")))
    return (per_batch.groupBy(spec.key)
            .agg(F.count(F.lit(1)).alias("batches"), F.sum("_rows").alias("rows"),
                 F.min(spec.batch).alias("first_batch"), F.max(spec.batch).alias("last_batch"))
            .where(F.col("batches") >= 2))


def schema_conformance(batch_schema: T.StructType, table_schema: T.StructType,
                       spark) -> DataFrame:
    """Column-by-column comparison of a batch's schema with its dimension's.

    Names compare ignoring case; the dimension's spelling is reported.  Works
    on schemas only, so it is safe to run before reading any data.
    """
    batch = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in batch_schema.fields}
    table = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in table_schema.fields}
    rows = []
    for lowered in list(table) + [k for k in batch if k not in table]:
        b, t = batch.get(lowered), table.get(lowered)
        name = t[0] if t else b[0]
        if b and t:
            status = "same" if b[1] == t[1] else "type_differs"
        else:
            status = "only_in_table" if t else "only_in_batch"
        rows.append((name, b[1] if b else None, t[1] if t else None, status))
    schema = "column_name string, batch_type string, table_type string, status string"
    return spark.createDataFrame(rows, schema)


def apply_lag(updates: DataFrame, allowance_us: int, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """When a stream that waits ``allowance_us`` microseconds for late rows applies each batch.

    A batch opens with its first row and is applied by the first row of any
    batch that arrives more than the allowance later; NULL if there is none.
    """
    loaded = F.unix_micros(F.col(spec.loaded))
    opened = updates.groupBy(spec.batch).agg(F.min(loaded).alias("_opened"))
    times = updates.select(loaded.alias("_loaded")).distinct()
    applied = first_after(times, opened.withColumn("_deadline", F.col("_opened") + F.lit(allowance_us)), "_loaded", "_deadline", "_applied")
    return applied.select(spec.batch, F.timestamp_micros("_opened").alias("opened_at"),
                          F.timestamp_micros("_applied").alias("applied_at"),
                          F.floor((F.col("_applied") - F.col("_opened")) / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))


def quiet_batches(arrivals: DataFrame, times: DataFrame, silence_us: int, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Batches that got no row for ``silence_us`` microseconds, and when that was known.

    ``arrivals`` holds the number of ``rows`` of each batch and arrival time, and
    ``times`` (column ``_loaded``, microseconds) the arrivals that can end the wait.  A batch is
    quiet from the first row that none follows in time, and is reported by the next
    arrival of any batch after the silence; without one it has no row here.
    """
    chunked, split = with_chunks(arrivals, spec.batch, spec.loaded)
    following = next_greater(chunked, spec.batch, split=split)
    silent = F.col("_next_us").isNull() | (F.col("_next_us") - F.col("_us") > silence_us)
    last = following.where(silent).groupBy(spec.batch).agg(F.min("_us").alias("_last"))
    reported = first_after(times, last.withColumn("_end", F.col("_last") + F.lit(silence_us)), "_loaded", "_end", "_reported")
    known = reported.where(F.col("_reported").isNotNull())
    # One row for each batch.
    return (arrivals.join(F.broadcast(known), spec.batch).where(F.unix_micros(spec.loaded) <= F.col("_last"))
            .groupBy(spec.batch, "_last", "_reported").agg(F.sum("rows").alias("rows"))
            .select(spec.batch, F.timestamp_micros("_last").alias("last_row_at"),
                    F.timestamp_micros("_reported").alias("reported_at"), "rows"))
