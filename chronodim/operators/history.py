"""Queries and repairs over the version history of a type 2 dimension.

Validity is the half-open interval ``[start, end)``; a NULL end means open.
Per-key ordered steps go through ``ordered`` so that a hot key is cut into
balanced chunks instead of landing in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.functions.compare import distinct_columns, side
from chronodim.functions.time import utc_month
from chronodim.operators import ordered
from chronodim.operators.keys import BROADCAST_BYTES, fits_broadcast, table_size
from chronodim.spec import PRODUCT_SPEC, Scd2Spec


def current_rows(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Versions flagged current (NULL flags are not current); repeats kept."""
    return history.where(F.col(spec.current)).select(*spec.row_columns)


def valid_at(start: Column, end: Column, at: Column) -> Column:
    """``at`` lies in ``[start, end)``; never true for a NULL start."""
    return start.isNotNull() & (start <= at) & (end.isNull() | (end > at))


def snapshot_as_of(history: DataFrame, at: Column, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Versions valid at instant ``at``; the current flag is ignored."""
    return (history.where(valid_at(F.col(spec.start), F.col(spec.end), at))
            .select(*spec.row_columns))


def snapshot_diff(history: DataFrame, first: Column, second: Column,
                  spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Keys whose set of tracked tuples valid at ``first`` and ``second`` differ."""
    tracked = list(spec.tracked)
    start, end = F.col(spec.start), F.col(spec.end)
    in_a, in_b = valid_at(start, end, first), valid_at(start, end, second)
    tuples = (history.where(F.col(spec.key).isNotNull() & (in_a | in_b))
              .groupBy(spec.key, *tracked)
              .agg(F.max(in_a.cast("int")).alias("_a"), F.max(in_b.cast("int")).alias("_b")))
    per_key = tuples.groupBy(spec.key).agg(
        F.max("_a").alias("_any_a"), F.max("_b").alias("_any_b"),
        F.max((F.col("_a") != F.col("_b")).cast("int")).alias("_differs"))
    status = (F.when(F.col("_any_a") == 0, F.lit("added"))
              .when(F.col("_any_b") == 0, F.lit("removed"))
              .otherwise(F.lit("changed")))
    return per_key.where(F.col("_differs") == 1).select(spec.key, status.alias("status"))


def rollback(history: DataFrame, at: Column, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """The dimension as it stood right after ``at``: later versions removed, reopened."""
    start, end = F.col(spec.start), F.col(spec.end)
    kept = history.where(start.isNull() | (start <= at))
    reopen = start.isNotNull() & end.isNotNull() & (end > at)
    cols = []
    for c in spec.row_columns:
        if c == spec.end:
            cols.append(F.when(reopen, F.lit(None).cast("timestamp")).otherwise(end).alias(c))
        elif c == spec.current:
            cols.append(F.when(reopen, F.lit(True)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return kept.select(*cols)


def version_counts(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Per key: versions, current rows, open rows, first and last start."""
    return (history.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col(spec.current)).alias("current_rows"),
        F.count_if(F.col(spec.end).isNull()).alias("open_rows"),
        F.min(spec.start).alias("first_start"),
        F.max(spec.start).alias("last_start")))


def multiple_current_keys(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Keys with two or more current rows, counted raw and as distinct rows."""
    current = history.where(F.col(spec.current) & F.col(spec.key).isNotNull())
    distinct = (current.groupBy(*spec.row_columns).agg(F.count(F.lit(1)).alias("_copies"))
                .groupBy(spec.key).agg(F.sum("_copies").alias("current_rows"),
                                       F.count(F.lit(1)).alias("distinct_current")))
    return distinct.where(F.col("current_rows") >= 2)


def closed_only_keys(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Keys with versions but none current; the merge silently drops their updates."""
    return (history.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col(spec.current)).alias("_current"),
        F.max(spec.end).alias("last_end"))
        .where(F.col("_current") == 0).drop("_current"))


def placed_versions(history: DataFrame, until: Column, spec: Scd2Spec = PRODUCT_SPEC,
                    target_rows: int = ordered.TARGET_CHUNK_ROWS) -> DataFrame:
    """Version rows with ``place``: ``archive`` for those that ended by ``until``, else ``table``.

    A key whose rows all ended by then keeps them in the table: without any, a
    merge would take its next update for a new key.  Rows of a hot key are dealt over
    several parts to meet that fact, which is repeated for each part.
    """
    old = ~F.coalesce(F.col(spec.current), F.lit(False)) & F.coalesce(F.col(spec.end) <= until, F.lit(False))
    rows = history.select(*spec.row_columns, old.alias("_old"))
    ended = (rows.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(F.bool_and("_old").alias("_ended"))
             .where("_ended"))
    hot = F.broadcast(ordered.hot_keys(history.select(spec.key), spec.key, target_rows)
                      .select(spec.key, F.ceil(F.col("_n") / F.lit(target_rows)).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    ended = ended.join(hot, spec.key, "left").select(spec.key, "_ended", F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part"))
    # Only old rows can be affected; the others are not shuffled.
    old_rows = rows.where("_old").join(hot, spec.key, "left").withColumn("_part", F.pmod(F.xxhash64(*spec.row_columns), parts).cast("int"))
    archived = old_rows.join(ended, [spec.key, "_part"], "left")
    return (rows.where("NOT _old").select(*spec.row_columns, F.lit("table").alias("place"))
            .unionByName(archived.select(*spec.row_columns, F.when(F.col("_ended"), "table").otherwise("archive").alias("place"))))


# Interval problems reported by the audit, in report order.
INTERVAL_PROBLEMS = ["null_start", "inverted", "empty", "open_not_current", "closed_but_current",
                     "gap", "overlap"]


def interval_audit(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                   target_rows: int = ordered.TARGET_CHUNK_ROWS) -> DataFrame:
    """One row per version and validity problem it has."""
    start, end, cur = F.col(spec.start), F.col(spec.end), F.col(spec.current)
    base = history.select(spec.key, spec.start, spec.end, spec.current)
    keyed = base.where(F.col(spec.key).isNotNull() & start.isNotNull())
    chunked, split = ordered.with_chunks(keyed, spec.key, spec.start, target_rows)
    with_next = ordered.next_greater(chunked, spec.key, split=split).select(
        spec.key, spec.start, spec.end, spec.current,
        F.timestamp_micros(F.col("_next_us")).alias("_next"))
    other = base.where(F.col(spec.key).isNull() | start.isNull()).withColumn(
        "_next", F.lit(None).cast("timestamp"))
    rows = with_next.unionByName(other)
    nxt = F.col("_next")
    checks = {
        "null_start": start.isNull(),
        "inverted": end < start,
        "empty": end == start,
        "open_not_current": end.isNull() & ~F.coalesce(cur, F.lit(False)),
        "closed_but_current": end.isNotNull() & F.coalesce(cur, F.lit(False)),
        "gap": end.isNotNull() & nxt.isNotNull() & (end < nxt),
        "overlap": nxt.isNotNull() & (end.isNull() | (end > nxt)),
    }
    flagged = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                 for name, cond in checks.items()]), lambda x: x.isNotNull())
    return (rows.select(spec.key, spec.start, spec.end, spec.current,
                        F.explode(flagged).alias("problem")))


def revalidated(rows: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                target_rows: int = ordered.TARGET_CHUNK_ROWS) -> DataFrame:
    """``rows`` (key and start not NULL), each ending where its key's next start lies and current if there is none."""
    chunked, split = ordered.with_chunks(rows, spec.key, spec.start, target_rows)
    rebuilt = ordered.next_greater(chunked, spec.key, split=split)
    new_end = F.timestamp_micros(F.col("_next_us"))
    return rebuilt.select(*[
        new_end.alias(c) if c == spec.end else
        F.col("_next_us").isNull().alias(c) if c == spec.current else F.col(c)
        for c in spec.row_columns])


def rebuild_validity(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                     target_rows: int = ordered.TARGET_CHUNK_ROWS) -> DataFrame:
    """Recompute every end time and current flag from the order of start times."""
    cols = spec.row_columns
    start = F.col(spec.start)
    passthrough = history.where(F.col(spec.key).isNull() | start.isNull()).select(*cols)
    keyed = (history.where(F.col(spec.key).isNotNull() & start.isNotNull())
             .groupBy(spec.key, spec.start, *spec.tracked)
             .agg(F.lit(0).alias("_one")).drop("_one"))
    return revalidated(keyed, spec, target_rows).unionByName(passthrough)


def version_pairs(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                  target_rows: int = ordered.TARGET_CHUNK_ROWS) -> DataFrame:
    """Pairs of a version and a previous version (same key, greatest earlier start).

    Columns: the version's columns, and the previous version's prefixed ``_p_``.
    Rows equal in all version columns count once.  Versions that share a start are
    gathered into one row, which takes those of the start before along.  All versions of a
    key are exchanged once, before that, and none again to meet its predecessor.
    """
    others = [c for c in spec.row_columns if c not in (spec.key, spec.start)]
    dated = history.where(F.col(spec.key).isNotNull() & F.col(spec.start).isNotNull()).select(*spec.row_columns)
    chunked, split = ordered.with_chunks(dated, spec.key, spec.start, target_rows)
    same_start = (chunked.groupBy(spec.key, ordered.CHUNK, ordered.ORDER, spec.start)
                  .agg(F.array_distinct(F.collect_set(F.struct(*others))).alias("_versions")))
    told = ordered.previous_row(same_start, spec.key, [spec.start, "_versions"], split).where("_has_prev")
    start = F.col(f"_prev_{spec.start}").alias("_p_" + spec.start)
    pairs = (told.select(spec.key, spec.start, start, F.explode("_versions").alias("_version"), "_prev__versions")
             .select("*", F.explode("_prev__versions").alias("_p_version")))
    both = {spec.key: (F.col(spec.key),) * 2, spec.start: (F.col(spec.start), F.col("_p_" + spec.start))}
    return pairs.select(*[both[c][0] if c in both else F.col(f"_version.{c}") for c in spec.row_columns],
                        *[(both[c][1] if c in both else F.col(f"_p_version.{c}")).alias("_p_" + c) for c in spec.row_columns])


def attribute_change_log(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                         target_rows: int = ordered.TARGET_CHUNK_ROWS) -> DataFrame:
    """For every version and previous version, the tracked columns that differ."""
    pairs = version_pairs(history, spec, target_rows)
    cur, prev = side("", spec.row_columns), side("_p_", spec.row_columns)
    return pairs.select(spec.key, spec.start, F.col("_p_" + spec.start).alias("prev_start"),
                        distinct_columns(cur, prev, list(spec.tracked)).alias("changed_columns"))


def changes_per_month(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                      target_rows: int = ordered.TARGET_CHUNK_ROWS) -> DataFrame:
    """Per UTC calendar month and tracked column, how many new versions changed it."""
    log = attribute_change_log(history, spec, target_rows)
    return (log.select(utc_month(F.col(spec.start)).alias("month"),
                       F.explode("changed_columns").alias("column_name"))
            .groupBy("month", "column_name").agg(F.count(F.lit(1)).alias("changes")))


def price_change_distribution(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                              price: str = "price", category: str = "category",
                              target_rows: int = ordered.TARGET_CHUNK_ROWS) -> DataFrame:
    """Price changes between consecutive versions, bucketed by 10.00, per category."""
    pairs = version_pairs(history, spec, target_rows)
    new, old = F.col(price), F.col("_p_" + price)
    delta = (new - old).cast("decimal(11,2)")
    bucket = (F.floor(delta / F.lit(10)) * F.lit(10)).cast("decimal(11,2)")
    return (pairs.where(new.isNotNull() & old.isNotNull() & (new != old))
            .groupBy(F.col(category).alias("category"), bucket.alias("bucket_low"))
            .agg(F.count(F.lit(1)).alias("versions")))


def price_history_stats(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                        price: str = "price") -> DataFrame:
    """Per key: price range, priced versions and the time-weighted price of closed versions."""
    rows = history.where(F.col(spec.key).isNotNull()).select(*spec.row_columns).dropDuplicates()
    p, start, end = F.col(price), F.col(spec.start), F.col(spec.end)
    secs = (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
    weighted = p.isNotNull() & start.isNotNull() & end.isNotNull() & (end > start)
    return (rows.groupBy(spec.key).agg(
        F.min(p).alias("min_price"), F.max(p).alias("max_price"),
        F.count(p).alias("priced_versions"),
        F.sum(F.when(weighted, p.cast("double") * secs)).alias("_num"),
        F.sum(F.when(weighted, secs)).alias("_den"))
        .select(spec.key, "min_price", "max_price", "priced_versions",
                (F.col("_num") / F.col("_den")).alias("weighted_price")))


def history_compaction(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                       target_rows: int = ordered.TARGET_CHUNK_ROWS) -> DataFrame:
    """Merge consecutive versions carrying identical tracked values into one.

    A version joins the one before it when its tracked values equal that
    version's (NULL equal to NULL) and it starts exactly where that version
    ends.  Keys that are NULL, have a NULL start, or repeat a start are left
    as they are.
    """
    cols = spec.row_columns
    tracked = list(spec.tracked)
    rows = history.select(*cols).dropDuplicates()
    bad_keys = (rows.where(F.col(spec.key).isNotNull())
                .groupBy(spec.key).agg(
                    F.count_if(F.col(spec.start).isNull()).alias("_null_starts"),
                    F.count(F.lit(1)).alias("_rows"),
                    F.count_distinct(spec.start).alias("_starts"))
                .where((F.col("_null_starts") > 0) | (F.col("_rows") != F.col("_starts")))
                .select(spec.key))
    untouched = (rows.where(F.col(spec.key).isNull())
                 .unionByName(rows.join(bad_keys, spec.key, "left_semi")))
    clean = rows.where(F.col(spec.key).isNotNull()).join(bad_keys, spec.key, "left_anti")
    chunked, split = ordered.with_chunks(clean, spec.key, spec.start, target_rows)
    carried = [*tracked, spec.end]
    with_prev = ordered.previous_row(chunked, spec.key, carried, split=split)
    same = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"_prev_{c}")) for c in tracked])
    joins = F.col("_has_prev") & same & F.coalesce(
        F.col(spec.start) == F.col(f"_prev_{spec.end}"), F.lit(False))
    marked = with_prev.withColumn("_run_us", F.when(~joins, F.col(ordered.ORDER)))
    runs = ordered.running_max(marked, spec.key, "_run_us", "_run", split=split)
    last = F.max_by(F.struct(F.col(spec.end).alias("e"), F.col(spec.current).alias("c")),
                    F.col(ordered.ORDER))
    merged = runs.groupBy(spec.key, "_run").agg(
        *[F.first(c).alias(c) for c in tracked],
        F.min(spec.start).alias(spec.start),
        last.alias("_last"))
    compacted = merged.select(*[
        F.col("_last.e").alias(c) if c == spec.end else
        F.col("_last.c").alias(c) if c == spec.current else F.col(c)
        for c in cols])
    return compacted.unionByName(untouched.select(*cols))


def asof_versions(rows: DataFrame, history: DataFrame, at: str, spec: Scd2Spec = PRODUCT_SPEC,
                  target_rows: int = ordered.TARGET_CHUNK_ROWS, bound: int | None = None,
                  block_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Each row of ``rows`` paired with the versions of its key valid at its ``at`` time.

    Versions carry the ``_v_`` prefix; a row with no valid version appears
    once with NULL version columns.  Keys with very many versions are joined
    map-side against their rows, broadcast in blocks of ``block_bytes``, so a hot
    key's history is never gathered into one task; other keys use an ordinary
    shuffled join.  ``rows`` must be distinct.  When ``bound``, the most bytes
    they take, permits a broadcast, versions of other keys are left out before
    any shuffle.
    """
    if fits_broadcast(bound):
        wanted = rows.select(spec.key).where(F.col(spec.key).isNotNull()).distinct()
        history = history.join(F.broadcast(wanted), spec.key, "left_semi")
    versions = history.where(F.col(spec.key).isNotNull() & F.col(spec.start).isNotNull()).select(
        *[F.col(c).alias("_v_" + c) for c in spec.row_columns])
    hot_table = ordered.hot_keys(history.select(spec.key), spec.key, target_rows)
    x = F.col(at)
    valid = ((F.col(spec.key) == F.col("_v_" + spec.key)) & (F.col("_v_" + spec.start) <= x)
             & (F.col("_v_" + spec.end).isNull() | (x < F.col("_v_" + spec.end))))
    if hot_table.isEmpty():
        return rows.join(versions, valid, "left")
    hot = F.broadcast(hot_table.select(F.col(spec.key).alias("_hot")))
    is_hot = F.col(spec.key) == F.col("_hot")
    cold_rows = rows.join(hot, is_hot, "left_anti")
    hot_rows = rows.join(hot, is_hot, "left_semi")
    cold_versions = versions.join(hot, F.col("_v_" + spec.key) == F.col("_hot"), "left_anti")
    hot_versions = versions.join(hot, F.col("_v_" + spec.key) == F.col("_hot"), "left_semi")
    cold = cold_rows.join(cold_versions, valid, "left")
    blocks = max(1, -(-table_size(hot_rows)[1] // block_bytes))
    block = F.pmod(F.xxhash64(*rows.columns), F.lit(blocks))
    hot_pairs = reduce(DataFrame.unionByName, [
        hot_versions.join(F.broadcast(hot_rows.where(block == b)), valid, "inner").select(*cold.columns)
        for b in range(blocks)])
    matched = hot_pairs.select(*rows.columns).distinct()
    same = [F.col(c).eqNullSafe(F.col("_m_" + c)) for c in rows.columns]
    unmatched = hot_rows.join(matched.select(*[F.col(c).alias("_m_" + c) for c in rows.columns]),
                              reduce(lambda a, b: a & b, same), "left_anti")
    for c in spec.row_columns:
        unmatched = unmatched.withColumn("_v_" + c, F.lit(None).cast(history.schema[c].dataType))
    return cold.unionByName(hot_pairs).unionByName(unmatched.select(*cold.columns))
