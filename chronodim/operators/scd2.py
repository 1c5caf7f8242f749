"""Type 2 merge of an update batch into a dimension, and its diagnostics.

Semantics (one batch, batch time ``t`` = earliest start in the batch):

* A batch row *changes* a stored version when the version is current, both
  keys are equal and non-NULL, and some tracked attribute is non-NULL on both
  sides and differs.  Differences to or from NULL alone are ignored.
* Every stored version is kept; changed ones are closed (``isCurrent`` false,
  end ``t``).  Each batch row is inserted once per version it changes.
* A batch row whose key is NULL or unknown to the dimension (closed versions
  included) is inserted as given.  Other batch rows vanish: equal to the
  current version, or keyed to a product with only closed versions.

Plan shape.  When a bound on the batch size is known and small, the batch is
broadcast and the whole dimension passes once through a map-side left join
whose output is expanded into the kept or closed version plus the new
version: one scan, no shuffle.  Otherwise closed versions and rows with a NULL
key, which can never change, stream from the scan to the output unshuffled,
and only current keyed rows are shuffled to meet the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.config import checkpoint_root
from chronodim.functions.compare import changed, changed_columns, null_columns, side
from chronodim.operators.batches import ACCEPTED, quarantine_updates
from chronodim.operators.keys import fits_broadcast, keys_in_table
from chronodim.spec import PRODUCT_SPEC, Scd2Spec

NEW = "_s_"


class BatchRejected(ValueError):
    """The batch cannot be merged as a whole; nothing was written."""


def _current(spec: Scd2Spec) -> F.Column:
    return F.coalesce(F.col(spec.current), F.lit(False))


def live_versions(target: DataFrame, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Current versions with a key: the only rows a merge can change."""
    return target.where(F.col(spec.current) & F.col(spec.key).isNotNull())


def frozen_versions(target: DataFrame, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Closed versions and keyless rows, which every merge passes through."""
    return target.where(~(_current(spec) & F.col(spec.key).isNotNull()))


def batch_time_micros(batch: DataFrame, spec: Scd2Spec = PRODUCT_SPEC) -> int | None:
    """Earliest start of the batch in microseconds; raises if any start is NULL."""
    row = batch.agg(F.count_if(F.col(spec.start).isNull()).alias("nulls"),
                    F.unix_micros(F.min(spec.start)).alias("t")).first()
    if row["nulls"]:
        raise BatchRejected(f"{row['nulls']} batch rows have a NULL {spec.start}")
    return row["t"]


def check_repeated_keys(batch: DataFrame, target: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                        bound: int | None = None) -> None:
    """Raise when a key repeats in the batch and also exists in the dimension."""
    repeated = (batch.where(F.col(spec.key).isNotNull()).groupBy(spec.key)
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2))
    if repeated.isEmpty():
        return
    clash = keys_in_table(target, repeated, spec.key, bound).limit(1).collect()
    if clash:
        raise BatchRejected(f"key {clash[0][0]!r} repeats in the batch and exists in the table")


def _batch_side(batch: DataFrame, spec: Scd2Spec, bound: int | None) -> DataFrame:
    renamed = batch.where(F.col(spec.key).isNotNull()).select(
        *[F.col(c).alias(NEW + c) for c in spec.row_columns])
    return F.broadcast(renamed) if fits_broadcast(bound) else renamed


def _change_condition(spec: Scd2Spec) -> F.Column:
    old = side("", spec.row_columns)
    new = side(NEW, spec.row_columns)
    return (old[spec.key] == new[spec.key]) & changed(new, old, list(spec.tracked))


def change_join(target: DataFrame, batch: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                bound: int | None = None, how: str = "left", whole: bool = False) -> DataFrame:
    """Versions joined to the batch rows that change them.

    Batch columns carry the ``_s_`` prefix.  Only current keyed versions take
    part, unless ``whole``: then every version of the target is on the left
    and the current-flag test moves into the join condition (used with a
    broadcast batch, where one scan of the target needs no shuffle).  With
    ``how="left"`` every version appears, matched or not; a version meets at
    most one batch row as long as no repeated batch key exists in the
    dimension.
    """
    rows = target.select(*spec.row_columns)
    cond = _change_condition(spec)
    if whole:
        cond = cond & _current(spec)
    else:
        rows = live_versions(rows, spec)
    return rows.join(_batch_side(batch.select(*spec.row_columns), spec, bound), cond, how)


def _closed_struct(spec: Scd2Spec, matched: F.Column, end_time: F.Column) -> F.Column:
    fields = []
    for c in spec.row_columns:
        if c == spec.current:
            fields.append(F.when(matched, F.lit(False)).otherwise(F.col(c)).alias(c))
        elif c == spec.end:
            fields.append(F.when(matched, end_time).otherwise(F.col(c)).alias(c))
        else:
            fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def _new_struct(spec: Scd2Spec) -> F.Column:
    return F.struct(*[F.col(NEW + c).alias(c) for c in spec.row_columns])


def new_rows(target: DataFrame, batch: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
             bound: int | None = None) -> DataFrame:
    """Batch rows whose key is NULL or matches no version of the dimension."""
    seen = keys_in_table(target, batch, spec.key, bound)
    if fits_broadcast(bound):
        seen = F.broadcast(seen)
    return batch.select(*spec.row_columns).join(seen, spec.key, "left_anti")


def scd2_changes(target: DataFrame, batch: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                 bound: int | None = None, end_micros: int | None = None) -> DataFrame:
    """The change set of one batch: ``close``, ``insert_version`` and ``insert_new`` rows.

    Applying it (replace closed versions, add inserts) gives ``scd2_merge``.
    ``end_micros`` is the batch time; it is computed from the batch when omitted.
    """
    if end_micros is None:
        end_micros = batch_time_micros(batch, spec)
    schema_cols = ["action", *spec.row_columns]
    if end_micros is None:
        return target.sparkSession.createDataFrame([], target.select(
            F.lit("").alias("action"), *spec.row_columns).schema).select(*schema_cols)
    end_time = F.timestamp_micros(F.lit(end_micros))
    hits = change_join(target, batch, spec, bound, how="inner")
    both = F.array(
        F.struct(F.lit("close").alias("action"), _closed_struct(spec, F.lit(True), end_time).alias("row")),
        F.struct(F.lit("insert_version").alias("action"), _new_struct(spec).alias("row")))
    versions = hits.select(F.inline(both)).select("action", "row.*")
    inserted = new_rows(target, batch, spec, bound).select(F.lit("insert_new").alias("action"),
                                                           *spec.row_columns)
    return versions.unionByName(inserted).select(*schema_cols)


def scd2_merge(target: DataFrame, batch: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
               bound: int | None = None, validate: bool = True,
               action_column: str | None = None, known: DataFrame | None = None) -> DataFrame:
    """The dimension after applying ``batch`` as a type 2 change.

    ``target`` and ``batch`` need the spec's version columns (others are
    dropped).  With ``validate`` the batch is rejected, before anything is
    produced, if a start time is NULL or a repeated key exists in the target.
    ``bound`` is an upper bound on the batch's size in bytes; below the
    broadcast limit the batch is broadcast.  An empty batch returns the target unchanged.
    ``action_column`` adds a column telling each row's fate: ``keep``,
    ``close``, ``insert_version`` or ``insert_new`` (for counting while writing).
    ``known`` (a DataFrame with the key column) lists every key of the whole
    dimension when ``target`` holds only part of it, such as its current rows.
    """
    cols = spec.row_columns
    target = target.select(*cols)
    batch = batch.select(*cols)
    keys = target if known is None else known
    end_micros = batch_time_micros(batch, spec)
    if validate:
        check_repeated_keys(batch, keys, spec, bound)
    tag = (lambda df, value: df.withColumn(action_column, value)) if action_column else \
        (lambda df, value: df)
    if end_micros is None:
        return tag(target, F.lit("keep"))
    end_time = F.timestamp_micros(F.lit(end_micros))
    # With a broadcast batch, one pass over the whole target without a shuffle.
    # Otherwise closed and keyless rows pass straight through while current
    # keyed rows are shuffled to meet the batch.
    whole = fits_broadcast(bound)
    joined = change_join(target, batch, spec, bound, how="left", whole=whole)
    matched = F.col(NEW + spec.key).isNotNull()
    closed = _closed_struct(spec, matched, end_time)
    inserted = F.when(matched, _new_struct(spec))
    if action_column:
        closed = F.struct(closed.alias("row"),
                          F.when(matched, F.lit("close")).otherwise(F.lit("keep")).alias("action"))
        inserted = F.when(matched, F.struct(inserted.alias("row"), F.lit("insert_version").alias("action")))
    versions = F.filter(F.array(closed, inserted), lambda r: r.isNotNull())
    touched = joined.select(F.explode(versions).alias("r"))
    if action_column:
        touched = touched.select("r.row.*", F.col("r.action").alias(action_column))
    else:
        touched = touched.select("r.*")
    kept = touched if whole else tag(frozen_versions(target, spec), F.lit("keep")).unionByName(touched)
    return kept.unionByName(tag(new_rows(keys, batch, spec, bound), F.lit("insert_new")))


def changed_rows(target: DataFrame, batch: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                 bound: int | None = None) -> DataFrame:
    """One row per (batch row, current version it changes) with the changed columns."""
    hits = change_join(target, batch, spec, bound, how="inner")
    old = side("", spec.row_columns)
    new = side(NEW, spec.row_columns)
    return hits.select(
        F.col(spec.key),
        F.col(spec.start).alias("old_start"),
        F.col(NEW + spec.start).alias("new_start"),
        changed_columns(new, old, list(spec.tracked)).alias("changed_columns"))


def new_keys(target: DataFrame, batch: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
             bound: int | None = None) -> DataFrame:
    """Non-NULL keys the batch introduces, with the number of batch rows carrying each."""
    keyed = batch.where(F.col(spec.key).isNotNull())
    return (new_rows(target, keyed, spec, bound).groupBy(spec.key)
            .agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------------------
# Diagnostics over every batch, each judged alone against the dimension.
# ---------------------------------------------------------------------------

def key_profile(target: DataFrame, probe: DataFrame | None, spec: Scd2Spec = PRODUCT_SPEC,
                bound: int | None = None) -> DataFrame:
    """Per non-NULL key of the dimension: versions, current rows, latest times.

    The aggregation is partial on the map side, so a key holding a large share
    of all rows is reduced inside each task before any shuffle.  With a small
    probe side the dimension is first filtered map-side to the probe's keys.
    """
    base = target.where(F.col(spec.key).isNotNull())
    if probe is not None and fits_broadcast(bound):
        wanted = probe.select(spec.key).where(F.col(spec.key).isNotNull()).distinct()
        base = base.join(F.broadcast(wanted), spec.key, "left_semi")
    current = _current(spec)
    return base.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(current).alias("current_rows"),
        F.max(spec.end).alias("last_end"),
        F.max(F.when(current, F.col(spec.start))).alias("current_start"))


def judged_updates(updates: DataFrame, target: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                   bound: int | None = None) -> DataFrame:
    """``quarantine_updates`` computed once and kept in the checkpoint folder, for use in several steps."""
    checkpoint_root(updates.sparkSession)
    return quarantine_updates(updates, target, spec, bound).checkpoint()


def accepted_all(updates: DataFrame, target: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                 bound: int | None = None) -> DataFrame:
    """Accepted rows of every batch, each batch judged against ``target``."""
    return (judged_updates(updates, target, spec, bound)
            .where(F.col("status") == ACCEPTED).select(*spec.update_columns))


def accepted_pairs(accepted: DataFrame, target: DataFrame, spec: Scd2Spec, bound: int | None,
           only_changed: bool) -> DataFrame:
    """Accepted rows (all update columns, ``_s_`` prefixed) joined to current versions."""
    live = live_versions(target.select(*spec.row_columns, *(
        [spec.file] if spec.file in target.columns else [])), spec)
    renamed = accepted.where(F.col(spec.key).isNotNull()).select(
        *[F.col(c).alias(NEW + c) for c in spec.update_columns])
    if fits_broadcast(bound):
        renamed = F.broadcast(renamed)
    cond = F.col(spec.key) == F.col(NEW + spec.key)
    if only_changed:
        cond = cond & changed(side(NEW, spec.row_columns), side("", spec.row_columns),
                              list(spec.tracked))
    return live.join(renamed, cond, "inner")


def merge_summary(updates: DataFrame, target: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                  bound: int | None = None) -> DataFrame:
    """Per batch, how a merge into ``target`` would classify the batch's rows."""
    status = judged_updates(updates, target, spec, bound)
    accepted = status.where(F.col("status") == ACCEPTED).select(*spec.update_columns)
    raw = updates.groupBy(spec.batch).agg(F.count(F.lit(1)).alias("batch_rows"))
    statuses = status.groupBy(spec.batch).agg(
        F.count_if(F.col("status") == ACCEPTED).alias("accepted"),
        F.count_if(F.col("status") != ACCEPTED).alias("quarantined"))
    profile = key_profile(target, accepted, spec, bound)
    kinds = (accepted.join(profile, spec.key, "left").groupBy(spec.batch).agg(
        F.count_if(F.col("current_rows") > 0).alias("_with_current"),
        F.count_if((F.col("versions") > 0) & (F.col("current_rows") == 0)).alias("closed_only"),
        F.count_if(F.col("versions").isNull()).alias("new_rows")))
    hits = accepted_pairs(accepted, target, spec, bound, only_changed=True)
    changers = (hits.select(*[NEW + c for c in spec.update_columns]).distinct()
                .groupBy(NEW + spec.batch).agg(F.count(F.lit(1)).alias("_changers"))
                .withColumnRenamed(NEW + spec.batch, spec.batch))
    pairs = (hits.groupBy(NEW + spec.batch).agg(F.count(F.lit(1)).alias("changed_pairs"))
             .withColumnRenamed(NEW + spec.batch, spec.batch))
    total = target.agg(F.count(F.lit(1)).alias("_target_rows"))
    zero = F.lit(0).cast("bigint")
    return (raw.join(statuses, spec.batch, "left").join(kinds, spec.batch, "left")
            .join(pairs, spec.batch, "left").join(changers, spec.batch, "left")
            .crossJoin(total)
            .select(
                spec.batch, "batch_rows",
                F.coalesce("accepted", zero).alias("accepted"),
                F.coalesce("quarantined", zero).alias("quarantined"),
                F.coalesce("changed_pairs", zero).alias("changed_pairs"),
                (F.coalesce("_with_current", zero) - F.coalesce("_changers", zero)).alias("unchanged"),
                F.coalesce("closed_only", zero).alias("closed_only"),
                F.coalesce("new_rows", zero).alias("new_rows"),
                # A current version meets at most one accepted row of a batch,
                # so the closed versions are exactly the changed pairs.
                F.coalesce("changed_pairs", zero).alias("closed"),
                (F.col("_target_rows") + F.coalesce("changed_pairs", zero)
                 + F.coalesce("new_rows", zero)).alias("result_rows")))


def ignored_null_changes(updates: DataFrame, target: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                         bound: int | None = None) -> DataFrame:
    """Accepted rows differing from a current version only to or from NULL."""
    accepted = accepted_all(updates, target, spec, bound)
    pairs = accepted_pairs(accepted, target, spec, bound, only_changed=False)
    new, old = side(NEW, spec.row_columns), side("", spec.row_columns)
    tracked = list(spec.tracked)
    return (pairs.where(~changed(new, old, tracked))
            .select(F.col(NEW + spec.batch).alias(spec.batch), F.col(spec.key),
                    null_columns(new, old, tracked).alias("null_columns"))
            .where(F.size("null_columns") > 0))


def dropped_closed_key_updates(updates: DataFrame, target: DataFrame,
                               spec: Scd2Spec = PRODUCT_SPEC, bound: int | None = None) -> DataFrame:
    """Accepted rows a merge drops because their product has only closed versions."""
    accepted = accepted_all(updates, target, spec, bound)
    profile = key_profile(target, accepted, spec, bound).where(F.col("current_rows") == 0)
    return accepted.join(profile, spec.key).select(spec.batch, spec.key, spec.start, "last_end")


def late_update_rows(updates: DataFrame, target: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                     bound: int | None = None) -> DataFrame:
    """Accepted rows starting at or before a current version of their product."""
    accepted = accepted_all(updates, target, spec, bound)
    profile = key_profile(target, accepted, spec, bound).where(F.col("current_start").isNotNull())
    return (accepted.join(profile, spec.key)
            .where(F.col("current_start") >= F.col(spec.start))
            .select(spec.batch, spec.key, spec.start, "current_start"))


def file_update_locality(updates: DataFrame, target: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                         bound: int | None = None) -> DataFrame:
    """Per batch, the storage files holding its keys and the files a merge rewrites."""
    accepted = accepted_all(updates, target, spec, bound)
    batch_keys = accepted.where(F.col(spec.key).isNotNull()).select(spec.batch, spec.key).distinct()
    key_files_base = target.where(F.col(spec.key).isNotNull())
    if fits_broadcast(bound):
        key_files_base = key_files_base.join(
            F.broadcast(batch_keys.select(spec.key).distinct()), spec.key, "left_semi")
    # (key, file) pairs first: a hot key collapses to one row per file.
    key_files = key_files_base.select(spec.key, spec.file).distinct()
    touched = (batch_keys.join(key_files, spec.key).groupBy(spec.batch)
               .agg(F.count_distinct(spec.file).alias("key_files")))
    hits = accepted_pairs(accepted, target, spec, bound, only_changed=True)
    rewritten = (hits.groupBy(F.col(NEW + spec.batch).alias(spec.batch))
                 .agg(F.count_distinct(spec.file).alias("changed_files")))
    total = target.agg(F.count_distinct(spec.file).alias("total_files"))
    zero = F.lit(0).cast("bigint")
    batches = updates.select(spec.batch).distinct()
    return (batches.join(touched, spec.batch, "left").join(rewritten, spec.batch, "left")
            .crossJoin(total)
            .select(spec.batch, F.coalesce("key_files", zero).alias("key_files"),
                    F.coalesce("changed_files", zero).alias("changed_files"), "total_files"))


def batch_profile(updates: DataFrame, target: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                  bound: int | None = None) -> DataFrame:
    """Per batch, its distinct keys split into existing, closed-only and new."""
    keys = updates.where(F.col(spec.key).isNotNull()).select(spec.batch, spec.key).distinct()
    profile = key_profile(target, keys, spec, bound)
    kinds = keys.join(profile, spec.key, "left").groupBy(spec.batch).agg(
        F.count_if(F.col("current_rows") > 0).alias("existing"),
        F.count_if((F.col("versions") > 0) & (F.col("current_rows") == 0)).alias("closed_only"),
        F.count_if(F.col("versions").isNull()).alias("new_ids"))
    base = target.where(F.col(spec.key).isNotNull())
    if fits_broadcast(bound):
        base = base.join(F.broadcast(keys.select(spec.key).distinct()), spec.key, "left_semi")
    key_files = base.select(spec.key, spec.file).distinct()
    files = (keys.join(key_files, spec.key).groupBy(spec.batch)
             .agg(F.count_distinct(spec.file).alias("files")))
    nulls = updates.groupBy(spec.batch).agg(F.count_if(F.col(spec.key).isNull()).alias("null_id_rows"))
    zero = F.lit(0).cast("bigint")
    return (nulls.join(kinds, spec.batch, "left").join(files, spec.batch, "left")
            .select(spec.batch, *[F.coalesce(c, zero).alias(c) for c in
                                  ["existing", "closed_only", "new_ids", "files"]],
                    "null_id_rows"))


def multiset_difference(first: DataFrame, second: DataFrame, columns: list[str]) -> DataFrame:
    """Rows occurring more often on one side, repeated by the excess, with ``side``.

    One aggregation over both inputs with NULL-safe grouping; no join.
    """
    signed = (first.select(*columns, F.lit(1).alias("_w"))
              .unionByName(second.select(*columns, F.lit(-1).alias("_w"))))
    net = signed.groupBy(*columns).agg(F.sum("_w").alias("_net")).where(F.col("_net") != 0)
    return (net.withColumn("side", F.when(F.col("_net") > 0, "only_first").otherwise("only_second"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs(F.col("_net")).cast("int"))))
            .select("side", *columns))
