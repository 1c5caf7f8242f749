"""Merge jobs: the type 2 merge of one batch, its change set and diagnostics.

Batch B defaults to the smallest ``batch_id`` waiting in ``product_updates``.
The batch is first collapsed and quarantined; only accepted rows are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.config import checkpoint_root
from chronodim.operators import scd2
from chronodim.operators.batches import accepted_updates
from chronodim.operators.history import asof_versions
from chronodim.operators.keys import fits_broadcast
from chronodim.plans.common import (PRODUCT_COLS_SQL, SQL_B, SQL_QUARANTINE, TRACKED, batch_rows,
                                    broadcast_size, smallest_batch, sql_changed, sql_names)
from chronodim.sources.tables import read_products, read_updates
from chronodim.spec import PRODUCT_COLUMNS, PRODUCT_SPEC


def load_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None):
    """(products, accepted rows of batch B, B, size of its raw rows in bytes)."""
    products = read_products(spark, data_dir)
    updates = read_updates(spark, data_dir)
    if batch_id is None:
        batch_id = smallest_batch(updates)
    raw = batch_rows(updates, batch_id)
    bound = broadcast_size(raw)
    # The accepted batch feeds several steps (batch time, key checks, joins):
    # materialize it once in the shared checkpoint folder.
    checkpoint_root(spark)
    accepted = accepted_updates(raw, products, PRODUCT_SPEC, bound).checkpoint(eager=True)
    return products, accepted, batch_id, bound


# Accepted rows of batch B and the batch time, shared by the SQL below.
_SQL_BATCH = f"""{SQL_QUARANTINE},
s AS (SELECT {PRODUCT_COLS_SQL} FROM accepted WHERE batch_id = {SQL_B}),
bt AS (SELECT min(effStartDate) AS t FROM s),
p AS (SELECT {PRODUCT_COLS_SQL} FROM products)"""

_SQL_HIT = f"s.id = p.id AND p.isCurrent AND {sql_changed('s', 'p')}"

SCD2_MERGE_SQL = f"""
WITH {_SQL_BATCH}
SELECT p.* REPLACE (
    CASE WHEN h.hit THEN false ELSE p.isCurrent END AS isCurrent,
    CASE WHEN h.hit THEN (SELECT t FROM bt) ELSE p.effEndDate END AS effEndDate)
FROM p, LATERAL (SELECT EXISTS (SELECT 1 FROM s WHERE {_SQL_HIT}) AS hit) h
UNION ALL
SELECT s.* FROM s JOIN p ON {_SQL_HIT}
UNION ALL
SELECT s.* FROM s WHERE s.id IS NULL OR s.id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)"""


def scd2_merge(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """The dimension after merging the accepted rows of batch B as a type 2 change."""
    products, accepted, _, bound = load_batch(spark, data_dir, batch_id)
    return scd2.scd2_merge(products, accepted, PRODUCT_SPEC, bound)


SCD2_CHANGES_SQL = f"""
WITH {_SQL_BATCH}
SELECT 'close' AS action, p.* REPLACE (false AS isCurrent, (SELECT t FROM bt) AS effEndDate)
FROM p WHERE EXISTS (SELECT 1 FROM s WHERE {_SQL_HIT})
UNION ALL
SELECT 'insert_version', s.* FROM s JOIN p ON {_SQL_HIT}
UNION ALL
SELECT 'insert_new', s.* FROM s
WHERE s.id IS NULL OR s.id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)"""


def scd2_changes(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Rows to close and rows to insert for batch B, ready for any table store."""
    products, accepted, _, bound = load_batch(spark, data_dir, batch_id)
    return scd2.scd2_changes(products, accepted, PRODUCT_SPEC, bound)


SCD2_CHANGED_ROWS_SQL = f"""
WITH {_SQL_BATCH}
SELECT p.id, p.effStartDate AS old_start, s.effStartDate AS new_start,
  {sql_names({c: f"coalesce(s.{c} <> p.{c}, false)" for c in TRACKED})} AS changed_columns
FROM s JOIN p ON {_SQL_HIT}"""


def scd2_changed_rows(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Current versions batch B changes, and in which tracked columns."""
    products, accepted, _, bound = load_batch(spark, data_dir, batch_id)
    return scd2.changed_rows(products, accepted, PRODUCT_SPEC, bound)


SCD2_NEW_KEYS_SQL = f"""
WITH {_SQL_BATCH}
SELECT id, count(*) AS rows FROM s
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
GROUP BY id"""


def scd2_new_keys(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Product ids batch B introduces, with the number of accepted rows for each."""
    products, accepted, _, bound = load_batch(spark, data_dir, batch_id)
    return scd2.new_keys(products, accepted, PRODUCT_SPEC, bound)


def _all_batches(spark: SparkSession, data_dir: str):
    products = read_products(spark, data_dir)
    updates = read_updates(spark, data_dir)
    return products, updates, broadcast_size(updates)


SCD2_MERGE_SUMMARY_SQL = f"""
WITH {SQL_QUARANTINE},
p AS (SELECT * FROM products),
prof AS (SELECT id, count(*) FILTER (WHERE isCurrent) AS cur FROM products
         WHERE id IS NOT NULL GROUP BY id),
pairs AS (SELECT s.batch_id, s.* EXCLUDE (batch_id) FROM accepted s JOIN p
          ON s.id = p.id AND p.isCurrent AND {sql_changed('s', 'p')}),
per_batch AS (
  SELECT u.batch_id, count(*) AS batch_rows FROM product_updates u GROUP BY u.batch_id),
st AS (SELECT batch_id, count(*) FILTER (WHERE status = 'accepted') AS accepted,
         count(*) FILTER (WHERE status <> 'accepted') AS quarantined FROM q_status GROUP BY batch_id),
kinds AS (
  SELECT a.batch_id,
    count(*) FILTER (WHERE prof.cur > 0) AS with_current,
    count(*) FILTER (WHERE prof.cur = 0) AS closed_only,
    count(*) FILTER (WHERE prof.id IS NULL) AS new_rows
  FROM accepted a LEFT JOIN prof ON a.id = prof.id GROUP BY a.batch_id),
pc AS (SELECT batch_id, count(*) AS changed_pairs FROM pairs GROUP BY batch_id),
ch AS (SELECT batch_id, count(*) AS changers FROM (SELECT DISTINCT * FROM pairs) GROUP BY batch_id),
cl AS (
  SELECT b.batch_id, count(*) AS closed FROM (SELECT DISTINCT batch_id FROM accepted) b, p
  WHERE EXISTS (SELECT 1 FROM accepted s WHERE s.batch_id = b.batch_id
                AND s.id = p.id AND p.isCurrent AND {sql_changed('s', 'p')})
  GROUP BY b.batch_id)
SELECT per_batch.batch_id, batch_rows,
  coalesce(accepted, 0) AS accepted, coalesce(quarantined, 0) AS quarantined,
  coalesce(changed_pairs, 0) AS changed_pairs,
  coalesce(with_current, 0) - coalesce(changers, 0) AS unchanged,
  coalesce(closed_only, 0) AS closed_only, coalesce(new_rows, 0) AS new_rows,
  coalesce(closed, 0) AS closed,
  (SELECT count(*) FROM products) + coalesce(changed_pairs, 0) + coalesce(new_rows, 0) AS result_rows
FROM per_batch LEFT JOIN st USING (batch_id) LEFT JOIN kinds USING (batch_id)
  LEFT JOIN pc USING (batch_id) LEFT JOIN ch USING (batch_id) LEFT JOIN cl USING (batch_id)"""


def scd2_merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: per batch, how a merge into the current dimension would classify its rows."""
    products, updates, bound = _all_batches(spark, data_dir)
    return scd2.merge_summary(updates, products, PRODUCT_SPEC, bound)


IGNORED_NULL_CHANGES_SQL = f"""
WITH {SQL_QUARANTINE}
SELECT s.batch_id, s.id,
  {sql_names({c: f"((s.{c} IS NULL) <> (p.{c} IS NULL))" for c in TRACKED})} AS null_columns
FROM accepted s JOIN products p ON s.id = p.id AND p.isCurrent
WHERE NOT {sql_changed('s', 'p')}
  AND ({' OR '.join(f'((s.{c} IS NULL) <> (p.{c} IS NULL))' for c in TRACKED)})"""


def ignored_null_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows whose only differences from the current version involve NULL."""
    products, updates, bound = _all_batches(spark, data_dir)
    return scd2.ignored_null_changes(updates, products, PRODUCT_SPEC, bound)


DROPPED_CLOSED_KEY_UPDATES_SQL = f"""
WITH {SQL_QUARANTINE},
prof AS (SELECT id, count(*) FILTER (WHERE isCurrent) AS cur, max(effEndDate) AS last_end
         FROM products WHERE id IS NOT NULL GROUP BY id)
SELECT s.batch_id, s.id, s.effStartDate, prof.last_end
FROM accepted s JOIN prof ON s.id = prof.id WHERE prof.cur = 0"""


def dropped_closed_key_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows dropped because their product has only closed versions."""
    products, updates, bound = _all_batches(spark, data_dir)
    return scd2.dropped_closed_key_updates(updates, products, PRODUCT_SPEC, bound)


LATE_UPDATE_ROWS_SQL = f"""
WITH {SQL_QUARANTINE},
prof AS (SELECT id, max(effStartDate) AS current_start FROM products
         WHERE id IS NOT NULL AND isCurrent GROUP BY id)
SELECT s.batch_id, s.id, s.effStartDate, prof.current_start
FROM accepted s JOIN prof ON s.id = prof.id
WHERE EXISTS (SELECT 1 FROM products p WHERE p.id = s.id AND p.isCurrent
              AND p.effStartDate >= s.effStartDate)"""


def late_update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows starting at or before the current version they would replace."""
    products, updates, bound = _all_batches(spark, data_dir)
    return scd2.late_update_rows(updates, products, PRODUCT_SPEC, bound)


FILE_UPDATE_LOCALITY_SQL = f"""
WITH {SQL_QUARANTINE},
kf AS (SELECT a.batch_id, count(DISTINCT p.data_file) AS key_files
       FROM accepted a JOIN products p ON a.id = p.id GROUP BY a.batch_id),
cf AS (SELECT a.batch_id, count(DISTINCT p.data_file) AS changed_files
       FROM accepted a JOIN products p ON a.id = p.id AND p.isCurrent AND {sql_changed('a', 'p')}
       GROUP BY a.batch_id)
SELECT b.batch_id, coalesce(key_files, 0) AS key_files, coalesce(changed_files, 0) AS changed_files,
  (SELECT count(DISTINCT data_file) FROM products) AS total_files
FROM (SELECT DISTINCT batch_id FROM product_updates) b
LEFT JOIN kf USING (batch_id) LEFT JOIN cf USING (batch_id)"""


def file_update_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the storage files holding its keys and the files its merge changes."""
    products, updates, bound = _all_batches(spark, data_dir)
    return scd2.file_update_locality(updates, products, PRODUCT_SPEC, bound)


BATCH_PROFILE_BY_KIND_SQL = """
WITH k AS (SELECT DISTINCT batch_id, id FROM product_updates WHERE id IS NOT NULL),
prof AS (SELECT id, count(*) FILTER (WHERE isCurrent) AS cur FROM products
         WHERE id IS NOT NULL GROUP BY id),
kinds AS (SELECT k.batch_id, count(*) FILTER (WHERE cur > 0) AS existing,
            count(*) FILTER (WHERE cur = 0) AS closed_only,
            count(*) FILTER (WHERE prof.id IS NULL) AS new_ids
          FROM k LEFT JOIN prof ON k.id = prof.id GROUP BY k.batch_id),
files AS (SELECT k.batch_id, count(DISTINCT p.data_file) AS files
          FROM k JOIN products p ON k.id = p.id GROUP BY k.batch_id),
nulls AS (SELECT batch_id, count(*) FILTER (WHERE id IS NULL) AS null_id_rows
          FROM product_updates GROUP BY batch_id)
SELECT batch_id, coalesce(existing, 0) AS existing, coalesce(closed_only, 0) AS closed_only,
  coalesce(new_ids, 0) AS new_ids, coalesce(files, 0) AS files, null_id_rows
FROM nulls LEFT JOIN kinds USING (batch_id) LEFT JOIN files USING (batch_id)"""


def batch_profile_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, its keys split into existing, closed-only and new, and files touched."""
    products, updates, bound = _all_batches(spark, data_dir)
    return scd2.batch_profile(updates, products, PRODUCT_SPEC, bound)


def merge_replay_check(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Rows that differ between merging batch B once and merging it twice.

    Only products whose key is in batch B, and keyless rows, can differ
    between the two results; every other version passes through both merges
    unchanged, so the comparison runs on that slice alone.
    """
    products = read_products(spark, data_dir).select(*PRODUCT_COLUMNS)
    updates = read_updates(spark, data_dir)
    if batch_id is None:
        batch_id = smallest_batch(updates)
    raw = batch_rows(updates, batch_id)
    bound = broadcast_size(raw)
    keys = raw.select("id").where(F.col("id").isNotNull()).distinct()
    keyed = products.join(F.broadcast(keys) if fits_broadcast(bound) else keys, "id", "left_semi")
    touched = keyed.unionByName(products.where(F.col("id").isNull()))
    checkpoint_root(spark)
    # Both slices are batch-sized and each is read several times: materialize them.
    touched = touched.checkpoint(eager=True)
    first_batch = accepted_updates(raw, touched, PRODUCT_SPEC, bound).checkpoint(eager=True)
    first = scd2.scd2_merge(touched, first_batch, PRODUCT_SPEC, bound).checkpoint(eager=True)
    second_batch = accepted_updates(raw, first, PRODUCT_SPEC, bound)
    second = scd2.scd2_merge(first, second_batch, PRODUCT_SPEC, bound)
    return scd2.multiset_difference(first, second, PRODUCT_COLUMNS)


UPDATE_ASOF_ENRICH_SQL = f"""
WITH {SQL_QUARANTINE}
SELECT s.batch_id, s.id, s.effStartDate AS new_start, s.price AS new_price,
  p.effStartDate AS old_start, p.price AS old_price,
  CAST(s.price - p.price AS DECIMAL(11,2)) AS price_change
FROM accepted s LEFT JOIN products p ON s.id = p.id AND p.effStartDate <= s.effStartDate
  AND (p.effEndDate IS NULL OR s.effStartDate < p.effEndDate)"""


def update_asof_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted update paired with the version valid at its start, and the price change."""
    products, updates, bound = _all_batches(spark, data_dir)
    accepted = scd2.accepted_all(updates, products, PRODUCT_SPEC, bound)
    pairs = asof_versions(accepted, products, "effStartDate", bound=bound)
    return pairs.select(
        "batch_id", "id", F.col("effStartDate").alias("new_start"), F.col("price").alias("new_price"),
        F.col("_v_effStartDate").alias("old_start"), F.col("_v_price").alias("old_price"),
        (F.col("price") - F.col("_v_price")).cast("decimal(11,2)").alias("price_change"))


MERGE_REWRITE_BYTES_SQL = f"""
WITH {SQL_QUARANTINE},
f AS (SELECT *, regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.-]*:/*', '/') AS plain FROM storage_files),
g AS (SELECT *, string_split(substr(plain, length('/warehouse/products/') + 1), '/') AS segs FROM f),
live AS (SELECT segs[-1] AS data_file, size_bytes FROM g
         WHERE starts_with(plain, '/warehouse/products/') AND ends_with(segs[-1], '.parquet')
           AND NOT list_bool_or(list_transform(segs, lambda s: starts_with(s, '_') OR starts_with(s, '.')))
           AND segs[-1] IN (SELECT data_file FROM products)),
cf AS (SELECT DISTINCT a.batch_id, p.data_file FROM accepted a JOIN products p
       ON a.id = p.id AND p.isCurrent AND {sql_changed('a', 'p')}),
per AS (SELECT batch_id, count(*) AS rewrite_files, CAST(sum(size_bytes) AS BIGINT) AS rewrite_bytes
        FROM cf JOIN live USING (data_file) GROUP BY batch_id)
SELECT b.batch_id, coalesce(rewrite_files, 0) AS rewrite_files, coalesce(rewrite_bytes, 0) AS rewrite_bytes,
  (SELECT CAST(sum(size_bytes) AS BIGINT) FROM live) AS live_bytes,
  coalesce(rewrite_bytes, 0) / (SELECT sum(size_bytes) FROM live) AS rewrite_share
FROM (SELECT DISTINCT batch_id FROM product_updates) b LEFT JOIN per USING (batch_id)"""


def merge_rewrite_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the live storage files and bytes a file-rewriting merge would rewrite."""
    from chronodim.operators.layout import rewrite_cost
    from chronodim.sources.tables import read_storage

    products, updates, bound = _all_batches(spark, data_dir)
    accepted = scd2.accepted_all(updates, products, PRODUCT_SPEC, bound)
    hits = scd2.accepted_pairs(accepted, products, PRODUCT_SPEC, bound, only_changed=True)
    changed = hits.select(F.col("_s_batch_id").alias("batch_id"), "data_file")
    return rewrite_cost(changed, updates, read_storage(spark, data_dir), products)
