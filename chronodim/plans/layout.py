"""Jobs about the dimension's storage files and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronodim.functions.draws import product_rows_sql
from chronodim.functions.time import sql_ts
from chronodim.operators import generate, layout
from chronodim.sources.tables import read_products, read_storage

TABLE_FILES_SQL = """
SELECT data_file, count(*) AS rows, count(*) FILTER (WHERE isCurrent) AS current_rows,
  count(DISTINCT id) AS distinct_ids, min(id) AS min_id, max(id) AS max_id,
  count(*) FILTER (WHERE id IS NULL) AS null_ids
FROM products GROUP BY data_file"""


def table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data file: row counts and key range, the unit of update locality."""
    return layout.table_files(read_products(spark, data_dir))


FILE_KEY_RANGES_SQL = """
WITH r AS (SELECT data_file, min(id) AS min_id, max(id) AS max_id FROM products
           WHERE id IS NOT NULL GROUP BY data_file)
SELECT a.data_file, a.min_id, a.max_id, count(b.data_file) AS overlapping_files
FROM r a LEFT JOIN r b
  ON b.data_file <> a.data_file AND b.min_id <= a.max_id AND a.min_id <= b.max_id
GROUP BY ALL"""


def file_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well files are clustered by id: per file, how many other key ranges overlap it."""
    return layout.file_key_ranges(read_products(spark, data_dir))


RANGE_BOUNDARIES_SQL = """
WITH k AS (SELECT id, count(*) AS n FROM products WHERE id IS NOT NULL GROUP BY id),
c AS (SELECT id, n,
        coalesce(sum(n) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
        sum(n) OVER () AS total FROM k)
SELECT CAST(floor(10 * before / total) AS INTEGER) AS range_no, min(id) AS min_id, max(id) AS max_id,
  CAST(sum(n) AS BIGINT) AS rows
FROM c GROUP BY 1"""


def range_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten id ranges of near-equal row counts, never splitting an id."""
    return layout.range_boundaries(read_products(spark, data_dir))


def hash_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and keys per writer bucket when the dimension is scattered over ten buckets by id."""
    return layout.hash_layout(read_products(spark, data_dir))


_SQL_LISTING = """
f AS (SELECT *, regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.-]*:/*', '/') AS plain FROM storage_files),
g AS (SELECT *, string_split(substr(plain, length('/warehouse/products/') + 1), '/') AS segs FROM f),
d AS (SELECT path, size_bytes, modified_at, segs[-1] AS base,
        starts_with(plain, '/warehouse/products/') AND ends_with(segs[-1], '.parquet')
        AND NOT list_bool_or(list_transform(segs, lambda s: starts_with(s, '_') OR starts_with(s, '.')))
        AS is_data FROM g),
c AS (SELECT *, is_data AND base IN (SELECT data_file FROM products) AS is_live FROM d)"""

VACUUM_SUPERSEDED_FILES_SQL = f"""
WITH {_SQL_LISTING}
SELECT path, size_bytes FROM c WHERE is_data AND NOT is_live"""


def vacuum_superseded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files in the listing that no live row uses (retention zero)."""
    return layout.superseded_files(read_storage(spark, data_dir), read_products(spark, data_dir))


STORAGE_USAGE_SUMMARY_SQL = f"""
WITH {_SQL_LISTING},
u AS (SELECT CASE WHEN is_live THEN 'live_data' WHEN is_data THEN 'superseded_data' ELSE 'other' END
        AS file_class, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
        max(modified_at) AS newest FROM c GROUP BY 1)
SELECT k.file_class, coalesce(files, 0) AS files, coalesce(bytes, 0) AS bytes, newest
FROM (VALUES ('live_data'), ('superseded_data'), ('other')) k(file_class)
LEFT JOIN u USING (file_class)"""


def storage_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage split into live data, superseded data and other files."""
    return layout.storage_usage(read_storage(spark, data_dir), read_products(spark, data_dir))


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of small live files (under 1 MB) to rewrite together, each within 4 MB."""
    return layout.compaction_plan(read_storage(spark, data_dir), read_products(spark, data_dir))


# Parameters of the file-targeted batch jobs: a full-size update count for the
# statistics report, and a small default batch for the generator.
STATS_UPDATES = 750_000
STATS_PERCENTS = [5, 25, 30, 100]
TARGET_PERCENT = 30
TARGET_UPDATES = 500
TARGET_INSERTS = 100
TARGET_START_ID = 99_000_001
BATCH_TIME = "2026-07-01T00:00:00+00:00"
TARGETED_SEED = 45

TARGETING_STATS_SQL = f"""
WITH f AS (SELECT count(DISTINCT data_file) AS total_files FROM products),
t AS (SELECT percent, total_files, CAST(floor(total_files * percent / 100) AS BIGINT) AS targeted_files
      FROM (VALUES {", ".join(f"({p})" for p in STATS_PERCENTS)}) v(percent), f)
SELECT CAST(percent AS INTEGER) AS percent, total_files, targeted_files,
  CASE WHEN targeted_files > 0 THEN CAST(ceil({STATS_UPDATES} / targeted_files) AS BIGINT) ELSE 0 END AS quota
FROM t"""


def targeting_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files in total, files targeted and per-file quota for 5, 25, 30 and 100 percent."""
    return generate.targeting_stats(read_products(spark, data_dir), STATS_PERCENTS, STATS_UPDATES)


_SQL_TARGETED = f"""
files AS (SELECT data_file, row_number() OVER (ORDER BY data_file) AS file_no
          FROM (SELECT DISTINCT data_file FROM products)),
tq AS (SELECT CAST(floor(count(*) * {TARGET_PERCENT} / 100) AS BIGINT) AS targeted FROM files),
q AS (SELECT targeted, CASE WHEN targeted > 0 THEN CAST(ceil({TARGET_UPDATES} / targeted) AS BIGINT)
        ELSE 0 END AS quota FROM tq),
names AS (SELECT DISTINCT p.data_file, p.name FROM products p JOIN files f USING (data_file)
          WHERE p.name IS NOT NULL AND f.file_no <= (SELECT targeted FROM q)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY data_file ORDER BY name) AS name_rank FROM names),
best AS (SELECT name, min({{'r': name_rank, 'f': data_file}}) AS b FROM ranked
         WHERE name_rank <= (SELECT quota FROM q) GROUP BY name),
top AS (SELECT name, b.r AS name_rank, b.f AS data_file FROM best ORDER BY b.r, name
        LIMIT {TARGET_UPDATES}),
picked AS (SELECT CAST(regexp_extract(name, '^name_([0-9]+)$', 1) AS BIGINT) AS n,
             CAST(name_rank AS INTEGER) AS name_rank, data_file FROM top
           WHERE regexp_full_match(name, 'name_[0-9]+'))"""

TARGETED_KEYS_SQL = f"WITH {_SQL_TARGETED} SELECT * FROM picked"


def targeted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product numbers a 30 percent file-targeted batch of 500 updates would choose."""
    return generate.targeted_keys(read_products(spark, data_dir), TARGET_PERCENT, TARGET_UPDATES)


GENERATE_TARGETED_BATCH_SQL = f"""
WITH {_SQL_TARGETED},
nums AS (SELECT n FROM picked
         UNION ALL SELECT range AS n FROM range({TARGET_START_ID}, {TARGET_START_ID + TARGET_INSERTS}))
SELECT {product_rows_sql('n', sql_ts(BATCH_TIME), TARGETED_SEED)} FROM nums"""


def generate_targeted_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored batch updating products from 30 percent of the files, plus 100 new products."""
    from chronodim.plans.generated import targeted_batch_job

    return targeted_batch_job(spark, data_dir, TARGET_START_ID, TARGET_PERCENT, TARGET_UPDATES,
                              TARGET_INSERTS, BATCH_TIME, TARGETED_SEED)
