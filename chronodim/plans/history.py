"""Jobs over the dimension's version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronodim.functions.time import sql_ts, ts_lit
from chronodim.operators import history as ops
from chronodim.plans.common import PRODUCT_COLS_SQL, TRACKED, sql_names
from chronodim.sources.tables import read_products

# Default instants of the point-in-time jobs (UTC).
AS_OF = "2025-01-01T00:00:00+00:00"
DIFF_FROM = "2025-01-01T00:00:00+00:00"
DIFF_TO = "2026-01-01T00:00:00+00:00"
ROLLBACK_TO = "2026-01-01T00:00:00+00:00"

_TRACKED_SQL = ", ".join(TRACKED)


def _valid_sql(at: str) -> str:
    return (f"(effStartDate IS NOT NULL AND effStartDate <= {at} "
            f"AND (effEndDate IS NULL OR effEndDate > {at}))")


CURRENT_SNAPSHOT_SQL = f"SELECT {PRODUCT_COLS_SQL} FROM products WHERE isCurrent"


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every product, as most consumers read it."""
    return ops.current_rows(read_products(spark, data_dir))


SNAPSHOT_AS_OF_SQL = f"SELECT {PRODUCT_COLS_SQL} FROM products WHERE {_valid_sql(sql_ts(AS_OF))}"


def snapshot_as_of(spark: SparkSession, data_dir: str, at: str = AS_OF) -> DataFrame:
    """The dimension as it was valid at one past instant."""
    return ops.snapshot_as_of(read_products(spark, data_dir), ts_lit(at))


SNAPSHOT_DIFF_SQL = f"""
WITH a AS (SELECT DISTINCT id, {_TRACKED_SQL} FROM products
           WHERE id IS NOT NULL AND {_valid_sql(sql_ts(DIFF_FROM))}),
b AS (SELECT DISTINCT id, {_TRACKED_SQL} FROM products
      WHERE id IS NOT NULL AND {_valid_sql(sql_ts(DIFF_TO))}),
d AS (SELECT id FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
      UNION SELECT id FROM (SELECT * FROM b EXCEPT SELECT * FROM a))
SELECT id, CASE WHEN id NOT IN (SELECT id FROM a) THEN 'added'
                WHEN id NOT IN (SELECT id FROM b) THEN 'removed' ELSE 'changed' END AS status
FROM d"""


def snapshot_diff(spark: SparkSession, data_dir: str, first: str = DIFF_FROM,
                  second: str = DIFF_TO) -> DataFrame:
    """Products added, removed or changed between two instants."""
    return ops.snapshot_diff(read_products(spark, data_dir), ts_lit(first), ts_lit(second))


ROLLBACK_TO_TIME_SQL = f"""
SELECT id, {_TRACKED_SQL},
  CASE WHEN effStartDate IS NOT NULL AND effEndDate > {sql_ts(ROLLBACK_TO)} THEN true
       ELSE isCurrent END AS isCurrent,
  effStartDate,
  CASE WHEN effStartDate IS NOT NULL AND effEndDate > {sql_ts(ROLLBACK_TO)} THEN NULL
       ELSE effEndDate END AS effEndDate
FROM products WHERE effStartDate IS NULL OR effStartDate <= {sql_ts(ROLLBACK_TO)}"""


def rolled_back(spark: SparkSession, data_dir: str, at: str = ROLLBACK_TO) -> DataFrame:
    """The dimension restored to the state right after ``at`` (not stored)."""
    return ops.rollback(read_products(spark, data_dir), ts_lit(at))


VERSION_COUNTS_SQL = """
SELECT id, count(*) AS versions, count(*) FILTER (WHERE isCurrent) AS current_rows,
  count(*) FILTER (WHERE effEndDate IS NULL) AS open_rows,
  min(effStartDate) AS first_start, max(effStartDate) AS last_start
FROM products WHERE id IS NOT NULL GROUP BY id"""


def version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: versions, current and open rows, first and last start."""
    return ops.version_counts(read_products(spark, data_dir))


MULTIPLE_CURRENT_KEYS_SQL = f"""
SELECT id, count(*) AS current_rows,
  count(DISTINCT ({PRODUCT_COLS_SQL})) AS distinct_current
FROM products WHERE id IS NOT NULL AND isCurrent GROUP BY id HAVING count(*) >= 2"""


def multiple_current_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more than one current row."""
    return ops.multiple_current_keys(read_products(spark, data_dir))


CLOSED_ONLY_KEYS_SQL = """
SELECT id, count(*) AS versions, max(effEndDate) AS last_end
FROM products WHERE id IS NOT NULL GROUP BY id
HAVING count(*) FILTER (WHERE isCurrent) = 0"""


def closed_only_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose versions are all closed."""
    return ops.closed_only_keys(read_products(spark, data_dir))


_NEXT_SQL = """
nx AS (SELECT b.*, CASE WHEN b.id IS NOT NULL AND b.effStartDate IS NOT NULL THEN
         (SELECT min(p.effStartDate) FROM products p
          WHERE p.id = b.id AND p.effStartDate > b.effStartDate) END AS nxt
       FROM (SELECT id, effStartDate, effEndDate, isCurrent FROM products) b)"""

INTERVAL_AUDIT_SQL = f"""
WITH {_NEXT_SQL}
SELECT id, effStartDate, effEndDate, isCurrent, 'null_start' AS problem FROM nx WHERE effStartDate IS NULL
UNION ALL SELECT id, effStartDate, effEndDate, isCurrent, 'inverted' FROM nx WHERE effEndDate < effStartDate
UNION ALL SELECT id, effStartDate, effEndDate, isCurrent, 'empty' FROM nx WHERE effEndDate = effStartDate
UNION ALL SELECT id, effStartDate, effEndDate, isCurrent, 'open_not_current' FROM nx
  WHERE effEndDate IS NULL AND isCurrent IS DISTINCT FROM true
UNION ALL SELECT id, effStartDate, effEndDate, isCurrent, 'closed_but_current' FROM nx
  WHERE effEndDate IS NOT NULL AND isCurrent
UNION ALL SELECT id, effStartDate, effEndDate, isCurrent, 'gap' FROM nx
  WHERE effEndDate IS NOT NULL AND nxt IS NOT NULL AND effEndDate < nxt
UNION ALL SELECT id, effStartDate, effEndDate, isCurrent, 'overlap' FROM nx
  WHERE nxt IS NOT NULL AND (effEndDate IS NULL OR effEndDate > nxt)"""


def interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity problems of every version: gaps, overlaps, inverted or empty intervals, flags."""
    return ops.interval_audit(read_products(spark, data_dir))


REBUILD_VALIDITY_SQL = f"""
WITH d AS (SELECT DISTINCT id, {_TRACKED_SQL}, effStartDate FROM products
           WHERE id IS NOT NULL AND effStartDate IS NOT NULL),
n AS (SELECT d.*, (SELECT min(q.effStartDate) FROM d q
                   WHERE q.id = d.id AND q.effStartDate > d.effStartDate) AS nxt FROM d)
SELECT id, {_TRACKED_SQL}, nxt IS NULL AS isCurrent, effStartDate, nxt AS effEndDate FROM n
UNION ALL
SELECT {PRODUCT_COLS_SQL} FROM products WHERE id IS NULL OR effStartDate IS NULL"""


def rebuild_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with end times and current flags recomputed from start order."""
    return ops.rebuild_validity(read_products(spark, data_dir))


_PAIRS_SQL = f"""
r AS (SELECT DISTINCT {PRODUCT_COLS_SQL} FROM products WHERE id IS NOT NULL AND effStartDate IS NOT NULL),
pv AS (SELECT r.*, (SELECT max(q.effStartDate) FROM r q
                    WHERE q.id = r.id AND q.effStartDate < r.effStartDate) AS prev_start FROM r),
pairs AS (SELECT pv.*, q.price AS p_price,
  {sql_names({c: f"pv.{c} IS DISTINCT FROM q.{c}" for c in TRACKED})} AS changed_columns
  FROM pv JOIN r q ON q.id = pv.id AND q.effStartDate = pv.prev_start)"""

ATTRIBUTE_CHANGE_LOG_SQL = f"""
WITH {_PAIRS_SQL}
SELECT id, effStartDate, prev_start, changed_columns FROM pairs"""


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every version, the tracked attributes that changed since the previous version."""
    return ops.attribute_change_log(read_products(spark, data_dir))


CHANGES_PER_MONTH_SQL = f"""
WITH {_PAIRS_SQL}
SELECT CAST(date_trunc('month', timezone('UTC', effStartDate)) AS DATE) AS month,
  column_name, count(*) AS changes
FROM (SELECT effStartDate, unnest(changed_columns) AS column_name FROM pairs)
GROUP BY ALL"""


def changes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month and tracked column, how many new versions changed it."""
    return ops.changes_per_month(read_products(spark, data_dir))


PRICE_CHANGE_DISTRIBUTION_SQL = f"""
WITH {_PAIRS_SQL}
SELECT category, CAST(floor((price - p_price) / 10.0) * 10 AS DECIMAL(11,2)) AS bucket_low,
  count(*) AS versions
FROM pairs WHERE price IS NOT NULL AND p_price IS NOT NULL AND price <> p_price
GROUP BY ALL"""


def price_change_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How large price changes between consecutive versions are, by category."""
    return ops.price_change_distribution(read_products(spark, data_dir))


PRICE_HISTORY_STATS_SQL = f"""
WITH r AS (SELECT DISTINCT {PRODUCT_COLS_SQL} FROM products WHERE id IS NOT NULL),
w AS (SELECT *, price IS NOT NULL AND effStartDate IS NOT NULL AND effEndDate IS NOT NULL
             AND effEndDate > effStartDate AS counted,
        (epoch_us(effEndDate) - epoch_us(effStartDate)) / 1000000.0 AS secs FROM r)
SELECT id, min(price) AS min_price, max(price) AS max_price, count(price) AS priced_versions,
  sum(CASE WHEN counted THEN CAST(price AS DOUBLE) * secs END)
    / sum(CASE WHEN counted THEN secs END) AS weighted_price
FROM w GROUP BY id"""


def price_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: price range, priced versions and time-weighted price."""
    return ops.price_history_stats(read_products(spark, data_dir))


HISTORY_COMPACTION_SQL = f"""
WITH r AS (SELECT DISTINCT {PRODUCT_COLS_SQL} FROM products),
bad AS (SELECT id FROM r WHERE id IS NOT NULL GROUP BY id
        HAVING count(*) FILTER (WHERE effStartDate IS NULL) > 0
            OR count(*) <> count(DISTINCT effStartDate)),
c AS (SELECT * FROM r WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM bad)),
l AS (SELECT c.*, {", ".join(f"lag({t}) OVER w AS p_{t}" for t in TRACKED)},
        lag(effEndDate) OVER w AS p_end, row_number() OVER w AS rn
      FROM c WINDOW w AS (PARTITION BY id ORDER BY effStartDate)),
m AS (SELECT *, CASE WHEN rn > 1 AND {" AND ".join(f"{t} IS NOT DISTINCT FROM p_{t}" for t in TRACKED)}
                     AND effStartDate = p_end THEN 0 ELSE 1 END AS brk FROM l),
g AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY effStartDate
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM m),
runs AS (SELECT id, grp, {", ".join(f"any_value({t}) AS {t}" for t in TRACKED)},
           min(effStartDate) AS effStartDate,
           max_by({{'e': effEndDate, 'c': isCurrent}}, effStartDate) AS last
         FROM g GROUP BY id, grp)
SELECT id, {_TRACKED_SQL}, last.c AS isCurrent, effStartDate, last.e AS effEndDate FROM runs
UNION ALL
SELECT * FROM r WHERE id IS NULL OR id IN (SELECT id FROM bad)"""


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with consecutive identical versions merged into one."""
    return ops.history_compaction(read_products(spark, data_dir))


INTERVAL_REPAIR_PLAN_SQL = f"""
WITH rebuilt AS ({REBUILD_VALIDITY_SQL}),
current_rows AS (SELECT {PRODUCT_COLS_SQL} FROM products)
SELECT 'only_first' AS side, * FROM (SELECT * FROM current_rows EXCEPT ALL SELECT * FROM rebuilt)
UNION ALL
SELECT 'only_second', * FROM (SELECT * FROM rebuilt EXCEPT ALL SELECT * FROM current_rows)"""


def interval_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows rebuild_validity would replace (``only_first``) and their replacements (``only_second``)."""
    from chronodim.operators.scd2 import multiset_difference
    from chronodim.spec import PRODUCT_COLUMNS

    products = read_products(spark, data_dir).select(*PRODUCT_COLUMNS)
    return multiset_difference(products, ops.rebuild_validity(products), PRODUCT_COLUMNS)
