"""Helpers shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.operators.keys import table_size
from chronodim.spec import PRODUCT_COLUMNS, PRODUCT_SPEC, UPDATE_COLUMNS

PRODUCT_COLS_SQL = ", ".join(PRODUCT_COLUMNS)
UPDATE_COLS_SQL = ", ".join(UPDATE_COLUMNS)
TRACKED = list(PRODUCT_SPEC.tracked)


def smallest_batch(updates: DataFrame) -> int | None:
    """The first batch to apply: the smallest ``batch_id`` (one scalar)."""
    return updates.agg(F.min(PRODUCT_SPEC.batch)).first()[0]


def batch_rows(updates: DataFrame, batch_id: int | None = None) -> DataFrame:
    if batch_id is None:
        return updates
    return updates.where(F.col(PRODUCT_SPEC.batch) == F.lit(batch_id))


def broadcast_size(df: DataFrame) -> int:
    """Bytes that ``df`` takes at most when broadcast."""
    return table_size(df)[1]


def sql_changed(new: str, old: str) -> str:
    """SQL: some tracked column non-NULL on both sides and different."""
    return "(" + " OR ".join(f"coalesce({new}.{c} <> {old}.{c}, false)" for c in TRACKED) + ")"


def sql_names(condition_by_column: dict[str, str]) -> str:
    """SQL: list of column names whose condition holds, in order."""
    items = ", ".join(f"CASE WHEN {cond} THEN '{c}' END" for c, cond in condition_by_column.items())
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


# Reference SQL building blocks.  Batch B is the smallest batch id.
SQL_B = "(SELECT min(batch_id) FROM product_updates)"

SQL_QUARANTINE = f"""
q_distinct AS (SELECT DISTINCT {UPDATE_COLS_SQL} FROM product_updates),
q_counted AS (SELECT *, count(*) OVER (PARTITION BY batch_id, id) AS q_n FROM q_distinct),
q_status AS (
  SELECT {UPDATE_COLS_SQL},
    CASE WHEN effStartDate IS NULL THEN 'null_start'
         WHEN id IS NOT NULL AND q_n >= 2
              AND id IN (SELECT id FROM products WHERE id IS NOT NULL) THEN 'repeated_key'
         ELSE 'accepted' END AS status
  FROM q_counted),
accepted AS (SELECT {UPDATE_COLS_SQL} FROM q_status WHERE status = 'accepted')"""
