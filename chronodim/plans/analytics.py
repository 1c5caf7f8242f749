"""Statistical and approximate reports over the dimension and its batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.functions.draws import BRANDS, CATEGORIES
from chronodim.operators import clustering, overlap, propensity, scd2, stats
from chronodim.plans.common import SQL_QUARANTINE, broadcast_size, sql_changed
from chronodim.plans.merge import load_batch
from chronodim.sources.files import Workspace
from chronodim.sources.tables import read_products, read_updates
from chronodim.spec import PRODUCT_COLUMNS, PRODUCT_SPEC

# The generator draws r uniformly from 0..9 and takes brand r mod 4 and
# category r mod 7 from the same draw.
DRAWS = range(10)


def generator_pairs() -> list[tuple[str, str]]:
    """The brand and category pairs one shared draw can produce (ten of them)."""
    return sorted({(BRANDS[r % len(BRANDS)], CATEGORIES[r % len(CATEGORIES)]) for r in DRAWS})


def generator_shares() -> list[tuple[str, str, float]]:
    """(column, value, expected share) implied by the generator rule."""
    out = []
    for column, labels in (("brand", BRANDS), ("category", CATEGORIES)):
        for i, label in enumerate(labels):
            hits = sum(1 for r in DRAWS if r % len(labels) == i)
            out.append((column, label, hits / len(DRAWS)))
    return out


BRAND_CATEGORY_PAIRS_SQL = f"""
WITH allowed AS (SELECT * FROM (VALUES {", ".join(f"('{b}', '{c}')" for b, c in generator_pairs())})
                 t(b, c))
SELECT brand, category, count(*) AS rows,
  EXISTS (SELECT 1 FROM allowed WHERE b = brand AND c = category) AS expected
FROM products GROUP BY brand, category"""


def brand_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw brand and category combinations occur, and whether the generator allows them."""
    allowed = spark.createDataFrame(generator_pairs(), "brand string, category string") \
        .withColumn("expected", F.lit(True))
    pairs = read_products(spark, data_dir).groupBy("brand", "category").agg(
        F.count(F.lit(1)).alias("rows"))
    return (pairs.join(F.broadcast(allowed), ["brand", "category"], "left")
            .select("brand", "category", "rows",
                    F.coalesce(F.col("expected"), F.lit(False)).alias("expected")))


GENERATOR_DISTRIBUTION_CHECK_SQL = f"""
WITH expected AS (SELECT * FROM (VALUES {", ".join(f"('{c}', '{v}', {e})" for c, v, e in generator_shares())})
                  t(column_name, value, expected)),
counted AS (SELECT 'brand' AS column_name, brand AS value FROM products
              WHERE brand IN ({", ".join(f"'{b}'" for b in BRANDS)})
            UNION ALL SELECT 'category', category FROM products
              WHERE category IN ({", ".join(f"'{c}'" for c in CATEGORIES)})),
n AS (SELECT column_name, value, count(*) AS rows FROM counted GROUP BY ALL),
t AS (SELECT column_name, count(*) AS total FROM counted GROUP BY ALL)
SELECT e.column_name, e.value, coalesce(n.rows, 0) / t.total AS observed,
  CAST(e.expected AS DOUBLE) AS expected
FROM expected e LEFT JOIN n USING (column_name, value) LEFT JOIN t USING (column_name)"""


def generator_distribution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed brand and category shares against the shares the generator rule implies."""
    products = read_products(spark, data_dir)
    expected = spark.createDataFrame(generator_shares(), "column_name string, value string, expected double")
    counted = (products.where(F.col("brand").isin(*BRANDS))
               .select(F.lit("brand").alias("column_name"), F.col("brand").alias("value"))
               .unionByName(products.where(F.col("category").isin(*CATEGORIES))
                            .select(F.lit("category").alias("column_name"),
                                    F.col("category").alias("value"))))
    per_value = counted.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_rows"))
    totals = counted.groupBy("column_name").agg(F.count(F.lit(1)).alias("_total"))
    return (expected.join(per_value, ["column_name", "value"], "left")
            .join(totals, "column_name", "left")
            .select("column_name", "value",
                    (F.coalesce(F.col("_rows"), F.lit(0)) / F.col("_total")).alias("observed"),
                    "expected"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct product ids per batch and for the whole dimension."""
    return stats.approx_distinct_keys(read_updates(spark, data_dir), read_products(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of current prices per category."""
    return stats.approx_price_quantiles(read_products(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least 1% of the history, with exact counts and shares."""
    return stats.approx_hot_keys(read_products(spark, data_dir))


APPROX_CHANGE_RATE_SQL = f"""
WITH {SQL_QUARANTINE},
n AS (SELECT batch_id, count(*) AS n FROM accepted GROUP BY batch_id),
ch AS (SELECT batch_id, count(*) AS changers FROM (
         SELECT DISTINCT s.* FROM accepted s JOIN products p
         ON s.id = p.id AND p.isCurrent AND {sql_changed('s', 'p')}) GROUP BY batch_id)
SELECT batch_id, n, coalesce(changers, 0) / n AS rate_estimate
FROM n LEFT JOIN ch USING (batch_id)"""


def approx_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the share of accepted rows that would change a current version."""
    updates = read_updates(spark, data_dir)
    return stats.approx_change_rate(updates, read_products(spark, data_dir), PRODUCT_SPEC,
                                    broadcast_size(updates))


def change_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current product: probability that the next batch changes it, from its history.

    Trained on a hash-chosen 70% of products with the first waiting batch's
    changes as labels; ``held_out`` marks the products kept out of training.
    """
    products, accepted, _, bound = load_batch(spark, data_dir)
    labels = (scd2.changed_rows(products, accepted, PRODUCT_SPEC, bound)
              .select("id").distinct().withColumn("label", F.lit(1.0)))
    scored, _ = propensity.fit_and_score(propensity.history_features(products), labels)
    return scored


def multi_column_clustering(spark: SparkSession, data_dir: str, max_rows_per_file: int = 20_000) -> DataFrame:
    """Rewrite the dimension Z-ordered on (id, category); report each file's value ranges."""
    ws = Workspace(spark, "zorder")
    products = read_products(spark, data_dir).select(*PRODUCT_COLUMNS)
    total = products.count()
    parts = max(1, -(-total // max_rows_per_file))
    table = ws.path("products")
    (clustering.with_zorder(products, "id", "category")
     .repartitionByRange(parts, "_z", "id", "effStartDate").sortWithinPartitions("_z", "id")
     .drop("_z").write.option("maxRecordsPerFile", max_rows_per_file).parquet(table))
    return clustering.file_column_ranges(spark.read.parquet(table), ["id", "category"])


def file_summaries(history: DataFrame, ws: Workspace) -> DataFrame:
    """One summary of the keys of each data file, kept in ``ws``; only files that have none yet are read."""
    folder = ws.path("file_summaries")
    if ws.files.exists(folder):
        known = history.sparkSession.read.parquet(folder).select("data_file")
        history = history.join(F.broadcast(known), "data_file", "left_anti")
    overlap.key_summaries(history, "data_file").write.mode("append").parquet(folder)
    return overlap.combined_summaries(history.sparkSession.read.parquet(folder), "data_file")


def approx_batch_file_keys(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """How many products of each batch every data file holds, estimated from summaries.

    The files' summaries stay in ``output``, so a later batch is planned without reading the dimension.
    """
    files = file_summaries(read_products(spark, data_dir), Workspace(spark, "file-summaries", output))
    return overlap.shared_keys(overlap.key_summaries(read_updates(spark, data_dir), "batch_id"), files)
