"""Jobs that read facts with the dimension's history: sales by the version valid when sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.config import checkpoint_root
from chronodim.functions.time import utc_month
from chronodim.operators import lookup, prices
from chronodim.operators.batches import WHITE_SPACE
from chronodim.plans.stored import scd2_apply_backdated, write_table
from chronodim.sources.files import Workspace
from chronodim.sources.tables import SALES, read_products, read_table, read_updates

# Values that decide between versions with the same start, in this order.
RANKED = ["price", "brand", "category"]
SALE_COLUMNS = ["sale_id", "product_id", "sold_at", "quantity"]

_RANKED_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in RANKED)

_LOOKUP_SQL = f"""
numbered AS (SELECT *, row_number() OVER () AS n FROM sales),
looked_up AS (
  SELECT s.*, v.effStartDate AS version_start, v.brand, v.category, v.price
  FROM numbered s LEFT JOIN products v
    ON v.id = s.product_id AND v.effStartDate <= s.sold_at AND (v.effEndDate IS NULL OR v.effEndDate > s.sold_at)
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY v.effStartDate DESC NULLS LAST, {_RANKED_SQL}) = 1)"""

POINT_IN_TIME_LOOKUP_SQL = f"""
WITH sales AS (SELECT * FROM product_sales), {_LOOKUP_SQL}
SELECT sale_id, product_id, sold_at, quantity, version_start, brand, category, price FROM looked_up"""


def _with_versions(sales: DataFrame, products: DataFrame) -> DataFrame:
    return lookup.version_at(sales.select(*SALE_COLUMNS), products, "product_id", "sold_at", RANKED)


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with the version of its product that was valid when it was sold."""
    return (_with_versions(read_table(spark, data_dir, SALES), read_products(spark, data_dir))
            .select(*SALE_COLUMNS, "version_start", "brand", "category", "price"))


CATEGORY_SALES_RESTATED_SQL = f"""
WITH sales AS (SELECT DISTINCT * FROM product_sales), {_LOOKUP_SQL},
today AS (SELECT id, category FROM products WHERE isCurrent AND id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY effStartDate DESC NULLS LAST, {_RANKED_SQL}) = 1),
sold AS (SELECT date_trunc('month', sold_at)::DATE AS month, l.category AS category_then, t.category AS category_now,
                quantity * price AS amount
         FROM looked_up l LEFT JOIN today t ON t.id = l.product_id
         WHERE version_start IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL),
sides AS (SELECT month, category_then AS category, amount AS sold_then, 0 AS sold_now FROM sold
          UNION ALL SELECT month, category_now, 0, amount FROM sold)
SELECT month, category, sum(sold_then)::DECIMAL(31, 2) AS sold_then, sum(sold_now)::DECIMAL(31, 2) AS sold_now
FROM sides GROUP BY month, category"""


def category_sales_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales by the category that products had when sold, and by the one they have today.

    Repeated sales get the same version, so they are dropped after the lookup, which reads its
    rows more than once.  Amounts are summed by product before they meet the current
    categories, so a product with very many sales joins as a few rows.
    """
    products = read_products(spark, data_dir)
    sold = (_with_versions(read_table(spark, data_dir, SALES), products)
            .where("version_start IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL")
            .select(*SALE_COLUMNS, "price", "category").distinct()
            .groupBy(utc_month(F.col("sold_at")).alias("month"), "product_id", F.col("category").alias("then"))
            .agg(F.sum(F.col("quantity") * F.col("price")).alias("amount")))
    today = lookup.latest_current(products, RANKED).select(F.col("id").alias("product_id"), F.col("category").alias("now"))
    none = F.lit(0).cast(sold.schema["amount"].dataType)
    sides = F.array(F.struct(F.col("then").alias("category"), F.col("amount").alias("sold_then"), none.alias("sold_now")),
                    F.struct(F.col("now").alias("category"), none.alias("sold_then"), F.col("amount").alias("sold_now")))
    return (sold.join(today, "product_id", "left").select("month", F.inline(sides)).groupBy("month", "category")
            .agg(*[F.sum(c).cast("decimal(31,2)").alias(c) for c in ("sold_then", "sold_now")]))


# Over two dimensions: ``products``, and ``restated`` after the updates were applied.
SALES_CORRECTIONS_SQL = f"""
WITH sales AS (SELECT DISTINCT * FROM product_sales),
old AS (WITH {_LOOKUP_SQL} SELECT * FROM looked_up),
new AS (WITH {_LOOKUP_SQL.replace("products v", "restated v")} SELECT * FROM looked_up)
SELECT old.sale_id, old.product_id, old.sold_at, old.quantity, old.category AS old_category, new.category AS new_category,
  old.price AS old_price, new.price AS new_price,
  CAST(old.quantity * (coalesce(new.price, 0) - coalesce(old.price, 0)) AS DECIMAL(22, 2)) AS correction
FROM old JOIN new ON new.sale_id = old.sale_id AND new.product_id IS NOT DISTINCT FROM old.product_id
  AND new.sold_at IS NOT DISTINCT FROM old.sold_at AND new.quantity IS NOT DISTINCT FROM old.quantity
WHERE new.category IS DISTINCT FROM old.category OR new.price IS DISTINCT FROM old.price"""


def sales_corrections(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Sales whose category or price changes when all waiting updates, late ones included, are applied.

    Only sales and versions of products that got a new version are looked at.  A lookup reads its
    rows several times, so what the second one reads of the first is stored.  The new dimension is stored under ``output``.
    """
    ws = Workspace(spark, "corrections", output)
    restated = scd2_apply_backdated(spark, data_dir, ws.root)
    checkpoint_root(spark)
    touched = spark.read.parquet(ws.path("inserted")).select("id").distinct()
    of_touched = lambda versions: versions.join(touched, "id", "left_semi")
    sales = (read_table(spark, data_dir, SALES).select(*SALE_COLUMNS)
             .join(touched.withColumnRenamed("id", "product_id"), "product_id", "left_semi").distinct().checkpoint())
    old = (_with_versions(sales, of_touched(read_products(spark, data_dir)))
           .select(*SALE_COLUMNS, F.col("category").alias("old_category"), F.col("price").alias("old_price")).checkpoint())
    both = lookup.version_at(old, of_touched(restated), "product_id", "sold_at", RANKED)
    worth = lambda price: F.coalesce(price, F.lit(0).cast("decimal(10,2)"))
    correction = F.col("quantity") * (worth(F.col("price")) - worth(F.col("old_price")))
    return (both.where(~(F.col("category").eqNullSafe(F.col("old_category")) & F.col("price").eqNullSafe(F.col("old_price"))))
            .select(*SALE_COLUMNS, "old_category", F.col("category").alias("new_category"), "old_price",
                    F.col("price").alias("new_price"), correction.cast("decimal(22,2)").alias("correction")))


def _plain_sql(text: str) -> str:
    return f"lower(regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'))"


UNMATCHED_SALES_SQL = f"""
WITH sales AS (SELECT DISTINCT * FROM product_sales), {_LOOKUP_SQL},
known AS (SELECT id, min(effStartDate) AS first_start, max(effStartDate) AS last_start FROM products WHERE id IS NOT NULL GROUP BY id),
spelled AS (SELECT {_plain_sql('id')} AS plain, min(id) AS meant FROM known GROUP BY ALL)
SELECT sale_id, product_id, sold_at, quantity,
  CASE WHEN product_id IS NULL THEN 'no_product' WHEN sold_at IS NULL THEN 'no_time'
       WHEN k.id IS NULL AND meant IS NOT NULL THEN 'misspelled'
       WHEN k.id IS NULL AND product_id IN (SELECT id FROM product_updates WHERE id IS NOT NULL) THEN 'awaiting_update'
       WHEN k.id IS NULL THEN 'unknown'
       WHEN first_start IS NULL OR first_start > sold_at THEN 'before_first'
       WHEN last_start > sold_at THEN 'gap' ELSE 'after_last' END AS reason,
  CASE WHEN product_id IS NOT NULL AND sold_at IS NOT NULL AND k.id IS NULL THEN meant END AS suggested_id
FROM looked_up l LEFT JOIN known k ON k.id = product_id LEFT JOIN spelled ON plain = {_plain_sql('product_id')}
WHERE version_start IS NULL"""


def unmatched_sales(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Sales that fit no version of any product, with the reason, kept as a side table under ``output``.

    What is known about a product id is found once for each id, not for each sale.
    """
    products, updates = read_products(spark, data_dir), read_updates(spark, data_dir)
    sales = read_table(spark, data_dir, SALES).select(*SALE_COLUMNS).distinct()
    ws = Workspace(spark, "unmatched", output)
    unmatched = spark.read.parquet(write_table(
        ws, _with_versions(sales, products).where("version_start IS NULL").select(*SALE_COLUMNS), ws.path("unmatched")))
    plain = lambda c: F.lower(F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", ""))
    known = (products.where("id IS NOT NULL").groupBy("id")
             .agg(F.min("effStartDate").alias("first_start"), F.max("effStartDate").alias("last_start")))
    asked = unmatched.where("product_id IS NOT NULL").select("product_id").distinct().withColumn("plain", plain("product_id"))
    meant = known.groupBy(plain("id").alias("plain")).agg(F.min("id").alias("meant"))
    waiting = updates.select(F.col("id").alias("product_id")).distinct().withColumn("waiting", F.lit(True))
    told = (asked.join(known.withColumnRenamed("id", "product_id").withColumn("known", F.lit(True)), "product_id", "left")
            .join(meant, "plain", "left").join(waiting, "product_id", "left").drop("plain"))
    reason = (F.when(F.col("product_id").isNull(), "no_product").when(F.col("sold_at").isNull(), "no_time")
              .when(F.col("known").isNull(), F.when(F.col("meant").isNotNull(), "misspelled")
                    .when(F.col("waiting"), "awaiting_update").otherwise("unknown"))
              .when(F.coalesce(F.col("first_start") > F.col("sold_at"), F.lit(True)), "before_first")
              .when(F.col("last_start") > F.col("sold_at"), "gap").otherwise("after_last"))
    found = (unmatched.join(told, "product_id", "left").withColumn("reason", reason)
             .select(*SALE_COLUMNS, "reason", F.when(F.col("reason") == "misspelled", F.col("meant")).alias("suggested_id")))
    return spark.read.parquet(write_table(ws, found, ws.path("unmatched_sales")))


PRICE_CHANGE_RESPONSE_SQL = """
WITH dated AS (SELECT id, effStartDate AS since, max(price) AS price FROM products
               WHERE id IS NOT NULL AND effStartDate IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
told AS (SELECT *, lag(price) OVER (PARTITION BY id ORDER BY since) AS old_price FROM dated),
periods AS (SELECT *, lag(since) OVER w AS before_at, lead(since) OVER w AS next_at FROM told
            WHERE old_price IS NULL OR old_price <> price WINDOW w AS (PARTITION BY id ORDER BY since)),
changes AS (SELECT *, greatest(before_at, since - INTERVAL 720 HOUR) AS opens, least(coalesce(next_at, since + INTERVAL 720 HOUR), since + INTERVAL 720 HOUR) AS ends
            FROM periods WHERE before_at IS NOT NULL),
sales AS (SELECT DISTINCT * FROM product_sales),
joined AS (SELECT c.*, s.sold_at, s.quantity FROM changes c
           LEFT JOIN sales s ON s.product_id = c.id AND s.sold_at >= c.opens AND s.sold_at < c.ends)
SELECT id, since AS changed_at, old_price, price AS new_price,
  (epoch_us(since) - epoch_us(opens)) // 1000000 AS seconds_before, (epoch_us(ends) - epoch_us(since)) // 1000000 AS seconds_after,
  CAST(coalesce(sum(quantity) FILTER (sold_at < since), 0) AS BIGINT) AS units_before,
  CAST(coalesce(sum(quantity) FILTER (sold_at >= since), 0) AS BIGINT) AS units_after
FROM joined GROUP BY id, since, old_price, price, opens, ends"""


def price_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold in the month before and after each price change."""
    sales = read_table(spark, data_dir, SALES).select(*SALE_COLUMNS).distinct()
    return prices.change_response(read_products(spark, data_dir), sales)


INDEX_FROM, INDEX_TO = "2024-02-01", "2026-07-01"

CATEGORY_PRICE_INDEX_SQL = f"""
WITH months AS (SELECT CAST(m AS DATE) AS month, make_timestamptz(epoch_us(m)) AS instant
                FROM generate_series(TIMESTAMP '{INDEX_FROM}', TIMESTAMP '{INDEX_TO}', INTERVAL 1 MONTH) g(m)),
offers AS (SELECT month, id, price, category FROM months JOIN products
             ON effStartDate <= instant AND (effEndDate IS NULL OR effEndDate > instant) WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY effStartDate DESC, {_RANKED_SQL}) = 1),
matched AS (SELECT a.month, lower(regexp_replace(a.category, '{WHITE_SPACE}', '', 'g')) AS category, count(*) AS matched,
                   avg(ln(CAST(a.price AS DOUBLE) / CAST(b.price AS DOUBLE))) AS change
            FROM offers a JOIN offers b ON b.id = a.id AND b.month + INTERVAL 1 MONTH = a.month
            WHERE a.price > 0 AND b.price > 0 AND a.category IS NOT NULL GROUP BY ALL),
grid AS (SELECT month, category FROM months, (SELECT DISTINCT category FROM matched))
SELECT month, category, coalesce(matched, 0) AS matched,
  100 * exp(sum(coalesce(change, 0)) OVER (PARTITION BY category ORDER BY month)) AS price_index
FROM grid LEFT JOIN matched USING (month, category)"""


def category_price_index(spark: SparkSession, data_dir: str, first: str = INDEX_FROM, last: str = INDEX_TO) -> DataFrame:
    """The price level of each category month by month, chained over the products on offer in successive months."""
    return prices.price_index(read_products(spark, data_dir), first, last)
