"""Approximate and statistical summaries of the dimension and its batches.

Sketches are Spark's built-in aggregates: mergeable HyperLogLog sketches for
distinct keys and the Greenwald-Khanna quantile summary behind
``percentile_approx``.  Heavy hitters and change rates are estimated from
samples whose size is fixed in advance, so their cost does not grow with the
dimension beyond one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.operators.batches import ACCEPTED
from chronodim.operators.keys import fits_broadcast, table_size
from chronodim.operators.scd2 import NEW, accepted_pairs, judged_updates
from chronodim.spec import PRODUCT_SPEC, Scd2Spec

# HyperLogLog precision: 2**14 registers, about 0.8% standard error.
HLL_LG_K = 14
# Scopes whose sketch estimate is below this are recounted exactly.
EXACT_BELOW = 2_000


def approx_distinct_keys(updates: DataFrame, history: DataFrame,
                         spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Estimated distinct keys per batch and for the whole dimension, with exact row counts.

    Per-scope HyperLogLog sketches are small and mergeable.  Scopes whose
    estimate is small are recounted exactly, so small counts carry no error.
    """
    key = F.col(spec.key)
    batches = updates.groupBy(spec.batch).agg(
        F.hll_sketch_agg(key, HLL_LG_K).alias("_sketch"), F.count(F.lit(1)).alias("exact_rows"))
    whole = history.agg(F.hll_sketch_agg(key, HLL_LG_K).alias("_sketch"),
                        F.count(F.lit(1)).alias("exact_rows"))
    scopes = (batches.select(F.lit("product_updates").alias("scope"), spec.batch, "_sketch", "exact_rows")
              .unionByName(whole.select(F.lit("products").alias("scope"),
                                        F.lit(None).cast("bigint").alias(spec.batch),
                                        "_sketch", "exact_rows")))
    estimated = scopes.select("scope", spec.batch,
                              F.hll_sketch_estimate("_sketch").alias("_estimate"), "exact_rows")
    # One row per batch: small enough to decide on the driver which scopes to recount.
    small = [(r["scope"], r[spec.batch]) for r in
             estimated.where(F.col("_estimate") < EXACT_BELOW).select("scope", spec.batch).collect()]
    spark = updates.sparkSession
    exact = spark.createDataFrame([], f"scope string, {spec.batch} bigint, _exact bigint")
    small_batches = [b for scope, b in small if scope == "product_updates"]
    if small_batches:
        exact = exact.unionByName(
            updates.where(F.col(spec.batch).isin(small_batches)).groupBy(spec.batch)
            .agg(F.count_distinct(key).alias("_exact"))
            .select(F.lit("product_updates").alias("scope"), spec.batch, "_exact"))
    if ("products", None) in small:
        exact = exact.unionByName(
            history.agg(F.count_distinct(key).alias("_exact"))
            .select(F.lit("products").alias("scope"), F.lit(None).cast("bigint").alias(spec.batch),
                    "_exact"))
    exact = exact.select(F.col("scope").alias("_scope"), F.col(spec.batch).alias("_batch"), "_exact")
    same = (F.col("scope") == F.col("_scope")) & F.col(spec.batch).eqNullSafe(F.col("_batch"))
    return (estimated.join(exact, same, "left")
            .select("scope", spec.batch,
                    F.coalesce(F.col("_exact"), F.col("_estimate")).cast("bigint").alias("estimate"),
                    "exact_rows"))


# Quantiles reported for range planning.
QUANTILES = [0.25, 0.5, 0.75, 0.99]


def approx_price_quantiles(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC, price: str = "price",
                           category: str = "category", accuracy: int = 10_000) -> DataFrame:
    """Approximate price quantiles of current products per category, with exact counts."""
    rows = history.where(F.col(spec.current) & F.col(price).isNotNull())
    per = rows.groupBy(category).agg(
        F.percentile_approx(price, QUANTILES, accuracy).alias("_q"), F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_q").alias("v"))
    return (per.select(category, F.explode(pairs).alias("_p"), "n")
            .select(category, F.col("_p.q").alias("q"),
                    F.col("_p.v").cast("decimal(10,2)").alias("price_q"), "n"))


# Distinct keys the candidate summary keeps counters for; it misses no key whose
# share of the rows is well above the inverse of this number.
TRACKED_KEYS = 10_000


def approx_hot_keys(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC, min_share: float = 0.01,
                    report_share: float = 0.005) -> DataFrame:
    """Keys holding at least ``min_share`` of the keyed rows, with exact counts.

    Candidates come from a frequent-items summary of all rows, merged from
    the tasks' own summaries; their exact counts come from a second pass over
    the key column.  Keys down to ``report_share`` that the summary finds are
    reported too.
    """
    keyed = history.where(F.col(spec.key).isNotNull()).select(spec.key)
    most = 2 * int(1 / min(min_share, report_share))
    total, top = keyed.agg(F.count(F.lit(1)), F.expr(f"approx_top_k(`{spec.key}`, {most}, {TRACKED_KEYS})")).first()
    candidates = [r["item"] for r in top or []]
    counts = (keyed.where(F.col(spec.key).isin(candidates))
              .groupBy(spec.key).agg(F.count(F.lit(1)).alias("rows")))
    return (counts.withColumn("share", F.col("rows") / F.lit(float(total or 1)))
            .where(F.col("share") >= F.lit(report_share)))


# Batches with fewer accepted rows than this get the exact change rate;
# larger ones are sampled down to about SAMPLE_PER_BATCH rows, which keeps the
# 95% error of the estimate below one percentage point.
EXACT_RATE_BELOW = 10_000
SAMPLE_PER_BATCH = 40_000


def approx_change_rate(updates: DataFrame, history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC,
                       bound: int | None = None) -> DataFrame:
    """Per batch: accepted rows and the (estimated) share that change a current version.

    The sampled rows are few, so they are broadcast into the join with the
    current versions and the dimension is never shuffled.
    """
    status = judged_updates(updates, history, spec, bound)
    accepted = status.where(F.col("status") == ACCEPTED).select(*spec.update_columns)
    # One row per batch; the sampling fractions become a literal map, so the
    # sample needs no join back to the batch sizes.
    # Batches without an accepted row count zero.
    sizes = {r[spec.batch]: r["n"] for r in
             status.groupBy(spec.batch).agg(F.count_if(F.col("status") == ACCEPTED).alias("n")).collect()}
    spark = updates.sparkSession
    if not sizes:
        return spark.createDataFrame([], f"{spec.batch} bigint, n bigint, rate_estimate double")
    fractions = {b: 1.0 if n < EXACT_RATE_BELOW else min(1.0, SAMPLE_PER_BATCH / n)
                 for b, n in sizes.items()}
    fraction = F.element_at(F.create_map(*[x for b, f in fractions.items()
                                           for x in (F.lit(b), F.lit(f))]), F.col(spec.batch))
    u = (F.pmod(F.xxhash64(*spec.update_columns), F.lit(1_000_003)) / F.lit(1_000_003.0))
    sampled = accepted.where(u < fraction)
    sample_bound = bound if fits_broadcast(bound) else table_size(sampled)[1]
    hits = accepted_pairs(sampled, history, spec, sample_bound, only_changed=True)
    changers = (hits.select(*[NEW + c for c in spec.update_columns]).distinct()
                .groupBy(F.col(NEW + spec.batch).alias(spec.batch))
                .agg(F.count(F.lit(1)).alias("_changers")))
    drawn = sampled.groupBy(spec.batch).agg(F.count(F.lit(1)).alias("_drawn"))
    counts = spark.createDataFrame(list(sizes.items()), f"{spec.batch} bigint, n bigint")
    return (counts.join(drawn, spec.batch, "left").join(changers, spec.batch, "left")
            .select(spec.batch, "n",
                    (F.coalesce(F.col("_changers"), F.lit(0)) / F.col("_drawn")).alias("rate_estimate")))
