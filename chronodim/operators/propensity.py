"""Which current products are likely to change in the next batch.

Features are computed per product from its version history; the label is
whether the first waiting batch changes the product's current version.  A
logistic regression (Spark MLlib, trained in parallel over the feature rows)
is fitted on a hash-chosen training share of products and scored on all of
them; the held-out share measures how well it ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.spec import PRODUCT_SPEC, Scd2Spec

FEATURES = ["versions", "versions_last_year", "days_since_change", "distinct_prices",
            "price_range", "current_rows"]
DAY_MICROS = 86_400_000_000


def history_features(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC, price: str = "price") -> DataFrame:
    """Per key with a current version: counts and recency of its changes, as doubles."""
    start = F.unix_micros(F.col(spec.start))
    keyed = history.where(F.col(spec.key).isNotNull())
    latest = keyed.agg(F.max(start).alias("_now"))
    per_key = keyed.crossJoin(latest).groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(start > F.col("_now") - F.lit(365 * DAY_MICROS)).alias("versions_last_year"),
        ((F.max("_now") - F.max(start)) / F.lit(float(DAY_MICROS))).alias("days_since_change"),
        F.count_distinct(price).alias("distinct_prices"),
        (F.max(price) - F.min(price)).cast("double").alias("price_range"),
        F.count_if(F.col(spec.current)).alias("current_rows"))
    return (per_key.where(F.col("current_rows") > 0)
            .select(spec.key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                for c in FEATURES]))


def in_training(key: F.Column, share: float = 0.7) -> F.Column:
    """Deterministic split of keys into training and held-out sets."""
    return F.pmod(F.xxhash64(key), F.lit(1000)) < F.lit(int(share * 1000))


def fit_and_score(features: DataFrame, labels: DataFrame, spec: Scd2Spec = PRODUCT_SPEC):
    """(scores per key, held-out area under the ROC curve).

    ``labels`` has the key and ``label`` (1.0 when the product changed).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    data = (features.join(labels, spec.key, "left")
            .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0))))
    logged = data.select(spec.key, "label", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c)
                                               for c in FEATURES])
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_raw").transform(logged)
    scaler = StandardScaler(inputCol="_raw", outputCol="features").fit(assembled)
    train = scaler.transform(assembled).where(in_training(F.col(spec.key)))
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
    # Score with the fitted coefficients as column expressions: no model object
    # travels to the executors, and the scores stay inside whole-stage codegen.
    weights = [float(w) for w in model.coefficients.toArray()]
    scales = [float(d) if d > 0 else 1.0 for d in scaler.std.toArray()]
    margin = F.lit(float(model.intercept))
    # The scaler divides by the standard deviation only (no centring).
    for c, w, sd in zip(FEATURES, weights, scales):
        margin = margin + F.lit(w / sd) * F.col(c)
    scores = logged.select(spec.key, "label", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("propensity"))
    held_out = scores.where(~in_training(F.col(spec.key)))
    auc = None
    if held_out.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="propensity", metricName="areaUnderROC") \
            .evaluate(held_out)
    scored = (data.join(scores.drop("label"), spec.key)
              .select(spec.key, "propensity", "label", *FEATURES,
                      (~in_training(F.col(spec.key))).alias("held_out")))
    return scored, auc
