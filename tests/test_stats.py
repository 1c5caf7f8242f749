"""Approximate statistics against exact answers, and the propensity model's held-out ranking."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from chronodim.operators import propensity, stats
from chronodim.sources.tables import read_products, read_updates
from tests.support import data_dir


def test_distinct_estimates_within_five_percent(spark):
    folder = data_dir("sf0.01")
    products, updates = read_products(spark, folder), read_updates(spark, folder)
    out = {(r["scope"], r["batch_id"]): r for r in stats.approx_distinct_keys(updates, products).collect()}
    exact = {("product_updates", r[0]): r[1] for r in
             updates.groupBy("batch_id").agg(F.count_distinct("id")).collect()}
    exact[("products", None)] = products.select(F.count_distinct("id")).first()[0]
    assert set(out) == set(exact)
    for scope, true in exact.items():
        est = out[scope]["estimate"]
        if true < 1000:
            assert est == true
        assert abs(est - true) <= 0.05 * true
    assert out[("products", None)]["exact_rows"] == products.count()


def test_quantile_ranks_within_bounds(spark):
    products = read_products(spark, data_dir("sf0.01"))
    out = stats.approx_price_quantiles(products).collect()
    prices = {}
    for r in products.where(F.col("isCurrent") & F.col("price").isNotNull()).select("category", "price").collect():
        prices.setdefault(r["category"], []).append(r["price"])
    for r in out:
        values = sorted(prices[r["category"]])
        n = len(values)
        assert r["n"] == n
        below = sum(1 for v in values if v < r["price_q"])
        upto = sum(1 for v in values if v <= r["price_q"])
        target = r["q"] * n
        slack = 0.01 * n + 1
        assert below - slack <= target <= upto + slack


def test_hot_keys(spark):
    products = read_products(spark, data_dir("odd"))
    out = {r["id"]: r for r in stats.approx_hot_keys(products).collect()}
    keyed = products.where(F.col("id").isNotNull())
    total = keyed.count()
    counts = {r[0]: r[1] for r in keyed.groupBy("id").count().collect()}
    for key, n in counts.items():
        if n >= 0.01 * total:
            assert key in out and out[key]["rows"] == n
    for key, r in out.items():
        assert counts[key] == r["rows"] and r["rows"] >= 0.005 * total
        assert abs(r["share"] - r["rows"] / total) < 1e-12


def test_sampled_change_rate_is_close(spark, monkeypatch):
    folder = data_dir("sf0.01")
    products, updates = read_products(spark, folder), read_updates(spark, folder)
    exact = {r["batch_id"]: r["rate_estimate"] for r in stats.approx_change_rate(updates, products).collect()}
    monkeypatch.setattr(stats, "EXACT_RATE_BELOW", 10)
    monkeypatch.setattr(stats, "SAMPLE_PER_BATCH", 600)
    sampled = {r["batch_id"]: r["rate_estimate"] for r in stats.approx_change_rate(updates, products).collect()}
    assert set(sampled) == set(exact)
    for b, rate in exact.items():
        assert abs(sampled[b] - rate) < 0.08


def test_propensity_ranks_frequent_changers_higher(spark):
    # Made-up histories: keys that changed often before are the ones that change next.
    rng = random.Random(1)
    base = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows, labels = [], []
    for i in range(400):
        busy = i % 2 == 0
        versions = rng.randint(6, 12) if busy else rng.randint(1, 3)
        for v in range(versions):
            start = base + timedelta(days=30 * v + rng.randint(0, 5))
            current = v == versions - 1
            rows.append((f"K{i}", f"{10 + v}.00", current, start))
        if busy and rng.random() < 0.8 or (not busy and rng.random() < 0.1):
            labels.append((f"K{i}", 1.0))
    history = spark.createDataFrame(rows, "id string, price string, isCurrent boolean, effStartDate timestamp") \
        .withColumn("price", F.col("price").cast("decimal(10,2)"))
    features = propensity.history_features(history)
    scored, auc = propensity.fit_and_score(features, spark.createDataFrame(labels, "id string, label double"))
    assert auc is not None and auc > 0.75
    assert scored.count() == 400


def test_hot_key_of_identical_rows_is_found(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") % 20 == 0, "hot").otherwise(F.col("id").cast("string")).alias("id"))
    found = stats.approx_hot_keys(rows).collect()
    assert [(r["id"], r["rows"]) for r in found] == [("hot", 2000)]
    assert stats.approx_hot_keys(rows.limit(0)).count() == 0
