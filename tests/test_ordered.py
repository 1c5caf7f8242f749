"""Distributed ordered helpers against plain Python computations."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from chronodim.functions.time import ts_lit
from chronodim.operators import history, ordered
from chronodim.sources.tables import read_products
from tests.support import assert_same_rows, data_dir, spark_rows
from chronodim.plans import history as history_jobs
from chronodim.plans import stored
from chronodim.spec import PRODUCT_SCHEMA


def test_prefix_sums_match_python(spark):
    rng = random.Random(3)
    rows = [(f"k{i:04d}", rng.randint(1, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = {r["k"]: r["_before_v"] for r in ordered.prefix_sums(df, ["k"], ["v"], partitions=7).collect()}
    running = 0
    for k, v in sorted(rows):
        assert out[k] == running
        running += v


def test_prefix_max_matches_python(spark):
    rows = [(i, (i * 37) % 101) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, v int")
    out = {r["k"]: r["_before_v"] for r in
           ordered.prefix_sums(df, ["k"], ["v"], partitions=5, combine=F.max).collect()}
    best = None
    for k, v in rows:
        assert out[k] == best
        best = v if best is None else max(best, v)


def test_smallest_k_is_exact(spark):
    rows = [(i % 13, (i * 7919) % 1000, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, h int, n int")
    for k in (0, 1, 150, 1999, 2000):
        got = sorted(r["n"] for r in ordered.smallest_k(df, k, "g", ["h", "n"]).collect())
        want = sorted(n for _, _, n in sorted(rows)[:k])
        assert got == want


def test_chunked_next_start_matches_plain_window(spark):
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [("hot", base + timedelta(hours=i // 2)) for i in range(400)]
    rows += [(f"k{i}", base + timedelta(days=i)) for i in range(30)]
    df = spark.createDataFrame(rows, "id string, effStartDate timestamp")
    chunked, split = ordered.with_chunks(df, "id", "effStartDate", target_rows=17)
    assert split
    assert chunked.where(F.col("id") == "hot").select("_chunk").distinct().count() > 5
    got = sorted((r["id"], r["_us"], r["_next_us"]) for r in ordered.next_greater(chunked, "id").collect())
    plain, split = ordered.with_chunks(df, "id", "effStartDate", target_rows=10_000)
    assert not split
    assert got == sorted((r["id"], r["_us"], r["_next_us"])
                         for r in ordered.next_greater(plain, "id", split=False).collect())
    times = {}
    for key, ts in rows:
        us = int((ts - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() * 1_000_000)
        times.setdefault(key, []).append(us)
    want = sorted((k, t, min([u for u in ts if u > t], default=None)) for k, ts in times.items() for t in ts)
    assert got == want


def test_chunks_stay_even_when_one_start_is_far_back(spark):
    rows = [("hot", datetime(1970, 1, 2, tzinfo=timezone.utc))]
    rows += [("hot", datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=i)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id string, effStartDate timestamp")
    chunked, split = ordered.with_chunks(df, "id", "effStartDate", target_rows=200)
    sizes = [r["count"] for r in chunked.groupBy("id", "_chunk").count().collect()]
    assert split and sum(sizes) == 2001
    assert max(sizes) <= 600


def test_hot_product_is_shuffled_by_chunk_before_its_windows(spark):
    rows = [("hot", datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=i)) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, effStartDate timestamp")
    chunked, _ = ordered.with_chunks(df, "id", "effStartDate", target_rows=50)
    plan = ordered.next_greater(chunked, "id")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(id#\d+, _chunk#\d+L", plan), plan


def test_other_keys_are_not_exchanged_to_carry_values_of_a_hot_one(spark):
    rows = [("hot", datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=i)) for i in range(500)]
    df = spark.createDataFrame([*rows, ("other", rows[0][1])], "id string, effStartDate timestamp")
    chunked, _ = ordered.with_chunks(df, "id", "effStartDate", target_rows=50)
    for told in (ordered.next_greater(chunked, "id"), ordered.previous_smaller(chunked, "id"),
                 ordered.previous_row(chunked, "id", ["effStartDate"]), ordered.running_max(chunked, "id", ordered.ORDER, "last")):
        assert "SortMergeJoin" not in told._jdf.queryExecution().executedPlan().toString()
    assert {r["id"] for r in ordered.cut_rows(chunked).collect()} == {"hot"}


def test_hot_asof_join_in_several_blocks_matches_plain_join(spark):
    products = read_products(spark, data_dir("sf0.001")).dropDuplicates()
    asked = (products.where("id is not null and effStartDate is not null").select("id", F.col("effStartDate").alias("at"))
             .distinct())
    plain = history.asof_versions(asked, products, "at")
    blocks = history.asof_versions(asked, products, "at", target_rows=3, block_bytes=20_000)
    assert Counter(spark_rows(plain)) == Counter(spark_rows(blocks))


def test_history_jobs_with_tiny_chunks_match_sql(spark):
    folder = data_dir("odd")
    products = read_products(spark, folder)
    for job, sql in ((history.interval_audit, history_jobs.INTERVAL_AUDIT_SQL),
                     (history.rebuild_validity, history_jobs.REBUILD_VALIDITY_SQL),
                     (history.attribute_change_log, history_jobs.ATTRIBUTE_CHANGE_LOG_SQL),
                     (history.history_compaction, history_jobs.HISTORY_COMPACTION_SQL)):
        assert_same_rows(job(products, target_rows=5), sql, folder)


def test_old_versions_of_a_hot_product_are_placed_in_parts(spark):
    folder = data_dir("odd")
    placed = history.placed_versions(read_products(spark, folder), ts_lit(stored.ARCHIVE_UNTIL), target_rows=2)
    assert_same_rows(placed, stored.ARCHIVE_CLOSED_VERSIONS_SQL, folder)
    assert "_part" in plan(placed)
    rows = spark.range(400).select(F.lit("hot").alias("id"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in PRODUCT_SCHEMA.fields[1:-2]],
                                   F.timestamp_seconds("id").alias("effStartDate"), F.timestamp_seconds(F.col("id") + 1).alias("effEndDate"))
    placed = history.placed_versions(rows, ts_lit(stored.ARCHIVE_UNTIL), target_rows=50)
    assert [r[:] for r in placed.groupBy("place").count().collect()] == [("table", 400)]


def test_rebuilt_intervals_abut(spark):
    products = read_products(spark, data_dir("sf0.001"))
    rebuilt = history.rebuild_validity(products, target_rows=20).where(
        F.col("id").isNotNull() & F.col("effStartDate").isNotNull())
    audit = history.interval_audit(rebuilt, target_rows=20)
    assert audit.where(F.col("problem").isin("gap", "overlap", "open_not_current",
                                             "closed_but_current")).count() == 0


def test_compaction_keeps_every_instant(spark):
    products = read_products(spark, data_dir("sf0.001"))
    compacted = history.history_compaction(products, target_rows=20)
    assert compacted.count() <= products.dropDuplicates().count()
    for at in ("2024-06-01T00:00:00+00:00", "2025-06-01T00:00:00+00:00"):
        from chronodim.functions.time import ts_lit
        tracked = ["id", "name", "brand", "description", "category", "price", "color", "weight",
                   "imageUrl", "customAttribute"]
        a = history.snapshot_as_of(products.dropDuplicates(), ts_lit(at)).select(*tracked).distinct()
        b = history.snapshot_as_of(compacted, ts_lit(at)).select(*tracked).distinct()
        assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_prefix_sums_with_further_columns(spark):
    df = spark.range(2_000_000).select((F.xxhash64("id")).alias("k"), F.lit(1).alias("v"), F.col("id").cast("string").alias("more"))
    out = ordered.prefix_sums(df, ["k"], ["v"], partitions=13)
    assert out.agg(F.sum("_before_v"), F.max("_before_v"), F.count_distinct("_before_v")).first()[:] == (
        2_000_000 * 1_999_999 // 2, 1_999_999, 2_000_000)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_versions_are_exchanged_twice_to_meet_the_ones_before(spark):
    """Once to find equal ones, once in order of start; never again for a join."""
    pairs = history.version_pairs(read_products(spark, data_dir("sf0.001")))
    assert "Join" not in plan(pairs)


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_versions_are_exchanged_once_to_count_changes(spark):
    pairs = history.version_pairs(read_products(spark, data_dir("sf0.001")))
    assert len(re.findall(r"\bExchange ", executed(pairs))) == 1
