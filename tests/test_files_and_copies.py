"""Key summaries of files, reclustering of overlapping files, and comparison of copies."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronodim.operators import compare_tables, overlap, recluster
from chronodim.plans import analytics, stored
from chronodim.sources.files import Workspace
from chronodim.sources.tables import read_products, read_updates
from chronodim.spec import PRODUCT_COLUMNS
from tests.support import data_dir, spark_rows


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_shared_keys_of_batches_and_files(spark, scratch, scale):
    folder = data_dir(scale)
    found = {(r.batch_id, r.data_file): r.keys_estimate
             for r in analytics.approx_batch_file_keys(spark, folder, scratch).collect()}
    batches, files = {}, {}
    for part, rows, where in (("batch_id", read_updates(spark, folder), batches), ("data_file", read_products(spark, folder), files)):
        for r in rows.where("id is not null").select(part, "id").distinct().collect():
            where.setdefault(r[0], set()).add(r[1])
    wrong = 0
    for b, batch in batches.items():
        for f, file in files.items():
            common, total = len(batch & file), len(batch | file)
            estimate = found.pop((b, f), 0)
            if total < 1000:
                assert estimate == common
            wrong += abs(estimate - common) > 0.05 * (common * total) ** 0.5
    assert not found and wrong <= 0.05 * len(batches) * len(files)


def test_large_overlaps_are_estimated_and_summaries_combined(spark):
    ids = spark.range(400_000).select(F.concat(F.lit("k"), "id").alias("id"), (F.col("id") % 3).alias("part"))
    whole = overlap.key_summaries(ids.withColumn("file", F.lit("f")), "file")
    parts = overlap.key_summaries(ids, "part").withColumn("file", F.lit("f"))
    assert overlap.combined_summaries(parts, "file").select(F.theta_sketch_estimate("keys")).first()[0] == pytest.approx(400_000, rel=0.05)
    batch = overlap.key_summaries(ids.where("part = 1").withColumn("batch", F.lit(1)), "batch")
    row = overlap.shared_keys(batch, whole).first()
    assert abs(row.keys_estimate - 133_333) < 0.05 * (133_333 * 400_000) ** 0.5


def test_only_files_without_a_summary_are_read(spark, scratch):
    ws = Workspace(spark, "test", scratch)
    rows = read_products(spark, data_dir("sf0.001"))
    names = sorted(r[0] for r in rows.select("data_file").distinct().collect())
    analytics.file_summaries(rows.where(F.col("data_file").isin(names[:5])), ws)
    # Rows of files known already are ignored; those of the others are summed up.
    again = analytics.file_summaries(rows.withColumn("id", F.lit("x")), ws)
    single = {r.data_file for r in again.where("first_key = 'x'").collect()}
    assert single == set(names[5:])


def plain_plan(files, most):
    """The rule followed file by file, trying every key."""
    keys = sorted({k for _, _, first, last in files for k in (first, last)})
    keep = []
    for name, _, first, last in sorted(files, key=lambda f: (-f[1], f[0])):
        deepest = max(sum(a <= k <= b for _, a, b in [*keep, (name, first, last)]) for k in keys)
        if deepest < most:
            keep.append((name, first, last))
    return {name for name, *_ in files} - {name for name, *_ in keep}


@pytest.mark.parametrize("most", [2, 4])
def test_files_to_rewrite_follow_the_rule(spark, most):
    draw = random.Random(most)
    files = []
    for i in range(60):
        a, b = sorted(draw.sample(range(1000), 2)) if i % 10 == 0 else (s := draw.randrange(990), s + draw.randrange(1, 10))
        files.append((f"f{i:02d}", draw.randrange(2, 6), f"{a:04d}", f"{b:04d}"))
    rows = [(name, key) for name, n, first, last in files for key in [first, last, *[last] * (n - 2)]]
    rows += [("single", "0500"), ("single", "0500"), ("empty", None)]
    table = spark.createDataFrame(rows, "data_file string, id string")
    assert {r[0] for r in recluster.files_to_rewrite(table, most).collect()} == plain_plan(files, most)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reclustering_keeps_rows_and_lowers_the_overlap(spark, scale):
    folder = data_dir(scale)
    products = read_products(spark, folder)
    out = stored.recluster_overlaps(spark, folder).cache()
    assert Counter(spark_rows(out.select(*PRODUCT_COLUMNS))) == Counter(spark_rows(products.select(*PRODUCT_COLUMNS)))
    ranges = (out.where("kept_file is not null").groupBy("kept_file").agg(F.min("id").alias("a"), F.max("id").alias("b"))
              .where("a < b").collect())
    assert ranges and max(sum(r.a <= k.a <= r.b for r in ranges) for k in ranges) < 4
    whole = products.groupBy("data_file").count().withColumnRenamed("data_file", "kept_file")
    assert out.groupBy("kept_file").count().where("kept_file is not null").exceptAll(whole).isEmpty()
    assert not out.where("kept_file is null").isEmpty()


def test_reclustering_removes_replaced_files_and_then_rests(spark):
    ws = Workspace(spark, "test-recluster")
    table = ws.path("t")
    rows = spark.range(4000).select(F.lpad(F.col("id") / 4, 6, "0").alias("id"), (F.col("id") % 8).alias("data_file"),
                                    F.current_timestamp().alias("effStartDate"))
    rows.write.partitionBy("data_file").parquet(table)
    fresh = stored.recluster(spark, table, ws, 3, max_rows_per_file=1000)
    assert sorted(f.rsplit("=", 1)[-1] for f in ws.files.children(table) if "=" in f) == sorted(["0", "1", fresh])
    assert not [f for f in ws.files.children(ws.root) if "replaced" in f]
    assert spark.read.parquet(table).count() == 4000
    assert stored.recluster(spark, table, ws, 8) is None


ROW = "id string, a int, b string"


@pytest.mark.parametrize("few_rows", [1, 1_000_000])
def test_differences_are_found_in_any_order_of_rows(spark, few_rows):
    draw = random.Random(3)
    source = [(None if i % 50 == 0 else f"k{draw.randrange(900)}", draw.choice([None, 1, 2]), draw.choice([None, "", "x"]))
              for i in range(6000)] + [("hot", 1, "x")] * 2000
    target = source[:]
    for _ in range(5):
        target.remove(draw.choice(target))
        target.append(draw.choice(target))
        i = draw.randrange(len(target))
        target[i] = (target[i][0], 7 if target[i][2] else None, None)
    draw.shuffle(target)
    a, b = spark.createDataFrame(source, ROW).repartition(7), spark.createDataFrame(target, ROW)
    expected = {row: (Counter(source)[row], Counter(target)[row]) for row in (Counter(source) - Counter(target)) + (Counter(target) - Counter(source))}
    assert expected
    assert {tuple(r[:3]): tuple(r[3:]) for r in compare_tables.differences(a, b, "id", few_rows).collect()} == expected
    assert {tuple(r[:3]): tuple(r[:2:-1]) for r in compare_tables.differences(b, a, "id", few_rows).collect()} == expected
    assert compare_tables.differences(a, a.repartition(3), "id", few_rows).isEmpty()


def test_only_ranges_that_differ_are_compared(spark):
    a = spark.range(100_000).select(F.lpad("id", 6, "0").alias("id"), F.lit(1).alias("a"))
    b = a.withColumn("a", F.when(F.col("id") == "050000", 2).otherwise(1))
    scope = compare_tables.differing_ranges(a, b, "id", few_rows=100)
    assert 1 <= a.where(scope).count() <= 100
    empty = a.limit(0)
    assert compare_tables.differences(empty, empty, "id").isEmpty()
    assert compare_tables.differences(a, empty, "id").count() == 100_000


def test_ranges_are_not_narrowed_when_reading_again_costs_more(spark, monkeypatch):
    a = spark.range(20_000).select(F.lpad("id", 6, "0").alias("id"), F.lit(1).alias("a"))
    b = a.withColumn("a", F.when(F.col("id").between("005000", "005900"), 2).otherwise(1))
    levels, bounds = [], compare_tables.range_bounds
    monkeypatch.setattr(compare_tables, "FEW_ROWS", 10)
    monkeypatch.setattr(compare_tables, "range_bounds", lambda *given: levels.append(1) or bounds(*given))
    assert compare_tables.differences(a, b, "id").count() == 2 * 901
    assert len(levels) == 1
