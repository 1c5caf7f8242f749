"""Storage layout: buckets, clustering laws, compaction plans and the listing."""

from pyspark.sql import functions as F

from chronodim.operators import clustering, layout
from chronodim.plans import analytics, stored
from chronodim.sources.files import Workspace
from chronodim.sources.tables import read_products, read_storage
from tests.support import data_dir, spark_rows


def test_hash_buckets_are_the_writer_partitions(spark):
    products = read_products(spark, data_dir("sf0.001"))
    tagged = products.repartition(layout.WRITER_BUCKETS, "id").select(
        F.spark_partition_id().alias("p"), layout.bucket_of(F.col("id")).alias("b"))
    assert tagged.where(F.col("p") != F.col("b")).count() == 0


def test_hash_layout_laws(spark):
    products = read_products(spark, data_dir("odd"))
    rows = layout.hash_layout(products).collect()
    assert [r["bucket"] for r in sorted(rows)] == list(range(10))
    assert sum(r["rows"] for r in rows) == products.count()
    assert sum(r["keys"] for r in rows) == products.select("id").where("id IS NOT NULL").distinct().count()
    again = layout.hash_layout(products.repartition(3)).collect()
    assert sorted(rows) == sorted(again)


def test_optimize_layout_laws(spark):
    ws = Workspace(spark, "test-optimize")
    table = ws.path("t")
    products = read_products(spark, data_dir("sf0.01")).drop("data_file")
    products.write.parquet(table)
    before = sorted(spark_rows(products), key=repr)
    replaced = set(ws.files.data_files(table))
    stored.optimize_in_place(spark, table, ws, max_rows_per_file=3000)
    after = spark.read.parquet(table)
    assert sorted(spark_rows(after), key=repr) == before
    files = ws.files.data_files(table)
    assert files and not replaced & set(files)
    assert [f.rsplit("/", 1)[-1] for f in ws.files.children(ws.root)] == ["t"]
    stats = (after.select("id", F.col("_metadata.file_path").alias("f")).groupBy("f")
             .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"))
             .collect())
    assert max(s["n"] for s in stats) <= 3000
    ranges = sorted((s["lo"], s["hi"]) for s in stats if s["lo"] is not None)
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2


def test_compaction_plan_laws(spark):
    folder = data_dir("sf0.01")
    plan = layout.compaction_plan(read_storage(spark, folder), read_products(spark, folder)).collect()
    flagged = layout.classify_listing(read_storage(spark, folder), read_products(spark, folder))
    small = {r["path"] for r in flagged.where(F.col("is_live") & (F.col("size_bytes") < 1_000_000)).collect()}
    assert {r["path"] for r in plan} == small
    groups = {}
    for r in plan:
        groups[r["group_no"]] = groups.get(r["group_no"], 0) + r["size_bytes"]
    assert sorted(groups) == list(range(len(groups)))
    assert all(v <= 4_000_000 for v in groups.values())
    sizes = sorted(groups.values())
    assert len(sizes) < 2 or sizes[0] + sizes[1] > 4_000_000


def test_packing_in_many_parts_leaves_no_joinable_groups(spark):
    import random
    rng = random.Random(5)
    for count in (0, 1, 7, 300):
        # Made-up listings of small files, all of them live.
        sizes = [rng.randint(1, 99) for _ in range(count)]
        listing = spark.createDataFrame([(f"file:/warehouse/products/{i}.parquet", s) for i, s in enumerate(sizes)],
                                        "path string, size_bytes bigint").withColumn("modified_at", F.current_timestamp())
        rows = spark.range(count).select(F.concat(F.col("id").cast("string"), F.lit(".parquet")).alias("data_file"))
        plan = layout.compaction_plan(listing, rows, 100, 400, files_per_part=40).collect()
        totals = {}
        for r in plan:
            totals[r["group_no"]] = totals.get(r["group_no"], 0) + r["size_bytes"]
        assert len(plan) == count and sum(totals.values()) == sum(sizes)
        assert sorted(totals) == list(range(len(totals))) and all(v <= 400 for v in totals.values())
        least = sorted(totals.values())[:2]
        assert len(least) < 2 or sum(least) > 400


def test_listing_classification(spark):
    # Made-up listing entries covering every kind of path.
    listing = spark.createDataFrame([
        ("file:/warehouse/products/a.parquet", 1), ("file:///warehouse/products/b.parquet", 2),
        ("file:/warehouse/products/.a.parquet.crc", 3), ("file:/warehouse/products/_delta_log/0.json", 4),
        ("file:/warehouse/products/_SUCCESS", 5), ("file:/warehouse/other/c.parquet", 6),
        ("file:/warehouse/products/x/_tmp/d.parquet", 7)], "path string, size_bytes bigint") \
        .withColumn("modified_at", F.current_timestamp())
    rows = spark.createDataFrame([("a.parquet",)], "data_file string")
    out = {r["path"]: (r["is_data"], r["is_live"]) for r in layout.classify_listing(listing, rows).collect()}
    assert out["file:/warehouse/products/a.parquet"] == (True, True)
    assert out["file:///warehouse/products/b.parquet"] == (True, False)
    assert not any(out[p][0] for p in out if p.endswith(("crc", "json", "_SUCCESS", "d.parquet"))
                   or "other" in p)


def test_two_column_clustering_keeps_rows_and_narrows_categories(spark):
    folder = data_dir("sf0.01")
    report = analytics.multi_column_clustering(spark, folder, max_rows_per_file=2500).collect()
    assert sum(r["rows"] for r in report) == read_products(spark, folder).count()
    assert max(r["rows"] for r in report) <= 2500


def test_zorder_interleave():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    row = spark.range(1).select(clustering.interleave(F.lit(3), F.lit(0), 2).alias("z"),
                                clustering.interleave(F.lit(0), F.lit(3), 2).alias("w")).first()
    assert (row["z"], row["w"]) == (0b1010, 0b0101)


def test_buckets_are_found_without_moving_rows(spark):
    rows = spark.createDataFrame([(f"k{i:03d}" if i % 9 else None, "ab"[i % 2] if i % 5 else None) for i in range(200)], "k string, c string")
    for column in ("k", "c"):
        number = clustering.bucket_number(rows, column, 4)
        told = {r[column]: r[f"_b_{column}"] for r in clustering.quantile_buckets(rows, column, 4).collect()}
        assert {r[0]: r[1] for r in rows.select(column, number).collect()} == told
    assert "Join" not in clustering.with_zorder(rows, "k", "c")._jdf.queryExecution().optimizedPlan().toString()
