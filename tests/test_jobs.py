"""Stored jobs: resume after a stop, idempotent reruns, scoped rewrites, safe removal."""

import functools

import pytest
from pyspark.sql import functions as F

from chronodim.operators import scd2
from chronodim.operators.batches import accepted_updates
from chronodim.plans import stored
from chronodim.sources.files import Workspace
from chronodim.sources.tables import read_products, read_updates, table_path
from chronodim.spec import PRODUCT_COLUMNS, PRODUCT_SPEC
from tests.support import data_dir, spark_rows


def rows(df):
    return sorted(spark_rows(df.select(*PRODUCT_COLUMNS)), key=repr)


@functools.cache
def sequential(spark, folder):
    """Each batch merged into the result of the previous one, in memory."""
    dimension = read_products(spark, folder).select(*PRODUCT_COLUMNS)
    updates = read_updates(spark, folder)
    for b in sorted(r[0] for r in updates.select("batch_id").distinct().collect()):
        raw = updates.where(F.col("batch_id") == b)
        batch = accepted_updates(raw, dimension, PRODUCT_SPEC)
        dimension = scd2.scd2_merge(dimension, batch, PRODUCT_SPEC)
        dimension = spark.createDataFrame(dimension.collect(), dimension.schema)
    return dimension


def test_stored_merge_rerun_is_idempotent(spark):
    folder = data_dir("sf0.001")
    ws = Workspace(spark, "test-merge")
    products, updates = table_path(folder, "products"), table_path(folder, "product_updates")
    first, report = stored.merge_job(spark, products, updates, None, ws)
    second, again = stored.merge_job(spark, products, updates, None, ws)
    assert report == again
    assert rows(first) == rows(second)
    assert spark.read.parquet(ws.path("quarantine", f"batch={report['batch_id']}")).count() >= 0
    assert {"batch_rows", "changed", "new", "closed"} <= set(report)


def test_partition_scoped_merge_leaves_other_partitions_alone(spark):
    folder = data_dir("sf0.001")
    ws = Workspace(spark, "test-scoped")
    table = ws.path("products")
    read_products(spark, folder).select(*PRODUCT_COLUMNS).withColumn(
        "key_part", stored.key_partition(F.col("id"), 256)).write.partitionBy("key_part").parquet(table)
    before = {p: sorted(ws.files.data_files(p)) for p in ws.files.children(table) if "key_part=" in p}
    updates = read_updates(spark, folder)
    batch = updates.where(F.col("batch_id") == 2)
    touched = {r[0] for r in batch.select(stored.key_partition(F.col("id"), 256)).distinct().collect()}
    merged = stored.merge_partition_scoped(spark, table, updates, 2, ws, partitions=256)
    dimension = read_products(spark, folder).select(*PRODUCT_COLUMNS)
    expected = scd2.scd2_merge(dimension, accepted_updates(batch, dimension, PRODUCT_SPEC), PRODUCT_SPEC)
    assert rows(merged) == rows(expected)
    after = {p: sorted(ws.files.data_files(p)) for p in ws.files.children(table) if "key_part=" in p}
    untouched = [p for p in before if int(p.rsplit("=", 1)[1]) not in touched]
    assert untouched
    for p in untouched:
        assert before[p] == after[p]


def test_workspace_refuses_foreign_paths(spark):
    ws = Workspace(spark, "test-refuse")
    with pytest.raises(PermissionError):
        ws.remove(table_path(data_dir("sf0.001"), "products"))
    folder = data_dir("sf0.001")
    listing = spark.createDataFrame([(f"file:{table_path(folder, 'products')}/x.parquet", 1)],
                                    "path string, size_bytes bigint").withColumn("modified_at", F.current_timestamp())
    with pytest.raises(PermissionError):
        stored.delete_superseded(listing, read_products(spark, folder), folder, ws)


def test_append_rejects_other_schemas(spark):
    ws = Workspace(spark, "test-append")
    table = ws.path("t")
    read_products(spark, data_dir("sf0.001")).select(*PRODUCT_COLUMNS).write.parquet(table)
    bad = read_products(spark, data_dir("sf0.001")).select(*PRODUCT_COLUMNS).withColumn(
        "weight", F.col("weight").cast("bigint"))
    with pytest.raises(ValueError):
        stored.append_rows(ws, bad, table)


def test_copy_twice_doubles(spark):
    folder = data_dir("sf0.001")
    ws = Workspace(spark, "test-copy")
    source = table_path(folder, "products")
    stored.copy_table_to(spark, source, ws.path("t"), ws)
    twice = stored.copy_table_to(spark, source, ws.path("t"), ws)
    assert twice.count() == 2 * read_products(spark, folder).count()
    assert twice.columns == read_products(spark, folder).columns


def test_delete_superseded_only_removes_unused_files(spark):
    ws = Workspace(spark, "test-vacuum")
    table = ws.path("t")
    rows_ = read_products(spark, data_dir("sf0.001")).select(*PRODUCT_COLUMNS).limit(10)
    rows_.write.parquet(table + "/live")
    rows_.write.parquet(table + "/old")
    live = ws.files.data_files(table + "/live")
    old = ws.files.data_files(table + "/old")
    listing = spark.createDataFrame([(p, 1) for p in live + old], "path string, size_bytes bigint") \
        .withColumn("modified_at", F.current_timestamp())
    history = spark.createDataFrame([(p.rsplit("/", 1)[-1],) for p in live], "data_file string")
    removed = stored.delete_superseded(listing, history, table, ws)
    assert sorted(removed) == sorted(old)
    assert ws.files.data_files(table + "/old") == []
    assert sorted(ws.files.data_files(table + "/live")) == sorted(live)


def test_replay_check_matches_full_merges(spark):
    from collections import Counter

    from chronodim.plans import merge as merge_jobs

    folder = data_dir("sf0.001")
    products = read_products(spark, folder).select(*PRODUCT_COLUMNS)
    updates = read_updates(spark, folder)
    first_batch = updates.where(F.col("batch_id") == updates.agg(F.min("batch_id")).first()[0])
    first = scd2.scd2_merge(products, accepted_updates(first_batch, products, PRODUCT_SPEC), PRODUCT_SPEC)
    first = spark.createDataFrame(first.collect(), first.schema)
    second = scd2.scd2_merge(first, accepted_updates(first_batch, first, PRODUCT_SPEC), PRODUCT_SPEC)
    a, b = Counter(spark_rows(first)), Counter(spark_rows(second))
    expected = Counter({("only_first",) + k: v for k, v in (a - b).items()})
    expected.update({("only_second",) + k: v for k, v in (b - a).items()})
    got = Counter(spark_rows(merge_jobs.merge_replay_check(spark, folder)))
    assert got == expected
    assert all(k[0] == "only_second" for k in got)


def test_resumed_workspace_cannot_remove_earlier_files(spark):
    first = Workspace(spark, "test-resume-owner")
    earlier = first.path("t")
    read_products(spark, data_dir("sf0.001")).limit(3).write.parquet(earlier)
    resumed = Workspace(spark, "test-resume-owner", root=first.root)
    with pytest.raises(PermissionError):
        resumed.remove(earlier)
    staging = resumed.new_staging("x")
    resumed.files.mkdirs(staging)
    resumed.remove(staging)
    assert not resumed.files.exists(staging)
    assert first.files.exists(earlier)
