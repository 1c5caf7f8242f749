"""Physical plans: what reaches the Parquet scan, and what is shuffled."""

import re

from pyspark.sql import functions as F

from chronodim.operators.keys import fits_broadcast, table_size
from chronodim.plans import history, merge
from chronodim.sources.tables import read_updates
from tests.support import data_dir

SHUFFLES = ("Exchange hashpartitioning", "Exchange rangepartitioning", "ShuffleQueryStage",
            "Exchange SinglePartition")


def plan_lines(df):
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", line) for line in plan.splitlines()]


def depth(line):
    return len(line) - len(line.lstrip(" :|+-"))


def below(lines, i):
    """Lines of the subtree rooted at line ``i``."""
    out, base = [], depth(lines[i])
    for line in lines[i + 1:]:
        if depth(line) <= base:
            break
        out.append(line)
    return out


def test_broadcast_merge_never_shuffles_dimension_rows(spark):
    lines = plan_lines(merge.scd2_merge(spark, data_dir("sf0.001")))
    text = "\n".join(lines)
    assert "BroadcastHashJoin" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    for i, line in enumerate(lines):
        if any(s in line for s in SHUFFLES):
            sub = "\n".join(below(lines, i))
            assert "products.parquet" not in sub or "FileScan parquet [id]" in sub, sub
            assert "FileScan parquet [id,name" not in sub, sub


def test_few_rows_with_long_texts_are_not_broadcast(spark):
    batch = read_updates(spark, data_dir("sf0.001"))
    rows, size = table_size(batch)
    long_rows, long_size = table_size(batch.withColumn("description", F.repeat(F.lit("x"), 1_000_000)))
    assert rows == long_rows == batch.count()
    assert fits_broadcast(size) and not fits_broadcast(long_size) and not fits_broadcast(None)


def test_key_lookup_reads_only_the_key_column(spark):
    text = "\n".join(plan_lines(merge.scd2_new_keys(spark, data_dir("sf0.001"))))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "products.parquet" in line]
    assert scans and all("FileScan parquet [id]" in s for s in scans)


def test_filters_and_columns_reach_the_scan(spark):
    text = "\n".join(plan_lines(history.current_snapshot(spark, data_dir("sf0.001"))))
    assert "PushedFilters: [IsNotNull(isCurrent), EqualTo(isCurrent,true)]" in text
    counts = "\n".join(plan_lines(history.version_counts(spark, data_dir("sf0.001"))))
    scan = [line for line in counts.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan and "name" not in scan.split("ReadSchema")[0].split("]")[0]


def test_shuffle_merge_shuffles_only_current_rows(spark):
    from chronodim.operators import scd2
    from chronodim.operators.batches import accepted_updates
    from chronodim.sources.tables import read_products, read_updates
    from chronodim.spec import PRODUCT_SPEC

    folder = data_dir("sf0.001")
    products = read_products(spark, folder)
    batch = accepted_updates(read_updates(spark, folder).where("batch_id = 1"), products, PRODUCT_SPEC)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        # Small test tables would otherwise be broadcast by the optimizer.
        for k in keys:
            spark.conf.set(k, "-1")
        lines = plan_lines(scd2.scd2_merge(products, batch, PRODUCT_SPEC, bound=None))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    full_scans_shuffled = 0
    for i, line in enumerate(lines):
        if any(s in line for s in SHUFFLES):
            for inner in below(lines, i):
                if "FileScan parquet [id,name" in inner and "products.parquet" in inner:
                    full_scans_shuffled += 1
                    assert "EqualTo(isCurrent,true)" in inner, inner
    assert full_scans_shuffled >= 1


def test_bucketed_merge_shuffles_only_the_batch(spark):
    from chronodim.operators.batches import accepted_updates
    from chronodim.plans import stored
    from chronodim.sources.files import Workspace
    from chronodim.sources.tables import read_products
    from chronodim.spec import PRODUCT_SPEC

    folder = data_dir("sf0.001")
    products = read_products(spark, folder)
    batch = accepted_updates(read_updates(spark, folder).where("batch_id = 1"), products, PRODUCT_SPEC)
    merge_into = stored.bucketed_merge(products, Workspace(spark, "test-bucketed"), buckets=16)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        lines = plan_lines(merge_into(spark.createDataFrame(batch.collect(), batch.schema)))
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    text = "\n".join(lines)
    assert text.count("Bucketed: true") >= 2 and "SortMergeJoin" in text
    for i, line in enumerate(lines):
        if any(s in line for s in SHUFFLES):
            assert "bucketed_" not in "\n".join(below(lines, i)), line
