"""The merge's rules, one case at a time, on hand-built rows.

Rows are ``(id, brand, weight, isCurrent, start, end)`` with brand and
weight tracked.  T0 < T1 < T2.
"""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from chronodim.operators import scd2
from chronodim.spec import Scd2Spec
from tests.support import spark_rows

SPEC = Scd2Spec(tracked=("brand", "weight"))
SCHEMA = "id string, brand string, weight int, isCurrent boolean, effStartDate timestamp, effEndDate timestamp"
T0, T1, T2 = (datetime(2024, m, 1, tzinfo=timezone.utc) for m in (1, 2, 3))


def open_(key, brand, weight, start):
    return (key, brand, weight, True, start, None)


def closed(key, brand, weight, start, end):
    return (key, brand, weight, False, start, end)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def run(spark, target, batch):
    out = scd2.scd2_merge(frame(spark, target), frame(spark, batch), SPEC, bound=len(batch))
    return sorted(spark_rows(out), key=repr)


def expect(spark, rows):
    return sorted(spark_rows(frame(spark, rows)), key=repr)


CASES = {
    "M1 new key inserted": ([], [open_("A", "x", 1, T1)], [open_("A", "x", 1, T1)]),
    "M2 change closes and inserts": (
        [open_("A", "x", 1, T0)], [open_("A", "x", 2, T1)],
        [closed("A", "x", 1, T0, T1), open_("A", "x", 2, T1)]),
    "M3 equal row changes nothing": ([open_("A", "x", 1, T0)], [open_("A", "x", 1, T1)],
                                     [open_("A", "x", 1, T0)]),
    "M4 absent key kept": ([open_("A", "x", 1, T0)], [open_("B", "y", 1, T1)],
                           [open_("A", "x", 1, T0), open_("B", "y", 1, T1)]),
    "M5 only current compared": (
        [closed("A", "x", 1, T0, T1), open_("A", "x", 2, T1)], [open_("A", "x", 1, T2)],
        [closed("A", "x", 1, T0, T1), closed("A", "x", 2, T1, T2), open_("A", "x", 1, T2)]),
    "M6 closed-only key drops the row": ([closed("A", "x", 1, T0, T1)], [open_("A", "x", 2, T2)],
                                         [closed("A", "x", 1, T0, T1)]),
    "M7 differences to or from NULL ignored": (
        [open_("A", None, 1, T0), open_("B", "x", 1, T0)],
        [open_("A", "x", 1, T1), open_("B", None, 1, T1)],
        [open_("A", None, 1, T0), open_("B", "x", 1, T0)]),
    "M8 NULL plus a real difference": (
        [open_("A", None, 1, T0)], [open_("A", "x", 2, T1)],
        [closed("A", None, 1, T0, T1), open_("A", "x", 2, T1)]),
    "M9 NULL key inserted again": ([open_(None, "x", 1, T0)], [open_(None, "x", 1, T1)],
                                   [open_(None, "x", 1, T0), open_(None, "x", 1, T1)]),
    "M11 repeated new key all inserted": (
        [], [open_("A", "x", 2, T1), open_("A", "x", 3, T1)],
        [open_("A", "x", 2, T1), open_("A", "x", 3, T1)]),
    "M12 mixed start times end at the earliest": (
        [open_("A", "x", 1, T0), open_("B", "x", 1, T0)],
        [open_("A", "x", 2, T1), open_("B", "x", 2, T2)],
        [closed("A", "x", 1, T0, T1), closed("B", "x", 1, T0, T1),
         open_("A", "x", 2, T1), open_("B", "x", 2, T2)]),
    "M13 empty batch": ([open_("A", "x", 1, T0)], [], [open_("A", "x", 1, T0)]),
    "M15 late batch gives an inverted interval": (
        [open_("A", "x", 1, T1)], [open_("A", "x", 2, T0)],
        [closed("A", "x", 1, T1, T0), open_("A", "x", 2, T0)]),
    "M16 arrives closed, stored as given": (
        [open_("A", "x", 1, T0)], [closed("A", "x", 2, T1, T2)],
        [closed("A", "x", 1, T0, T1), closed("A", "x", 2, T1, T2)]),
    "M17 several current rows": (
        [open_("A", "x", 1, T0), open_("A", "x", 2, T0)], [open_("A", "x", 3, T1)],
        [closed("A", "x", 1, T0, T1), closed("A", "x", 2, T0, T1),
         open_("A", "x", 3, T1), open_("A", "x", 3, T1)]),
}


@pytest.mark.parametrize("case", list(CASES))
def test_case(spark, case):
    target, batch, expected = CASES[case]
    assert run(spark, target, batch) == expect(spark, expected)


def test_repeated_key_in_target_is_rejected(spark):
    with pytest.raises(scd2.BatchRejected):
        run(spark, [open_("A", "x", 1, T0)], [open_("A", "x", 2, T1), open_("A", "x", 3, T1)])


def test_null_start_is_rejected(spark):
    with pytest.raises(scd2.BatchRejected):
        run(spark, [open_("A", "x", 1, T0)], [open_("A", "x", 2, None)])


def test_replay_changes_nothing(spark):
    target = [open_("A", "x", 1, T0)]
    batch = [open_("A", "x", 2, T1)]
    once = scd2.scd2_merge(frame(spark, target), frame(spark, batch), SPEC, bound=1)
    twice = scd2.scd2_merge(once, frame(spark, batch), SPEC, bound=1)
    assert sorted(spark_rows(twice), key=repr) == sorted(spark_rows(once), key=repr)


@pytest.mark.parametrize("column", ["brand", "weight"])
def test_each_tracked_column_is_a_change(spark, column):
    new = open_("A", "y" if column == "brand" else "x", 5 if column == "weight" else 1, T1)
    out = run(spark, [open_("A", "x", 1, T0)], [new])
    assert len(out) == 2


def test_broadcast_and_shuffle_plans_agree(spark):
    target = [open_(f"K{i}", "x", i % 3, T0) for i in range(50)]
    batch = [open_(f"K{i}", "x", (i + 1) % 3, T1) for i in range(0, 80, 2)]
    small = scd2.scd2_merge(frame(spark, target), frame(spark, batch), SPEC, bound=len(batch))
    large = scd2.scd2_merge(frame(spark, target), frame(spark, batch), SPEC, bound=None)
    assert sorted(spark_rows(small), key=repr) == sorted(spark_rows(large), key=repr)


def test_broadcast_plan_does_not_shuffle_the_target(spark):
    target = frame(spark, [open_(f"K{i}", "x", 1, T0) for i in range(20)])
    batch = frame(spark, [open_("K1", "y", 1, T1)])
    plan = scd2.scd2_merge(target, batch, SPEC, bound=1)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_change_set_applies_to_the_merge(spark):
    target = frame(spark, [open_("A", "x", 1, T0), open_("B", "x", 1, T0), closed("C", "x", 1, T0, T1)])
    batch = frame(spark, [open_("A", "x", 2, T1), open_("D", "y", 1, T1), open_("C", "z", 1, T1)])
    changes = scd2.scd2_changes(target, batch, SPEC, bound=3)
    closes = changes.where(F.col("action") == "close").drop("action")
    inserts = changes.where(F.col("action") != "close").drop("action")
    kept = target.join(closes.select("id"), "id", "left_anti")
    applied = kept.unionByName(closes).unionByName(inserts)
    merged = scd2.scd2_merge(target, batch, SPEC, bound=3)
    assert sorted(spark_rows(applied), key=repr) == sorted(spark_rows(merged), key=repr)


def test_result_does_not_depend_on_partitioning(spark):
    from chronodim.operators.batches import accepted_updates
    from chronodim.sources.tables import read_products, read_updates
    from chronodim.spec import PRODUCT_COLUMNS, PRODUCT_SPEC
    from tests.support import data_dir

    folder = data_dir("odd")
    products = read_products(spark, folder).select(*PRODUCT_COLUMNS)
    batch = read_updates(spark, folder).where(F.col("batch_id") == 1)
    results = []
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts, splits in ((3, 1), (17, 5)):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            target = products.repartition(splits)
            accepted = accepted_updates(batch.repartition(splits), target, PRODUCT_SPEC)
            for bound in (None, 10_000):
                merged = scd2.scd2_merge(target, accepted, PRODUCT_SPEC, bound=bound)
                results.append(sorted(spark_rows(merged), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert all(r == results[0] for r in results[1:])
