"""Point-in-time lookups against a search through all versions."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest

from chronodim.operators import lookup, ordered, prices
from chronodim.operators.lookup import version_at
from chronodim.plans import sales, stored
from chronodim.sources.tables import read_products, read_table
from tests.support import assert_same_rows, data_dir, spark_rows

DAY = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _day(n):
    return None if n is None else DAY + timedelta(days=n)


def _expected(rows, versions):
    out = []
    for number, key, at in rows:
        valid = [v for v in versions if None not in (key, at, v[0], v[1]) and v[0] == key and v[1] <= at
                 and (v[2] is None or v[2] > at)]
        best = max(valid, key=lambda v: (v[1], v[3] is not None, v[3] or ""), default=None)
        out.append((number, key, _day(at), _day(best and best[1]), best and best[3]))
    return out


@pytest.mark.parametrize("target_rows", [20, 1_000_000])
def test_overlaps_gaps_and_ties(spark, target_rows):
    """Nested, inverted, open and repeated versions; small chunks cut every key."""
    draw = random.Random(4)
    any_of = lambda *values: draw.choice(values)
    versions = []
    for _ in range(300):
        start = draw.randint(0, 60)
        end = any_of(None, start, start - 3, start + 2, start + draw.randint(1, 50), start + 5)
        versions.append((any_of("a", "a", "b", "c", None), any_of(start, start, start, start, None), end,
                         any_of("red", "blue", None)))
    rows = [(i, any_of("a", "a", "b", "c", "unknown", None), any_of(None, *range(-2, 70))) for i in range(400)]
    history = spark.createDataFrame([(k, _day(s), _day(e), c) for k, s, e, c in versions],
                                    "id string, effStartDate timestamp, effEndDate timestamp, color string")
    asked = spark.createDataFrame([(i, k, _day(a)) for i, k, a in rows], "number long, product string, at timestamp")
    expected = spark.createDataFrame(_expected(rows, versions),
                                     "number long, product string, at timestamp, version_start timestamp, color string")
    found = version_at(asked, history, "product", "at", ["color"], target_rows=target_rows)
    assert found.columns == ["number", "product", "at", "version_start", "color"]
    assert sorted(spark_rows(found)) == sorted(spark_rows(expected))


def test_empty_tables(spark):
    history = spark.createDataFrame([], "id string, effStartDate timestamp, effEndDate timestamp, color string")
    asked = spark.createDataFrame([(1, "a", DAY)], "number long, product string, at timestamp")
    assert version_at(asked, history, "product", "at", ["color"]).select("number", "color").collect() == [(1, None)]
    assert version_at(asked.limit(0), history, "product", "at", ["color"]).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corrections_match_two_lookups(spark, scale, scratch):
    """The restated dimension is taken from its own job, and both lookups are done in SQL."""
    folder = data_dir(scale)
    stored.scd2_apply_backdated(spark, folder).coalesce(1).write.parquet(f"{scratch}/restated")
    sql = sales.SALES_CORRECTIONS_SQL.strip().removeprefix("WITH")
    out = sales.sales_corrections(spark, folder)
    assert_same_rows(out, f"WITH restated AS (FROM '{scratch}/restated/*.parquet'), {sql}", folder)
    assert not out.isEmpty()
    # The first lookup is stored, not repeated each time that the second reads its rows.
    assert out._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_responses_of_a_hot_product_do_not_depend_on_chunks(spark):
    folder = data_dir("sf0.001")
    products, facts = read_products(spark, folder), read_table(spark, folder, "product_sales").distinct()
    whole, cut = [prices.change_response(products, facts, target_rows=n).collect() for n in (10**6, 50)]
    assert sorted(map(str, whole)) == sorted(map(str, cut))


def test_versions_are_not_turned_into_python_values():
    """Python has no time as late as this start, and the sale comes a batch after its version."""
    late = pa.array([{"color": "red", "version_start": 1 << 60}, None], pa.struct([("color", pa.string()), ("version_start", pa.int64())]))
    late = late.cast(pa.struct([("color", pa.string()), ("version_start", pa.timestamp("us", "UTC"))]))
    rows = pa.record_batch({"_turn": [1, 2], ordered.ORDER: [5, 6], "_end": [9, None], "_version": late})
    first, second = lookup._answers(iter([rows.slice(0, 1), rows.slice(1)]))
    assert len(first) == 0 and second.column("_version").equals(late.slice(0, 1))
