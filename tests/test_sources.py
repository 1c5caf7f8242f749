"""Readers, file provenance, views and schema checks."""

import pytest
from pyspark.sql import functions as F

from chronodim.plans import history
from chronodim.sources import tables
from chronodim.sources.files import Workspace
from chronodim.sources.tables import (read_products, register_views, require_schema, schema_mismatches,
                                      with_data_file)
from chronodim.spec import PRODUCT_COLUMNS, PRODUCT_SCHEMA
from tests.support import data_dir


def test_file_provenance(spark):
    ws = Workspace(spark, "test-provenance")
    read_products(spark, data_dir("sf0.001")).select(*PRODUCT_COLUMNS).repartition(3).write.parquet(ws.path("t"))
    tagged = with_data_file(spark.read.parquet(ws.path("t")))
    files = {p.rsplit("/", 1)[-1] for p in ws.files.data_files(ws.path("t"))}
    assert {r[0] for r in tagged.select("data_file").distinct().collect()} == files


def test_views(spark):
    register_views(spark, data_dir("sf0.001"))
    n = spark.sql("SELECT count(*) FROM products WHERE isCurrent").first()[0]
    assert n == read_products(spark, data_dir("sf0.001")).where(F.col("isCurrent")).count()


def test_schema_checks(spark):
    products = read_products(spark, data_dir("sf0.001")).select(*PRODUCT_COLUMNS)
    require_schema(products, PRODUCT_SCHEMA, "products")
    renamed = products.withColumnRenamed("brand", "Brand2")
    assert schema_mismatches(renamed.schema, PRODUCT_SCHEMA)
    with pytest.raises(ValueError):
        require_schema(products.withColumn("price", F.col("price").cast("double")), PRODUCT_SCHEMA, "x")


def test_incomplete_folder_is_written_anew(spark):
    from chronodim.plans.stored import write_table
    from chronodim.sources.files import Workspace
    ws = Workspace(spark, "test-publish")
    final = ws.path("deep", "down", "table")
    spark.range(3).write.parquet(ws.path("other"))
    ws.files.mkdirs(ws.path("deep", "down"))
    ws.files.mkdirs(final)
    ws.files.rename(ws.files.data_files(ws.path("other"))[0], final + "/part-0.parquet")
    write_table(ws, spark.range(10), final)
    assert spark.read.parquet(final).count() == 10
    write_table(ws, spark.range(99), final)
    assert spark.read.parquet(final).count() == 10


def test_dimension_as_of_a_time_from_sql(spark):
    folder = data_dir("sf0.001")
    tables.register_functions(spark, folder)
    found = spark.sql("SELECT id, price FROM products_as_of(TIMESTAMP '2025-01-01 00:00:00') WHERE color = 'red'")
    expected = history.snapshot_as_of(spark, folder, "2025-01-01T00:00:00Z").where("color = 'red'").select("id", "price")
    assert found.count() and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    plan = found._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    assert "IsNotNull(color)" in pushed and "LessThanOrEqual(effStartDate" in pushed and "description" not in plan
