"""Jobs started as commands, on tables that earlier runs made."""

import pytest
from pyspark.sql import functions as F

from chronodim import jobs
from chronodim.operators import scd2
from chronodim.operators.scd2 import BatchRejected
from chronodim.sources.files import Workspace
from chronodim.spec import PRODUCT_COLUMNS
from tests.support import spark_rows


def rows(df):
    return sorted(spark_rows(df.select(*PRODUCT_COLUMNS)), key=repr)


def test_generate_optimize_and_merge_in_place(spark, scratch):
    table, batch = f"{scratch}/lake/products", f"{scratch}/lake/batch"
    jobs.main(["generate", table, "--products", "500", "--start", "2024-01-01"])
    jobs.main(["generate", table, "--products", "10", "--seed", "9", "--start", "2024-02-01"])
    assert spark.read.parquet(table).count() == 510
    before = rows(spark.read.parquet(table))
    jobs.main(["optimize", table, "--rows-per-file", "100"])
    assert rows(spark.read.parquet(table)) == before
    sizes = spark.read.parquet(table).groupBy(F.input_file_name()).count()
    assert sizes.count() >= 6 and sizes.agg(F.max("count")).first()[0] <= 100

    jobs.main(["targeted", "1000001", table, batch, "100", "--updates", "50", "--new", "5", "--start", "2025-01-01"])
    dimension = spark.createDataFrame(spark.read.parquet(table).collect(), spark.read.parquet(table).schema)
    expected = rows(scd2.scd2_merge(dimension, spark.read.parquet(batch)))
    jobs.main(["merge", batch, table])
    assert rows(spark.read.parquet(table)) == expected and len(expected) > 515
    # Earlier contents are set aside, not deleted: this run did not make the table.
    aside = [f for f in Workspace(spark, "look").files.children(f"{scratch}/lake") if "_replaced-products" in f]
    assert len(aside) == 2


def test_wrong_calls_change_nothing(spark, scratch):
    table = f"{scratch}/products"
    with pytest.raises(ValueError, match="start_id"):
        jobs.main(["new", "1000000", table])
    assert not Workspace(spark, "look").files.exists(table)
    jobs.main(["generate", table, "--products", "20"])
    jobs.main(["generate", f"{scratch}/batch", "--products", "20", "--seed", "5"])
    jobs.main(["generate", f"{scratch}/batch", "--products", "20", "--seed", "6"])
    before = rows(spark.read.parquet(table))
    with pytest.raises(BatchRejected):
        jobs.main(["merge", f"{scratch}/batch", table])
    assert rows(spark.read.parquet(table)) == before


def test_a_table_lost_between_two_renames_comes_back(spark, scratch):
    table = f"{scratch}/products"
    jobs.main(["generate", table, "--products", "20"])
    files = Workspace(spark, "look").files
    files.rename(table, f"{scratch}/_replaced-products-123")
    jobs.main(["optimize", table])
    assert spark.read.parquet(table).count() == 20
