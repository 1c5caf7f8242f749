"""Monthly prices: one row for each product until the months are told apart."""

from pyspark.sql import functions as F

from chronodim.operators import prices


def test_monthly_offers_are_not_exchanged(spark):
    versions = [("a", "2024-01-10", "2024-02-20", 1.0), ("a", "2024-02-20", None, 2.0), ("a", "2024-02-25", "2024-02-26", 9.0)]
    products = spark.createDataFrame(versions, "id string, since string, until string, price double").selectExpr(
        "id", "price", "'x' as brand", "'y' as category", "timestamp(since) as effStartDate", "timestamp(until) as effEndDate")
    months = F.expr("sequence(date'2024-01-01', date'2024-04-01', interval 1 month)")
    offers = prices.monthly_offers(products, months)
    found = {r["month"].month: (r["best"] and r["best"]["price"], r["before"]) for r in offers.collect()}
    assert found == {1: (None, None), 2: (1.0, None), 3: (2.0, 1.0), 4: (2.0, 2.0)}
    plan = offers._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Exchange" not in plan[:plan.index("Generate")] and "Window" not in plan


def test_price_periods_are_sorted_once_in_a_fixed_number_of_tasks(spark):
    rows = spark.range(40).selectExpr("'a' AS id", "timestamp_seconds(id) AS effStartDate", "CAST(id DIV 10 AS DECIMAL(10,2)) AS price")
    periods = prices.price_periods(rows)
    plan = periods._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "REPARTITION_BY_NUM" in plan
    told = [(r["_us"], r["_prev_us"], r["_next_us"]) for r in periods.orderBy("_us").collect()]
    assert told == [(0, None, 10**7), (10**7, 0, 2 * 10**7), (2 * 10**7, 10**7, 3 * 10**7), (3 * 10**7, 2 * 10**7, None)]
