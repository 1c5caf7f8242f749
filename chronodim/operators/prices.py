"""Price histories: how sales respond to price changes, and the price level of categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronodim.config import checkpoint_root
from chronodim.functions.time import MICROS_PER_DAY
from chronodim.operators import lookup, ordered
from chronodim.operators.batches import WHITE_SPACE


def price_periods(products: DataFrame, target_rows: int = ordered.TARGET_CHUNK_ROWS) -> DataFrame:
    """The times during which each product kept a price.

    Columns: ``id``, ``price``, ``_us`` (start in microseconds), ``_next_us``
    (start of the next period), ``_prev_us`` and ``_prev_price`` (of the one before; NULL
    for the first).  Of rows that share a start, the highest price counts.
    """
    dated = products.where("id IS NOT NULL AND effStartDate IS NOT NULL AND price IS NOT NULL").select("id", "effStartDate", "price")
    chunked, split = ordered.with_chunks(dated, "id", "effStartDate", target_rows)
    once = chunked.groupBy("id", ordered.CHUNK, ordered.ORDER).agg(F.max("price").alias("price"))
    told = ordered.previous_row(once, "id", ["price"], split)
    opens = told.where(~F.col("_has_prev") | (F.col("price") != F.col("_prev_price")))
    return ordered.neighbours(opens, "id", split).select("id", "price", "_us", "_next_us", "_prev_us", "_prev_price")


def change_response(products: DataFrame, sales: DataFrame, days: int = 30,
                    target_rows: int = ordered.TARGET_CHUNK_ROWS) -> DataFrame:
    """Units of each product sold up to ``days`` before and after each change of its price.

    Neither side reaches past the product's neighbouring change.  So a sale lies
    in one period, and counts at most for the change that opened it and the one that ends it.
    """
    checkpoint_root(products.sparkSession)
    periods = price_periods(products, target_rows).checkpoint()
    reach = F.lit(days * MICROS_PER_DAY)
    history = periods.select("id", F.timestamp_micros("_us").alias("effStartDate"), F.timestamp_micros("_next_us").alias("effEndDate"),
                             F.col("_next_us").alias("next_us"))
    sold = F.unix_micros("sold_at")
    start = F.unix_micros("version_start")
    counted = F.array(F.struct(F.when(sold - start < reach, start).alias("_us"), F.lit(1).alias("after")),
                      F.struct(F.when(F.col("next_us") - sold <= reach, F.col("next_us")).alias("_us"), F.lit(0).alias("after")))
    units = (lookup.version_at(sales, history, "product_id", "sold_at", ["next_us"], target_rows=target_rows)
             .where(F.col("version_start").isNotNull())
             .select(F.col("product_id").alias("id"), F.coalesce("quantity", F.lit(0)).alias("n"), F.inline(counted))
             .where(F.col("_us").isNotNull()).groupBy("id", "_us")
             .agg(F.sum(F.when(F.col("after") == 0, F.col("n"))).alias("_before"),
                  F.sum(F.when(F.col("after") == 1, F.col("n"))).alias("_after")))
    seconds = lambda span: F.floor(F.least(reach, span) / F.lit(1_000_000)).cast("bigint")
    changes = periods.where(F.col("_prev_us").isNotNull()).join(units, ["id", "_us"], "left")
    return changes.select(
        "id", F.timestamp_micros("_us").alias("changed_at"), F.col("_prev_price").alias("old_price"), F.col("price").alias("new_price"),
        seconds(F.col("_us") - F.col("_prev_us")).alias("seconds_before"),
        seconds(F.col("_next_us") - F.col("_us")).alias("seconds_after"),
        F.coalesce("_before", F.lit(0)).cast("bigint").alias("units_before"),
        F.coalesce("_after", F.lit(0)).cast("bigint").alias("units_after"))


def monthly_offers(products: DataFrame, in_range: Column) -> DataFrame:
    """Each product's version (``best``) in each ``month`` of the array ``in_range``, and its price a month ``before``."""
    start, end = F.unix_micros("effStartDate"), F.unix_micros("effEndDate")
    # The days' microseconds are counted from their number since 1970, whatever the session's time zone.
    instant = lambda day: F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY)
    valid = F.filter(in_range, lambda day: (instant(day) >= start) & (end.isNull() | (instant(day) < end)))
    best = F.max(F.struct("effStartDate", "price", "brand", "category")).alias("best")
    # Of versions valid in the same months one counts, so a product has few spans however many versions it has.
    spans = (products.where("id IS NOT NULL AND effStartDate IS NOT NULL")
             .select("id", "effStartDate", "price", "brand", "category", valid.alias("months")).where("size(months) > 0")
             .groupBy("id", F.get("months", F.lit(0)).alias("since"), F.element_at("months", -1).alias("until")).agg(best)
             .groupBy("id").agg(F.collect_list(F.struct("since", "until", "best")).alias("spans")))
    # Months are told apart only here, where each product is one row: its rows by month are never exchanged or sorted.
    held = lambda day: F.filter("spans", lambda s: day.between(s["since"], s["until"]))
    offer = F.transform(in_range, lambda day: F.array_max(F.transform(held(day), lambda s: s["best"])))
    pair = lambda best, i: F.struct(F.get(in_range, i).alias("month"), best.alias("best"), F.get("offers", i - 1)["price"].alias("before"))
    return spans.select(offer.alias("offers")).select(F.inline(F.transform("offers", pair)))


def price_index(products: DataFrame, first: str, last: str) -> DataFrame:
    """Monthly price index of each category, from the first of month ``first`` (100) to ``last``.

    Each month's index is the one before times the geometric mean of the price
    ratios of all products on offer in both months, by their present category.
    Spelling variants of a category count as one.
    """
    in_range = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    offers = monthly_offers(products, in_range)
    ratio = F.log(F.col("best.price").cast("double") / F.col("before").cast("double"))
    category = F.lower(F.regexp_replace("best.category", WHITE_SPACE, ""))
    matched = (offers.where("best.price > 0 AND before > 0 AND best.category IS NOT NULL")
               .groupBy("month", category.alias("category")).agg(F.count(F.lit(1)).alias("matched"), F.avg(ratio).alias("change")))
    # From here on there is one row for each month and category.  They are read twice.
    checkpoint_root(products.sparkSession)
    matched = matched.checkpoint()
    grid = matched.select("category").distinct().select("category", F.explode(in_range).alias("month"))
    chain = Window.partitionBy("category").orderBy("month")
    return (grid.join(matched, ["month", "category"], "left")
            .select("month", "category", F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
                    (100 * F.exp(F.sum(F.coalesce("change", F.lit(0.0))).over(chain))).alias("price_index")))
