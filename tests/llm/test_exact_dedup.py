"""Exact deduplication: decisions, the persistent index, and odd rows."""

from chronodim.llm import exact_dedup as dedup
from chronodim.llm import queries
from tests.support import assert_same_rows, data_dir

SCHEMA = "doc_id long, text string, digest string"


def decide(spark, rows, path, schema=SCHEMA):
    docs = spark.createDataFrame(rows, schema)
    return docs, dedup.deduplicate(docs, dedup.DigestIndex(spark, path, buckets=4))


def test_query_matches_sql(spark):
    folder = data_dir("sf0.01")
    sql = queries.EXACT_DUPLICATES_SQL.strip().removeprefix("WITH")
    assert_same_rows(queries.exact_duplicates(spark, folder), f"WITH documents AS (FROM '{folder}/documents.parquet'), {sql}", folder)


def test_longest_then_smallest_id_stays_and_odd_rows_have_a_result(spark, scratch):
    rows = [(3, "a b", "x"), (2, "a  b", "x"), (1, "ab", "x"), (4, None, "x"), (5, " \t", "x"), (None, "z", "x"),
            (7, "same", "x"), (7, "same", "x"), (8, "\u00a0ab", "x")]
    docs, found = decide(spark, rows, scratch + "/index")
    got = sorted(((r.doc_id is None, r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in found.collect()))
    assert got == [(False, 1, 2, 3, False), (False, 2, 2, 3, True), (False, 3, 2, 3, False), (False, 4, 5, 2, False),
                   (False, 5, 5, 2, True), (False, 7, 7, 2, False), (False, 7, 7, 2, True), (False, 8, 8, 1, True),
                   (True, 0, None, 1, True)]
    kept = dedup.keep_first(docs, found)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == [" \t", "a  b", "same", "z", "\u00a0ab"]


def test_later_batches_meet_earlier_ones(spark, scratch):
    decide(spark, [(1, "one", ""), (2, "two", "")], scratch + "/index")[1].collect()
    _, found = decide(spark, [(3, "o n e, longer?", ""), (4, "o n e", "")], scratch + "/index")
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in found.collect()) == [(3, 3, True), (4, 1, False)]
    again = decide(spark, [(1, "one", ""), (2, "two", "")], scratch + "/index")[1]
    assert all(r.kept for r in again.collect())


def test_empty_table(spark, scratch):
    docs, found = decide(spark, [], scratch + "/index")
    assert found.count() == 0 and dedup.keep_first(docs, found).count() == 0
