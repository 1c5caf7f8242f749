"""The pipeline on small made-up documents, and its guarantees on the shared tables."""

import corpus_pipeline
from tests.support import data_dir


def test_every_stage_keeps_clean_documents_and_columns(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert 0.8 * docs.count() < kept.count() < docs.count(), name


def test_whole_run(spark):
    folder = data_dir("sf0.01")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.count() == mixed.select("doc_id").distinct().count() > 700
    assert mixed.where("taken > 3 * size").isEmpty()


def test_near_copies_with_repeated_and_missing_ids(spark):
    """Made-up texts: two near copies, and unrelated ones that share their ids."""
    words = [f"word{i}" for i in range(400)]
    first, near = " ".join(words), " ".join([*words[:-1], "other"])
    other, third = " ".join(f"else{i}" for i in range(300)), " ".join(f"more{i}" for i in range(300))
    rows = [(1, first), (7, near), (7, other), (None, third), (None, near + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as _id")
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    left = sorted(r.text[:5] for r in kept.collect())
    assert left == ["else0", "more0", "word0"] and kept.columns == docs.columns


def test_exact_copies_with_repeated_ids_keep_the_longest(spark):
    rows = [(7, "a b"), (7, "a  b"), (7, "c"), (None, "d"), (8, "ab"), (8, "e"), (9, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_copies(spark, docs, "").collect()
    assert sorted((r.text or "") for r in kept) == ["", "a  b", "c", "d", "e"]


def test_documents_that_stay_are_not_broadcast(spark):
    """Made-up texts, with an id that comes twice."""
    docs = spark.createDataFrame([(7, "a b"), (7, "c"), (8, "d"), (9, "d")], "doc_id long, text string")
    kept = corpus_pipeline.without_copies(spark, docs, "")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
