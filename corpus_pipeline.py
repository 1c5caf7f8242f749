"""The corpus pipeline: from raw documents to a training mix.

Each stage is a function of (spark, docs, data_dir).  It receives everything
that the stage before it kept and returns what it keeps itself, with the columns
of ``documents``; the last stage says how many words of each document enter the mix.
Stages are written as Parquet and read again, so a lost executor costs at most
the work of one stage.

A null text is an empty document.  Ids may be null or repeated: documents are then told apart by their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.llm import decontamination, exact_dedup, mixing, queries, simhash, toxicity
from chronodim.llm.staging import new_folder, stored
from chronodim.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = queries.toxicity_model(spark, docs, data_dir)
    return docs.where(toxicity.toxicity(model, F.col("text")) < toxicity.TOXIC_FROM)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    index = exact_dedup.DigestIndex(spark, new_folder(spark, "digest-index"),
                                    id_type=docs.schema["doc_id"].dataType.simpleString())
    return exact_dedup.keep_first(docs, exact_dedup.deduplicate(docs, index))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group.

    Documents are told apart by id and text, so one that shares its id with a near copy stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))
    groups = simhash.near_duplicates(docs.select(row.alias("row"), "text"), queries.SHINGLE_WORDS, queries.FINGERPRINT_BITS, "row")
    dropped = groups.where("doc_id <> component_id").select("doc_id.doc_id", "doc_id.text")
    same = docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["text"])
    return docs.join(dropped.hint("merge"), same, "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.without_passages(docs, read_table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Say for each document how many words of it enter the mix."""
    return mixing.mix(docs, queries.SOURCE_SHARES, queries.quality_weights(spark, data_dir))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("benchmark_decontamination", without_benchmark),
    ("source_mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, from the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
