"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A batch of new documents
is reduced to one candidate for each text, candidates whose digest the index
holds are removed by a sort-merge anti-join, and the rest is appended.  Only
digests, ids and lengths are ever shuffled, never texts.

Two texts are equal when they agree after deleting ASCII white space.  Of equal
texts of one batch the longest original stays, then the smallest id; a text
already in the index stays represented by its earlier document.  A null text
counts as empty, a null id sorts last, and of rows repeated with the same id
and text one stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.llm.staging import join_groups, stored
from chronodim.sources.files import Files


def normalised(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def digest(text: Column) -> Column:
    """SHA-256 of the normalised text, as 32 bytes."""
    return F.unhex(F.sha2(normalised(text), 256))


class DigestIndex:
    """Digests seen so far, each with the id of the document that stands for the text.

    ``path`` is a folder in shared storage, new or written by an earlier run.
    The number of buckets is fixed when the index is made and read from its
    folder name afterwards.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64, id_type: str = "bigint"):
        folders = [f.rstrip("/").rsplit("/", 1)[-1] for f in Files(spark).children(path)]
        made = [int(f.removeprefix("buckets-")) for f in folders if f.startswith("buckets-")]
        self.spark, self.buckets = spark, made[0] if made else buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        location = f"{path.rstrip('/')}/buckets-{self.buckets}"
        if not made:
            Files(spark).mkdirs(location)
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
                  f"LOCATION '{location}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, new: DataFrame) -> None:
        """Add (``digest``, ``keep_id``) rows: one sorted file for each bucket."""
        (new.select("digest", "keep_id").repartition(self.buckets, "digest")
         .sortWithinPartitions("digest").write.insertInto(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Decide for each row of ``docs`` whether it stays, and append new texts to ``index``.

    Returns ``doc_id``, ``digest``, ``keep_id`` (the document that stands for
    the text), ``group_size`` (rows of this batch with the text) and ``kept``.
    Running the same batch again gives the same answer.
    """
    text = F.col(text_column)
    rows = stored(docs.select(F.col(id_column).alias("doc_id"), digest(text).alias("digest"),
                              F.coalesce(F.char_length(text), F.lit(0)).alias("length"),
                              F.monotonically_increasing_id().alias("row")), "digests")
    best = F.min(F.struct((-F.col("length")).alias("order"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = stored(rows.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), best.alias("first"))
                    .select("digest", "group_size", F.col("first.doc_id").alias("first_id"),
                            F.col("first.row").alias("first_row")), "digest-groups")
    index.append(groups.join(index.rows().hint("merge"), "digest", "left_anti")
                 .withColumnRenamed("first_id", "keep_id"))
    known = stored(groups.join(index.rows().hint("merge"), "digest"), "known-digests")
    kept = (F.col("row") == F.col("first_row")) & F.col("keep_id").eqNullSafe(F.col("doc_id"))
    return (join_groups(rows, known, "digest", "group_size")
            .select("doc_id", "digest", "keep_id", "group_size", kept.alias("kept")))


def keep_first(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``deduplicate`` kept, with their own columns.

    Ids normally tell rows apart.  Where an id is null or repeated, the text's
    digest is compared as well, and of rows with the same id and text the longest stays.
    """
    decisions = stored(decisions.select("doc_id", "digest", "kept"), "kept-documents")
    unclear = decisions.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    kept = decisions.where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("digest").alias("_kept_digest"))
    same_id = F.col("doc_id").eqNullSafe(F.col("_kept_id"))
    if unclear.isEmpty():
        # The same plan at every size: how many ids stay has no bound that would allow a broadcast.
        return docs.join(kept.hint("merge"), same_id, "left_semi")
    longest = F.max_by(F.struct(*docs.columns), F.struct(F.char_length("text"), F.xxhash64("text"))).alias("row")
    return (docs.withColumn("_digest", digest(F.col("text")))
            .join(kept.hint("merge"), same_id & (F.col("_digest") == F.col("_kept_digest")), "left_semi")
            .groupBy("doc_id", "_digest").agg(longest).select("row.*"))
