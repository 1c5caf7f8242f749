"""The corpus operators applied to the tables of one folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.llm import (centroids, decontamination, exact_dedup, fill_in_middle, html_text, language, lm_scoring,
                           mixing, page_layouts, sharding, simhash, toxicity, url_filter, warc)
from chronodim.llm.labels import held_out
from chronodim.llm.staging import new_folder
from chronodim.sources.tables import read_table

SHINGLE_WORDS = 4
FINGERPRINT_BITS = 4
SOURCE_SHARES = (1, 2, 3)
# How strongly documents rated good (1) or poor (0) are preferred over the unrated.
QUALITY_WEIGHTS = {1: 2.0, 0: 0.5}
SHARDS = 8
# Embeddings have so many components; they are clustered around so many centroids, moved so many times.
COMPONENTS, CENTROIDS, ROUNDS = 64, 16, 3
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

# Reference statement of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, coalesce(length(text), 0) AS length,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY length DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY length DESC, doc_id) AS kept,
       text_sha256
FROM hashed
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when texts that differ only in white space are kept once."""
    docs = read_table(spark, data_dir, "documents")
    index = exact_dedup.DigestIndex(spark, new_folder(spark, "digest-index"), id_type=docs.schema["doc_id"].dataType.simpleString())
    return (exact_dedup.deduplicate(docs, index)
            .select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", F.col("lang").alias("label")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language.language(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Learnt from the rated documents outside the held-out fold."""
    rated = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").cast("int").alias("label"))
    return toxicity.train(docs, rated.where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(spark, docs, data_dir)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity.toxicity(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the classifier."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train(url_filter.starter_urls(spark))
    return (url_filter.judge(pages, model, URL_RULES)
            .select("page_id", "host", "path", "rule", "verdict", F.col("unwanted").alias("score")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable each document is from all the others."""
    return lm_scoring.score(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same fingerprint."""
    docs = read_table(spark, data_dir, "documents")
    return (simhash.near_duplicates(docs, SHINGLE_WORDS, FINGERPRINT_BITS)
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage that a document contains, with its place and number of edits."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back, repeated payloads stored once."""
    pages = read_table(spark, data_dir, "pages")
    path = new_folder(spark, "archives")
    warc.write_archives(pages.select("page_id", "url", F.encode("html", "UTF-8").alias("payload")), path)
    page = lambda column: F.regexp_extract(column, r"(-?\d+)>$", 1).cast(pages.schema["page_id"].dataType)
    return (warc.read_archives(spark, path).where("problem is null")
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article in every page, without what surrounds it."""
    model = html_text.train(page_layouts.labelled_pages())
    return (read_table(spark, data_dir, "pages")
            .select("page_id", "url", html_text.main_text(model, F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def quality_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    weight = F.coalesce(*[F.when(F.col("quality") == q, w) for q, w in QUALITY_WEIGHTS.items()], F.lit(1.0))
    return read_table(spark, data_dir, "labels").select("doc_id", weight.alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix with the wanted share of each source."""
    docs = read_table(spark, data_dir, "documents")
    return (mixing.mix(docs, SOURCE_SHARES, quality_weights(spark, data_dir))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut between lines into a fill-in-the-middle example, with proof that the text can be restored."""
    made = (read_table(spark, data_dir, "documents")
            .select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made")))
    output, form = F.col("made.output"), F.col("made.form")
    return made.select("doc_id", F.col("made.units").alias("n"), form.alias("form"), "made.prefix_chars", "made.middle_chars",
                       F.sha2(output, 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(output, form), 256).alias("restored_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in equal shards that readers can skip by source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = (read_table(spark, data_dir, "documents")
            .select("doc_id", "source", "lang", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32")))
    return (sharding.curve_shards(docs, ["source", "lang", "size"], SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "curve"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The centroid nearest to each embedding, after moving the centroids a few times."""
    return centroids.cluster(read_table(spark, data_dir, "embeddings"), COMPONENTS, CENTROIDS, ROUNDS)
