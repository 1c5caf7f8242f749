"""Storage layout of the dimension: files, key ranges, buckets and the listing.

File-level questions are answered from the rows' ``data_file`` column and the
storage listing; no query compares every file with every other file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronodim.config import checkpoint_root
from chronodim.operators.ordered import prefix_sums
from chronodim.spec import PRODUCT_SPEC, Scd2Spec

# Number of hash buckets every writer scatters a batch over.
WRITER_BUCKETS = 10
# Directory of the dimension in the storage listing.
TABLE_ROOT = "/warehouse/products/"


def table_files(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Per data file: rows, current rows, distinct keys, key range and keyless rows."""
    key = F.col(spec.key)
    return history.groupBy(spec.file).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(spec.current)).alias("current_rows"),
        F.count_distinct(key).alias("distinct_ids"),
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
        F.count_if(key.isNull()).alias("null_ids"))


def file_key_ranges(history: DataFrame, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Per file with keys: its key range and how many other files' ranges overlap it.

    Counting uses the sorted range endpoints: with ``before`` = files whose
    maximum lies below this file's minimum and ``upto`` = files whose minimum
    is at most this file's maximum, the overlapping files number
    ``upto - before - 1``.  Ranges touching at one key overlap.
    """
    ranges = (history.where(F.col(spec.key).isNotNull()).groupBy(spec.file)
              .agg(F.min(spec.key).alias("min_id"), F.max(spec.key).alias("max_id")))
    events = (ranges.select(spec.file, F.col("min_id").alias("_v"), F.lit(0).alias("_kind"),
                            F.lit(1).alias("_is_min"), F.lit(0).alias("_is_max"))
              .unionByName(ranges.select(spec.file, F.col("max_id").alias("_v"), F.lit(1).alias("_kind"),
                                         F.lit(0).alias("_is_min"), F.lit(1).alias("_is_max"))))
    counted = prefix_sums(events, ["_v", "_kind", spec.file], ["_is_min", "_is_max"])
    before = (counted.where(F.col("_kind") == 0)
              .select(spec.file, F.col("_before__is_max").alias("_before")))
    upto = (counted.where(F.col("_kind") == 1)
            .select(spec.file, F.col("_before__is_min").alias("_upto")))
    return (ranges.join(before, spec.file).join(upto, spec.file)
            .select(spec.file, "min_id", "max_id",
                    (F.col("_upto") - F.col("_before") - 1).alias("overlapping_files")))


def range_boundaries(history: DataFrame, ranges: int = 10, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Cut the keyed rows into ``ranges`` key ranges of near-equal size, never splitting a key."""
    per_key = (history.where(F.col(spec.key).isNotNull()).groupBy(spec.key)
               .agg(F.count(F.lit(1)).alias("_n")))
    total = per_key.agg(F.sum("_n").alias("_total"))
    ranked = prefix_sums(per_key, [spec.key], ["_n"]).crossJoin(total)
    range_no = F.floor(F.lit(ranges) * F.col("_before__n") / F.col("_total")).cast("int")
    return (ranked.groupBy(range_no.alias("range_no"))
            .agg(F.min(spec.key).alias("min_id"), F.max(spec.key).alias("max_id"),
                 F.sum("_n").alias("rows")))


def bucket_of(key: F.Column, buckets: int = WRITER_BUCKETS) -> F.Column:
    """The hash bucket ``repartition(buckets, key)`` sends a row to."""
    return F.pmod(F.hash(key), F.lit(buckets)).cast("int")


def hash_layout(history: DataFrame, buckets: int = WRITER_BUCKETS,
                spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Rows and distinct keys per writer bucket, empty buckets included."""
    spark = history.sparkSession
    counts = (history.groupBy(bucket_of(F.col(spec.key), buckets).alias("bucket"))
              .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(spec.key).alias("keys")))
    every = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    zero = F.lit(0).cast("bigint")
    return (every.join(counts, "bucket", "left")
            .select("bucket", F.coalesce("rows", zero).alias("rows"),
                    F.coalesce("keys", zero).alias("keys")))


def classify_listing(listing: DataFrame, history: DataFrame, root: str = TABLE_ROOT,
                     spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """The listing with ``is_data`` and ``is_live`` flags.

    Scheme prefixes (``file:/`` or ``file:///``) are ignored.  A data file lies
    under ``root``, ends with ``.parquet`` and has no path segment below the
    root starting with ``_`` or ``.``; it is live when its base name is some
    row's ``data_file``.
    """
    plain = F.regexp_replace(F.col("path"), r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/")
    root = "/" + root.strip("/") + "/"
    below = F.substring(plain, len(root) + 1, 1 << 30)
    segments = F.split(below, "/")
    hidden = F.exists(segments, lambda s: s.startswith("_") | s.startswith("."))
    base = F.element_at(segments, -1)
    is_data = plain.startswith(root) & base.endswith(".parquet") & ~hidden
    live_names = history.select(F.col(spec.file).alias("_base")).distinct()
    flagged = listing.withColumn("_base", base).withColumn("is_data", is_data)
    return (flagged.join(live_names.withColumn("_live", F.lit(True)), "_base", "left")
            .withColumn("is_live", F.col("is_data") & F.coalesce(F.col("_live"), F.lit(False)))
            .drop("_base", "_live"))


def superseded_files(listing: DataFrame, history: DataFrame, root: str = TABLE_ROOT,
                     spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Data files no live row uses any more (retention zero): candidates for removal."""
    flagged = classify_listing(listing, history, root, spec)
    return flagged.where(F.col("is_data") & ~F.col("is_live")).select("path", "size_bytes")


# Storage classes of the usage summary, in report order.
FILE_CLASSES = ["live_data", "superseded_data", "other"]


def storage_usage(listing: DataFrame, history: DataFrame, root: str = TABLE_ROOT,
                  spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Files, bytes and newest modification per storage class, every class present."""
    flagged = classify_listing(listing, history, root, spec)
    klass = (F.when(F.col("is_live"), F.lit("live_data"))
             .when(F.col("is_data"), F.lit("superseded_data")).otherwise(F.lit("other")))
    usage = flagged.groupBy(klass.alias("file_class")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"),
        F.max("modified_at").alias("newest"))
    spark: SparkSession = listing.sparkSession
    classes = spark.createDataFrame([(c,) for c in FILE_CLASSES], "file_class string")
    zero = F.lit(0).cast("bigint")
    return (classes.join(usage, "file_class", "left")
            .select("file_class", F.coalesce("files", zero).alias("files"),
                    F.coalesce("bytes", zero).alias("bytes"), "newest"))


# Small files that one task packs, about.
FILES_PER_PART = 100_000


def fill_groups(sizes, small_bytes: int, target_bytes: int) -> tuple[list[int], int | None]:
    """Group numbers of files taken in order, and the number of the group left open.

    A group is full once a further small file might not fit.  Only the last one
    can fall short of that.
    """
    numbers, group, used = [], 0, 0
    for size in sizes:
        if used + size > target_bytes:
            group, used = group + 1, 0
        numbers.append(group)
        used += size
    return numbers, group if numbers and used <= target_bytes - small_bytes else None


def compaction_plan(listing: DataFrame, history: DataFrame, small_bytes: int = 1_000_000,
                    target_bytes: int = 4_000_000, root: str = TABLE_ROOT,
                    spec: Scd2Spec = PRODUCT_SPEC, files_per_part: int = FILES_PER_PART) -> DataFrame:
    """Groups of small live data files to rewrite together, each within ``target_bytes``.

    Files are dealt into parts that are packed side by side.  Each part leaves
    at most one group open; the files of the open groups are packed again.  The
    one group that may still be open joins the group with the most room if it
    fits there, so no two groups could be joined.
    """
    import sys

    import pandas as pd
    from pyspark import cloudpickle

    # Ship the packing code with the task, so executors need not have this
    # package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    checkpoint_root(listing.sparkSession)
    flagged = classify_listing(listing, history, root, spec)
    small = (flagged.where(F.col("is_live") & (F.col("size_bytes") < small_bytes))
             .select("path", "size_bytes").checkpoint())
    parts = 1 + small.count() // files_per_part

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("path", ignore_index=True)
        numbers, left_open = fill_groups(rows["size_bytes"].tolist(), small_bytes, target_bytes)
        return rows.assign(_group=numbers, _open=[n == left_open for n in numbers])

    schema = "path string, size_bytes bigint, _part int, _group bigint, _open boolean"
    packed = (small.withColumn("_part", F.pmod(F.xxhash64("path"), F.lit(parts)).cast("int"))
              .groupBy("_part").applyInPandas(pack, schema).checkpoint())
    again = (packed.where("_open").select("path", "size_bytes", F.lit(parts).cast("int").alias("_part"))
             .groupBy("_part").applyInPandas(pack, schema))
    packed = packed.where("not _open").unionByName(again).checkpoint()

    groups = packed.groupBy("_part", "_group", "_open").agg(F.sum("size_bytes").alias("_bytes"))
    rest = groups.where("_open").first()
    roomiest = groups.where("not _open").orderBy("_bytes", "_part", "_group").first()
    if rest and roomiest and rest["_bytes"] + roomiest["_bytes"] <= target_bytes:
        packed = packed.select("path", "size_bytes", *[F.when(F.col("_open"), roomiest[c]).otherwise(F.col(c)).alias(c)
                                                       for c in ("_part", "_group")])
    # Groups are numbered without gaps in each part; one row for each part gives the offsets.
    counts = packed.groupBy("_part").agg((F.max("_group") + 1).alias("_groups"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_groups").over(earlier), F.lit(0)).alias("_offset"))
    return (packed.join(F.broadcast(offsets), "_part")
            .select("path", "size_bytes", (F.col("_offset") + F.col("_group")).cast("int").alias("group_no")))


def rewrite_cost(changed_files: DataFrame, batches: DataFrame, listing: DataFrame, history: DataFrame,
                 root: str = TABLE_ROOT, spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """Per batch: live files and bytes a file-rewriting merge must rewrite, and their share.

    ``changed_files`` has ``batch_id`` and the ``data_file`` of every version
    the batch changes; ``batches`` lists every batch id (those changing
    nothing report zero).  Sizes come from the storage listing's live data files.
    """
    flagged = classify_listing(listing, history, root, spec).where(F.col("is_live"))
    sizes = flagged.select(F.element_at(F.split(F.regexp_replace("path", "/+$", ""), "/"), -1)
                           .alias(spec.file), "size_bytes")
    live_bytes = sizes.agg(F.sum("size_bytes").alias("live_bytes"))
    per_batch = (changed_files.select("batch_id", spec.file).distinct()
                 .join(sizes, spec.file)
                 .groupBy("batch_id").agg(F.count(F.lit(1)).alias("rewrite_files"),
                                          F.sum("size_bytes").alias("rewrite_bytes")))
    zero = F.lit(0).cast("bigint")
    return (batches.select("batch_id").distinct().join(per_batch, "batch_id", "left").crossJoin(live_bytes)
            .select("batch_id", F.coalesce("rewrite_files", zero).alias("rewrite_files"),
                    F.coalesce("rewrite_bytes", zero).alias("rewrite_bytes"), "live_bytes",
                    (F.coalesce("rewrite_bytes", zero) / F.col("live_bytes")).alias("rewrite_share")))
