"""Jobs that store tables: merges, copies, appends, compaction and clean-up.

Outputs go to new folders of a ``Workspace``; a folder becomes visible only
after it is completely written (staging folder, then rename), so a failure
leaves earlier results readable.  Finished steps are recorded in the
workspace's log, which is what makes reruns skip work already done.
"""

from __future__ import annotations

import logging
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chronodim.functions.time import sql_ts, to_micros, ts_lit
from chronodim.operators import backdated, compare_tables, history, layout, scd2
from chronodim.operators import recluster as recluster_files
from chronodim.operators.batches import ACCEPTED, quarantine_updates
from chronodim.operators.keys import table_size
from chronodim.plans.common import (PRODUCT_COLS_SQL, SQL_B, SQL_QUARANTINE, batch_rows,
                                    broadcast_size, smallest_batch)
from chronodim.plans.history import ROLLBACK_TO
from chronodim.sources.bucketed import store_bucketed
from chronodim.sources.files import Workspace, table_stamp
from chronodim.sources.tables import (UPDATES, read_products, read_updates, require_schema,
                                      schema_mismatches, table_path)
from chronodim.spec import PRODUCT_COLUMNS, PRODUCT_SCHEMA, PRODUCT_SPEC, UPDATE_SCHEMA

log = logging.getLogger(__name__)

# Every writer scatters rows over this many hash partitions of the key.
WRITER_PARTITIONS = 10


def write_table(ws: Workspace, df: DataFrame, final: str, mode: str = "overwrite",
                partition_by: list[str] | None = None, max_rows_per_file: int | None = None) -> str:
    """Write ``df`` to a staging folder, then publish it as ``final``.

    A complete ``final`` was published by an earlier attempt of the same
    deterministic step and is kept as it is.
    """
    if ws.complete(final):
        return final
    staging = ws.new_staging(final.rsplit("/", 1)[-1])
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(staging)
    ws.commit(staging, final)
    return final


def append_rows(ws: Workspace, df: DataFrame, table: str, key: str = "id",
                partitions: int = WRITER_PARTITIONS) -> None:
    """Append ``df`` to ``table`` after comparing schemas; rows scattered by key."""
    spark = df.sparkSession
    if ws.files.exists(table):
        require_schema(df, spark.read.parquet(table).schema, "appended rows")
    df.repartition(partitions, key).write.mode("append").parquet(table)


# ---------------------------------------------------------------------------
# Copy and append
# ---------------------------------------------------------------------------

def copy_table_to(spark: SparkSession, source: str, target: str, ws: Workspace) -> DataFrame:
    """Append every row of ``source`` to ``target``, keeping the source schema."""
    rows = spark.read.parquet(source)
    if ws.files.exists(target):
        require_schema(rows, spark.read.parquet(target).schema, "copied rows")
    rows.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def copy_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Append the whole dimension, closed versions included, to the table ``products`` in ``output``."""
    ws = Workspace(spark, "copy", output)
    return copy_table_to(spark, f"{data_dir.rstrip('/')}/products.parquet", ws.path("products"), ws)


def append_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Append the raw rows of batch B to a copy of the dimension, as generators do."""
    ws = Workspace(spark, "append")
    table = ws.path("products")
    products = read_products(spark, data_dir).select(*PRODUCT_COLUMNS)
    write_table(ws, products, table)
    updates = read_updates(spark, data_dir)
    if batch_id is None:
        batch_id = smallest_batch(updates)
    append_rows(ws, batch_rows(updates, batch_id).select(*PRODUCT_COLUMNS), table)
    return spark.read.parquet(table)


# ---------------------------------------------------------------------------
# Merge jobs
# ---------------------------------------------------------------------------

def merge_step(ws: Workspace, dimension: DataFrame, updates: DataFrame, batch_id: int,
               final: str) -> dict:
    """Quarantine batch ``batch_id`` against ``dimension``, merge it, store both results."""
    spark = dimension.sparkSession
    raw = batch_rows(updates, batch_id)
    batch_count, bound = table_size(raw)
    status_path = write_table(ws, quarantine_updates(raw, dimension, PRODUCT_SPEC, bound),
                              ws.path("status", f"batch={batch_id}"))
    status = spark.read.parquet(status_path)
    write_table(ws, status.where(F.col("status") != ACCEPTED),
                ws.path("quarantine", f"batch={batch_id}"))
    accepted = status.where(F.col("status") == ACCEPTED).select(*PRODUCT_COLUMNS)
    # The quarantine has just removed repeated keys known to the dimension.
    merged = scd2.scd2_merge(dimension, accepted, PRODUCT_SPEC, bound, validate=False, action_column="_action")
    if ws.complete(final):
        # Published by an earlier attempt that stopped before recording it.
        changes = scd2.scd2_changes(dimension, accepted, PRODUCT_SPEC, bound)
        counts = {r["action"]: r["n"] for r in
                  changes.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
    else:
        # Counted while the new dimension is written, in the same pass.
        seen = Observation(f"merge-{batch_id}")
        observed = merged.observe(seen, *[F.count_if(F.col("_action") == a).alias(a)
                                          for a in ("close", "insert_version", "insert_new")])
        write_table(ws, observed.drop("_action"), final)
        counts = seen.get
    report = {"batch_id": batch_id, "batch_rows": batch_count,
              "changed": counts.get("insert_version", 0), "new": counts.get("insert_new", 0),
              "closed": counts.get("close", 0), "location": final}
    log.info("merged batch %s: %s", batch_id, report)
    return report


def merge_job(spark: SparkSession, dimension_path: str, updates_path: str, batch_id: int | None,
              ws: Workspace) -> tuple[DataFrame, dict]:
    """Merge one batch into a stored dimension, writing the result to a new location.

    The previous dimension is only read.  A rerun with the same workspace
    finds the batch recorded and returns the stored result without redoing it.
    """
    dimension = spark.read.parquet(dimension_path)
    updates = spark.read.parquet(updates_path)
    require_schema(dimension.select(*PRODUCT_COLUMNS), PRODUCT_SCHEMA, "dimension")
    problems = schema_mismatches(updates.schema, UPDATE_SCHEMA) + schema_mismatches(
        updates.select(*[c for c in PRODUCT_COLUMNS if c in updates.columns]).schema,
        dimension.select(*PRODUCT_COLUMNS).schema)
    if problems:
        raise ValueError("update batch does not match the dimension: " + "; ".join(problems))
    if batch_id is None:
        batch_id = smallest_batch(updates)
    ws.made_from(f"batch-{batch_id}", dimension=table_stamp(spark, dimension_path), updates=table_stamp(spark, updates_path))
    done = ws.recorded().get(f"batch-{batch_id}")
    if done is None:
        final = ws.path("dimension", f"after-batch={batch_id}")
        done = merge_step(ws, dimension.select(*PRODUCT_COLUMNS), updates, batch_id, final)
        ws.record(f"batch-{batch_id}", done)
    return spark.read.parquet(done["location"]), done


def scd2_merge_stored(spark: SparkSession, data_dir: str, batch_id: int | None = None,
                      output: str | None = None) -> DataFrame:
    """Merge batch B as a job: validate, quarantine, merge, store, record; read the result back.

    Results, quarantined rows and the step log go to ``output``, by default a
    new folder.  A rerun with the same ``output`` completes what is missing.
    """
    ws = Workspace(spark, "merge", output)
    result, _ = merge_job(spark, f"{data_dir.rstrip('/')}/products.parquet",
                          f"{data_dir.rstrip('/')}/product_updates.parquet", batch_id, ws)
    return result


def scd2_apply_backdated(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The dimension after applying all waiting updates at their true start times.

    Late rows land inside a product's history instead of leaving inverted or
    overlapping intervals.  Quarantined rows (``quarantine``), inserted rows and the
    new dimension are stored under ``output``; a rerun completes what is missing.
    """
    ws = Workspace(spark, "backdated", output)
    ws.made_from("products", products=table_stamp(spark, table_path(data_dir, "products")),
                 updates=table_stamp(spark, table_path(data_dir, UPDATES)))
    products, updates = read_products(spark, data_dir).select(*PRODUCT_COLUMNS), read_updates(spark, data_dir)
    status = spark.read.parquet(write_table(
        ws, quarantine_updates(updates, products, PRODUCT_SPEC, broadcast_size(updates)), ws.path("status")))
    write_table(ws, status.where(F.col("status") != ACCEPTED), ws.path("quarantine"))
    inserts = backdated.backdated_inserts(products, status.where(F.col("status") == ACCEPTED))
    inserted = spark.read.parquet(write_table(ws, inserts, ws.path("inserted")))
    return spark.read.parquet(write_table(ws, backdated.with_inserts(products, inserted), ws.path("products")))


def bucketed_merge(dimension: DataFrame, ws: Workspace, buckets: int = 64):
    """Store ``dimension`` for merges with large batches; returns a function that merges an accepted batch.

    Current rows, and the list of all keys, are bucketed and sorted by key.  A
    batch is shuffled into the same buckets and meets both in merge joins, so no
    row of the dimension is shuffled, in this merge or a later one.  Closed versions
    aren't bucketed: no merge looks at them, and a hot key has most of its rows there.
    """
    cols = PRODUCT_SPEC.row_columns
    live = store_bucketed(scd2.live_versions(dimension.select(*cols)), ws.path("live"), "id", buckets)
    keys = dimension.select("id").where(F.col("id").isNotNull()).distinct()
    known = store_bucketed(keys, ws.path("keys"), "id", buckets)
    frozen = scd2.frozen_versions(dimension.select(*cols))

    def merge(batch: DataFrame) -> DataFrame:
        return frozen.unionByName(scd2.scd2_merge(live, batch, PRODUCT_SPEC, validate=False, known=known))

    return merge


def scd2_merge_bucketed(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Merge batch B into a dimension whose current rows are bucketed by id, without shuffling these."""
    products, updates = read_products(spark, data_dir), read_updates(spark, data_dir)
    raw = batch_rows(updates, smallest_batch(updates) if batch_id is None else batch_id)
    ws = Workspace(spark, "bucketed-merge")
    merge = bucketed_merge(products, ws)
    status = quarantine_updates(raw, products, PRODUCT_SPEC, broadcast_size(raw))
    accepted = spark.read.parquet(write_table(ws, status.where(F.col("status") == ACCEPTED), ws.path("accepted")))
    return merge(accepted)


# Partitions of the key-partitioned layout used by partition-scoped merges,
# and the tasks that write each of them, so that a hot key is written by several.
KEY_PARTITIONS = 16
PARTITION_WRITERS = 16


def key_partition(key: F.Column, partitions: int = KEY_PARTITIONS) -> F.Column:
    """Fixed partition of a key; every NULL key lands in the same partition."""
    return F.pmod(F.hash(key), F.lit(partitions)).cast("int")


def merge_partition_scoped(spark: SparkSession, table: str, updates: DataFrame, batch_id: int,
                           ws: Workspace, partitions: int = KEY_PARTITIONS) -> DataFrame:
    """Merge one batch into a key-partitioned table, rewriting only partitions it touches.

    The touched partitions are read (partition pruning), merged, written to a
    staging folder and swapped in with dynamic partition overwrite; the files
    of every other partition stay as they are.
    """
    raw = batch_rows(updates, batch_id)
    bound = broadcast_size(raw)
    stored = spark.read.parquet(table)
    dimension = stored.select(*PRODUCT_COLUMNS)
    accepted = (quarantine_updates(raw, dimension, PRODUCT_SPEC, bound)
                .where(F.col("status") == ACCEPTED).select(*PRODUCT_COLUMNS))
    touched = [r[0] for r in accepted.select(key_partition(F.col("id"), partitions).alias("p"))
               .distinct().collect()]
    if not touched:
        return dimension
    scope = stored.where(F.col("key_part").isin(touched)).select(*PRODUCT_COLUMNS)
    merged = scd2.scd2_merge(scope, accepted, PRODUCT_SPEC, bound, validate=False)
    staging = ws.new_staging("partitions")
    (merged.withColumn("key_part", key_partition(F.col("id"), partitions))
     .write.partitionBy("key_part").parquet(staging))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spark.read.parquet(staging).write.mode("overwrite").partitionBy("key_part").parquet(table)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    ws.remove(staging)
    return spark.read.parquet(table).select(*PRODUCT_COLUMNS)


def scd2_merge_partition_scoped(spark: SparkSession, data_dir: str,
                                batch_id: int | None = None) -> DataFrame:
    """Merge batch B into a key-partitioned copy of the dimension, touching only its partitions."""
    ws = Workspace(spark, "partition-merge")
    table = ws.path("products")
    products = read_products(spark, data_dir).select(*PRODUCT_COLUMNS)
    (products.withColumn("key_part", key_partition(F.col("id")))
     .repartition(KEY_PARTITIONS * PARTITION_WRITERS, "key_part",
                  F.pmod(F.xxhash64("id", "effStartDate"), F.lit(PARTITION_WRITERS)))
     .write.partitionBy("key_part").parquet(table))
    updates = read_updates(spark, data_dir)
    if batch_id is None:
        batch_id = smallest_batch(updates)
    return merge_partition_scoped(spark, table, updates, batch_id, ws)


# ---------------------------------------------------------------------------
# Optimize, rollback, upsert, vacuum
# ---------------------------------------------------------------------------

def clustered(rows: DataFrame, max_rows_per_file: int, key: str = "id",
              order: str | F.Column = "effStartDate") -> DataFrame:
    """``rows`` laid out by key for files of about ``max_rows_per_file`` rows.

    Range partitioning on (key, order) keeps file key ranges disjoint except
    at a shared boundary key, and lets a hot key spread over several files
    instead of one task.
    """
    parts = max(1, -(-rows.count() // max_rows_per_file))
    return rows.repartitionByRange(parts, key, order).sortWithinPartitions(key, order)


def put_in_place(spark: SparkSession, rows: DataFrame, table: str, ws: Workspace, max_rows_per_file: int = 0) -> None:
    """Give ``table`` the contents ``rows``, which may be read from it.

    They are written to a folder of their own, which then takes the table's place
    as a whole, so no reader or rerun ever sees a row twice.  The earlier contents are
    deleted if this job made the table, and otherwise stay next to it under another name.
    """
    staging = ws.new_staging("contents")
    rows.write.option("maxRecordsPerFile", max_rows_per_file).parquet(staging)
    aside = ws.commit(staging, table)
    if aside and ws.owns(aside):
        ws.remove(aside)
    elif aside:
        log.info("the earlier contents of %s are in %s", table, aside)
    # Other readers of this session may still remember the old files.
    spark.catalog.refreshByPath(table)


def optimize_in_place(spark: SparkSession, table: str, ws: Workspace, max_rows_per_file: int = 2_000_000) -> None:
    """Cluster ``table`` by key into files of at most ``max_rows_per_file`` rows."""
    ws.restore(table)
    put_in_place(spark, clustered(spark.read.parquet(table), max_rows_per_file), table, ws, max_rows_per_file)


def merge_in_place(spark: SparkSession, table: str, batch: DataFrame, ws: Workspace) -> None:
    """Merge ``batch`` into the dimension ``table``; nothing changes if it is rejected."""
    ws.restore(table)
    dimension = spark.read.parquet(table)
    require_schema(batch, dimension.select(*PRODUCT_COLUMNS).schema, "update batch")
    put_in_place(spark, scd2.scd2_merge(dimension, batch, PRODUCT_SPEC, table_size(batch)[1]), table, ws)


def optimize_table(spark: SparkSession, data_dir: str, max_rows_per_file: int = 20_000,
                   output: str | None = None) -> DataFrame:
    """Write the dimension clustered by id into capped files under ``output``; the source stays as it is."""
    ws = Workspace(spark, "optimize", output)
    ws.made_from("products", source=table_stamp(spark, table_path(data_dir, "products")), max_rows_per_file=max_rows_per_file)
    rows = clustered(read_products(spark, data_dir).select(*PRODUCT_COLUMNS), max_rows_per_file)
    return spark.read.parquet(write_table(ws, rows, ws.path("products"), max_rows_per_file=max_rows_per_file))


def optimize_to(spark: SparkSession, source: str, output: str | None = None, key: str = "id",
                max_rows_per_file: int = 2_000_000) -> DataFrame:
    """Rewrite the table at ``source``, of any schema, clustered by ``key`` into capped files under ``output``.

    The source is only read.  The target appears once it is complete; a rerun
    with the same ``output`` finds it or writes it anew.
    """
    ws = Workspace(spark, "optimize", output)
    ws.made_from("table", source=table_stamp(spark, source), key=key, max_rows_per_file=max_rows_per_file)
    rows = spark.read.parquet(source)
    spread = F.xxhash64(*[c for c in rows.columns if c != key])
    laid_out = clustered(rows, max_rows_per_file, key, spread)
    return spark.read.parquet(write_table(ws, laid_out, ws.path("table"), max_rows_per_file=max_rows_per_file))


OPTIMIZE_TO_NEW_LOCATION_SQL = "SELECT * FROM product_updates"


def optimize_to_new_location(spark: SparkSession, data_dir: str, output: str | None = None,
                             max_rows_per_file: int = 20_000) -> DataFrame:
    """The raw update batches clustered by id and compacted at a new location."""
    return optimize_to(spark, table_path(data_dir, UPDATES), output, max_rows_per_file=max_rows_per_file)


def recluster(spark: SparkSession, table: str, ws: Workspace, most_overlaps: int = 4,
              max_rows_per_file: int = 2_000_000) -> str | None:
    """Rewrite the files of ``table`` whose key ranges overlap too deeply; returns the new ``data_file``, if any.

    ``table`` is partitioned by ``data_file``.  Their rows are written to new files,
    clustered by key, which readers see once they are complete.  Only then are the
    old files taken out of the table: deleted if this job made them, otherwise set aside next to it.
    """
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(table).drop("data_file").schema.fields]
    stored = spark.read.schema(", ".join([*columns, "data_file string"])).parquet(table)
    replaced = [r[0] for r in recluster_files.files_to_rewrite(stored, most_overlaps).collect()]
    if not replaced:
        return None
    names = spark.createDataFrame([(name,) for name in replaced], "data_file string")
    rows = stored.join(F.broadcast(names), "data_file", "left_semi").drop("data_file")
    fresh = f"clustered-{uuid.uuid4().hex}"
    staging = ws.new_staging("recluster")
    clustered(rows, max_rows_per_file).write.option("maxRecordsPerFile", max_rows_per_file).parquet(staging)
    folders = {unquote(f.rstrip("/").rsplit("data_file=", 1)[-1]): f for f in ws.files.children(table) if "data_file=" in f}
    aside = f"{table.rstrip('/')}_replaced-{uuid.uuid4().hex}"
    ws.files.mkdirs(aside)
    if ws.owns(table):
        ws.made(aside)
    ws.commit(staging, f"{table.rstrip('/')}/data_file={fresh}")
    for name in replaced:
        ws.files.rename(folders[name], f"{aside}/{folders[name].rstrip('/').rsplit('/', 1)[-1]}")
    if ws.owns(aside):
        ws.remove(aside)
    spark.catalog.refreshByPath(table)
    return fresh


def recluster_overlaps(spark: SparkSession, data_dir: str, most_overlaps: int = 4) -> DataFrame:
    """The dimension after rewriting only files that overlap too deeply, and the file of each row that stayed."""
    ws = Workspace(spark, "recluster")
    table = ws.path("products")
    products = read_products(spark, data_dir).select(*PRODUCT_COLUMNS, "data_file")
    products.write.partitionBy("data_file").parquet(table)
    fresh = recluster(spark, table, ws, most_overlaps)
    kept = F.nullif("data_file", F.lit(fresh))
    rows = spark.read.schema(products.schema).parquet(table)
    return rows.select(*PRODUCT_COLUMNS, kept.alias("kept_file"))


def compare_stored(spark: SparkSession, source: str, target: str, key: str = "id") -> DataFrame:
    """Rows that the tables at two locations hold a different number of times; none if ``target`` is a complete copy."""
    return compare_tables.differences(spark.read.parquet(source), spark.read.parquet(target), key)


# Versions that ended by this time are archived (UTC).
ARCHIVE_UNTIL = "2025-07-01T00:00:00+00:00"

ARCHIVE_CLOSED_VERSIONS_SQL = f"""
WITH marked AS (
  SELECT *, NOT coalesce(isCurrent, false) AND coalesce(effEndDate <= {sql_ts(ARCHIVE_UNTIL)}, false) AS old
  FROM products)
SELECT {PRODUCT_COLS_SQL},
  CASE WHEN NOT old OR (id IS NOT NULL AND bool_and(old) OVER (PARTITION BY id)) THEN 'table' ELSE 'archive' END AS place
FROM marked"""


def archive_closed_versions(spark: SparkSession, data_dir: str, until: str = ARCHIVE_UNTIL,
                            output: str | None = None) -> DataFrame:
    """Split the dimension into the table that merges read and an archive of long-ended versions.

    Both parts are folders of one stored result (``place=table`` and
    ``place=archive``), published together, so a job that stops midway neither
    loses nor repeats a row.  Each ``until`` adds a result of its own under
    ``output``, and their archive folders together are the archive.
    """
    ws = Workspace(spark, "archive", output)
    placed = history.placed_versions(read_products(spark, data_dir), ts_lit(until))
    folder = ws.path(f"until={to_micros(until)}")
    ws.made_from(f"until={to_micros(until)}", products=table_stamp(spark, table_path(data_dir, "products")))
    return (spark.read.schema(placed.schema).parquet(write_table(ws, placed, folder, partition_by=["place"])))


def rollback_to_time(spark: SparkSession, data_dir: str, at: str = ROLLBACK_TO, output: str | None = None) -> DataFrame:
    """Store the dimension as it stood right after ``at`` under ``output``; read it back."""
    ws = Workspace(spark, "rollback", output)
    ws.made_from("products", products=table_stamp(spark, table_path(data_dir, "products")), at=at)
    restored = history.rollback(read_products(spark, data_dir), ts_lit(at))
    return spark.read.parquet(write_table(ws, restored, ws.path("products")))


def scd1_candidates(current: DataFrame, accepted: DataFrame) -> DataFrame:
    """Current rows (rank 0) and accepted batch rows (rank = ``batch_id``)."""
    base = current.select(*PRODUCT_COLUMNS, F.lit(0).cast("bigint").alias("_rank"))
    incoming = accepted.select(*PRODUCT_COLUMNS, F.col("batch_id").cast("bigint").alias("_rank"))
    return (base.unionByName(incoming)
            .where(F.col("id").isNotNull() & F.col("effStartDate").isNotNull()))


def latest_per_key(candidates: DataFrame) -> DataFrame:
    """Per key, the candidates with the latest start, then highest rank (ties all kept).

    Returns the product columns and ``_rank``.
    """
    best = (candidates.groupBy("id")
            .agg(F.max(F.struct("effStartDate", "_rank")).alias("_best"))
            .select("id", F.col("_best.effStartDate").alias("_s"), F.col("_best._rank").alias("_r")))
    return (candidates.join(best, (candidates["id"] == best["id"])
                            & (candidates["effStartDate"] == best["_s"])
                            & (candidates["_rank"] == best["_r"]), "left_semi")
            .select(*PRODUCT_COLUMNS, "_rank"))


CURRENT_UPSERT_SCD1_SQL = f"""
WITH {SQL_QUARANTINE},
cand AS (SELECT {PRODUCT_COLS_SQL}, 0 AS rnk FROM products WHERE isCurrent
         UNION ALL SELECT {PRODUCT_COLS_SQL}, batch_id FROM accepted),
r AS (SELECT *, rank() OVER (PARTITION BY id ORDER BY effStartDate DESC, rnk DESC) AS rk FROM cand
      WHERE id IS NOT NULL AND effStartDate IS NOT NULL)
SELECT {PRODUCT_COLS_SQL} FROM r WHERE rk = 1"""

APPEND_BATCH_SQL = f"""
SELECT {PRODUCT_COLS_SQL} FROM products
UNION ALL SELECT {PRODUCT_COLS_SQL} FROM product_updates WHERE batch_id = {SQL_B}"""

COPY_TABLE_SQL = "SELECT * FROM products"

OPTIMIZE_TABLE_SQL = f"SELECT {PRODUCT_COLS_SQL} FROM products"


def current_upsert_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """A current-only table upserted by id with the latest incoming row of each product."""
    ws = Workspace(spark, "scd1")
    products = read_products(spark, data_dir)
    updates = read_updates(spark, data_dir)
    current = write_table(ws, products.where(F.col("isCurrent")).select(*PRODUCT_COLUMNS),
                          ws.path("current", "v0"))
    accepted = (quarantine_updates(updates, products, PRODUCT_SPEC, broadcast_size(updates))
                .where(F.col("status") == ACCEPTED))
    upserted = latest_per_key(scd1_candidates(spark.read.parquet(current), accepted)).drop("_rank")
    return spark.read.parquet(write_table(ws, upserted, ws.path("current", "v1")))


def delete_superseded(listing: DataFrame, history: DataFrame, root: str, ws: Workspace) -> list[str]:
    """Explicitly delete the superseded data files of a table inside ``ws``.

    ``listing`` (path, size_bytes, modified_at) lists the table's storage
    folder ``root``; a data file is superseded when no row's ``data_file``
    names it.  Files outside the workspace are refused before anything is
    deleted.
    """
    plain_root = root.split(":", 1)[1] if root.startswith("file:") else root
    doomed = [r["path"] for r in
              layout.superseded_files(listing, history, plain_root).select("path").collect()]
    foreign = [p for p in doomed if not ws.owns(p)]
    if foreign:
        raise PermissionError(f"{len(foreign)} listed files were not created by this job")
    for path in doomed:
        ws.remove(path)
    return doomed
