"""Tables bucketed and sorted by a key, so that joins on the key need not shuffle them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def open_bucketed(spark: SparkSession, path: str, columns: str, key: str, buckets: int) -> str:
    """Name under which the session knows the bucketed table at ``path``, new or written before.

    ``columns`` are its names and types.  The number of buckets must be the one
    it was written with.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def store_bucketed(rows: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``rows`` to the new folder ``path``, one sorted file for each bucket of ``key``; read them back."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    name = open_bucketed(rows.sparkSession, path, columns, key, buckets)
    rows.repartition(buckets, key).sortWithinPartitions(key).write.insertInto(name)
    return rows.sparkSession.table(name)
