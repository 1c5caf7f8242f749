"""Table readers.

Tables live in one directory as ``<name>.parquet`` (a file or a folder of
files).  Readers are lazy: Spark prunes columns and pushes filters into the
Parquet scan, so a caller selecting two columns reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chronodim.spec import PRODUCT_SCHEMA

PRODUCTS = "products"
UPDATES = "product_updates"
STORAGE = "storage_files"
PART = "part"
SALES = "product_sales"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension's version rows (thirteen product columns plus ``data_file``)."""
    return read_table(spark, data_dir, PRODUCTS)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw update batches: ``batch_id``, thirteen product columns, ``loaded_at``."""
    return read_table(spark, data_dir, UPDATES)


def read_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of the dimension's storage directory: path, size, modification time."""
    return read_table(spark, data_dir, STORAGE)


def type_names(schema: T.StructType) -> dict[str, str]:
    """Column name to Spark SQL type name, such as ``decimal(10,2)``."""
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def schema_mismatches(actual: T.StructType, expected: T.StructType) -> list[str]:
    """Human-readable differences in column names, order and types."""
    problems = []
    got, want = type_names(actual), type_names(expected)
    for name, kind in want.items():
        if name not in got:
            problems.append(f"missing column {name} {kind}")
        elif got[name] != kind:
            problems.append(f"column {name} is {got[name]}, expected {kind}")
    for name in got:
        if name not in want:
            problems.append(f"unexpected column {name}")
    if not problems and list(got) != list(want):
        problems.append(f"column order {list(got)} differs from {list(want)}")
    return problems


def require_schema(df: DataFrame, expected: T.StructType, what: str) -> None:
    """Raise before any write when ``df`` does not have exactly ``expected``'s columns."""
    problems = schema_mismatches(df.schema, expected)
    if problems:
        raise ValueError(f"{what} does not match the expected schema: " + "; ".join(problems))



def with_data_file(df: DataFrame, column: str = "data_file") -> DataFrame:
    """Tag each row with the base name of the file it was read from.

    Uses the scan's ``_metadata.file_path``, so it works for any file-based
    table, including ones written without a ``data_file`` column.
    """
    from pyspark.sql import functions as F

    return df.withColumn(column, F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))


def register_views(spark: SparkSession, data_dir: str,
                   names: tuple[str, ...] = (PRODUCTS, UPDATES, STORAGE)) -> None:
    """Expose the tables of ``data_dir`` to SQL callers as temporary views."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def register_functions(spark: SparkSession, data_dir: str) -> None:
    """Let SQL callers ask for the dimension as of a time: ``SELECT * FROM products_as_of(TIMESTAMP '2025-01-01')``.

    Gives the versions valid at that time.  The function is expanded into the
    caller's query, so its filters and the columns it needs reach the Parquet scan.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PRODUCT_SCHEMA.fields)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION products_as_of(at TIMESTAMP) RETURNS TABLE ({columns}) RETURN
        SELECT {", ".join(f.name for f in PRODUCT_SCHEMA.fields)} FROM parquet.`{table_path(data_dir, PRODUCTS)}`
        WHERE effStartDate <= products_as_of.at AND (effEndDate IS NULL OR effEndDate > products_as_of.at)""")
