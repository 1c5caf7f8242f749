"""Column roles of a type 2 dimension and the product schema."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Scd2Spec:
    """Names the key, tracked attributes and validity columns of a dimension.

    The merge and history operators are written against a spec, so the product
    dimension is one use of a general type 2 table.
    """

    key: str = "id"
    tracked: tuple[str, ...] = ()
    current: str = "isCurrent"
    start: str = "effStartDate"
    end: str = "effEndDate"
    batch: str = "batch_id"
    loaded: str = "loaded_at"
    file: str = "data_file"
    columns: tuple[str, ...] = field(default=())

    @property
    def row_columns(self) -> list[str]:
        """The stored version columns, in table order."""
        if self.columns:
            return list(self.columns)
        return [self.key, *self.tracked, self.current, self.start, self.end]

    @property
    def update_columns(self) -> list[str]:
        """Columns of a raw update row: batch id, version columns, arrival time."""
        return [self.batch, *self.row_columns, self.loaded]


# The nine tracked product attributes, in the order reports list them.
PRODUCT_TRACKED = ("name", "brand", "description", "category", "price", "color",
                   "weight", "imageUrl", "customAttribute")

PRODUCT_SPEC = Scd2Spec(tracked=PRODUCT_TRACKED)

PRODUCT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("color", T.StringType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("imageUrl", T.StringType()),
    T.StructField("customAttribute", T.StringType()),
    T.StructField("isCurrent", T.BooleanType()),
    T.StructField("effStartDate", T.TimestampType()),
    T.StructField("effEndDate", T.TimestampType()),
])

PRODUCT_COLUMNS = [f.name for f in PRODUCT_SCHEMA.fields]

UPDATE_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType())]
    + list(PRODUCT_SCHEMA.fields)
    + [T.StructField("loaded_at", T.TimestampType())]
)

UPDATE_COLUMNS = [f.name for f in UPDATE_SCHEMA.fields]
