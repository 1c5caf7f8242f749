"""Point-in-time lookups: the version of a key that was valid at a row's own time.

Rows and versions are laid out together by key and time and read once in that
order, so the work grows with their sum, also for a key that holds a large share
of both.  Versions may overlap, leave gaps or be stored twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.operators import ordered
from chronodim.spec import PRODUCT_SPEC, Scd2Spec

# End of an open version, in microseconds.
_OPEN = (1 << 63) - 1
_GROUP = ["_key", ordered.CHUNK]


class ValidVersions:
    """The versions of one key that can still be the answer, the preferred one last.

    Versions are added in order of preference.  One that ends no later than a
    preferred one never is the answer again and is dropped, so end times fall
    towards the preferred end of the list.
    """

    def __init__(self):
        self.left: list[tuple] = []

    def add(self, end: int, start: int, version: int | pa.Scalar) -> None:
        while self.left and self.left[-1][0] <= end:
            self.left.pop()
        self.left.append((end, start, version))

    def at(self, time: int) -> int | None:
        """The version valid at ``time``; times must not go back."""
        while self.left and self.left[-1][0] <= time:
            self.left.pop()
        return self.left[-1][2] if self.left else None


def _in_order(rows: DataFrame) -> DataFrame:
    """Each key's versions and rows by time; at one time, versions first and the preferred one last."""
    return ordered.in_turn(rows, _GROUP, [ordered.ORDER, F.col("_version").isNull(), "_version"])


def _columns(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*[batch.column(c).to_pylist() for c in names])


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the input, with the version valid at their time.

    Versions are told apart by their place and stay in Arrow; those that earlier batches leave come first.
    """
    valid, earlier = ValidVersions(), None
    for batch in batches:
        at = batch.schema.get_field_index("_version")
        versions = batch.column(at)
        known = versions if earlier is None else pa.concat_arrays([earlier, versions])
        first = len(known) - len(versions)
        places, found = [], []
        asks = versions.is_null().to_pylist()
        for place, (turn, time, end) in enumerate(_columns(batch, "_turn", ordered.ORDER, "_end")):
            if turn == 1:
                valid = ValidVersions()
            if asks[place]:
                places.append(place)
                found.append(valid.at(time))
            else:
                valid.add(end, time, first + place)
        rows = batch.take(pa.array(places, pa.int64()))
        yield rows.set_column(at, batch.schema.field(at), known.take(pa.array(found, pa.int64())))
        earlier = known.take(pa.array([place for _, _, place in valid.left], pa.int64()))
        valid.left = [(end, start, place) for place, (end, start, _) in enumerate(valid.left)]


def _still_valid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The versions that each chunk leaves to the chunks after it."""
    group, valid, schema = None, ValidVersions(), None

    def left() -> pa.RecordBatch:
        rows = [(*group, start, end, version.as_py(), turn) for turn, (end, start, version) in enumerate(valid.left)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        schema = batch.schema
        columns = _columns(batch, "_turn", *_GROUP, ordered.ORDER, "_end")
        for (turn, key, chunk, time, end), version in zip(columns, batch.column("_version")):
            if turn == 1:
                if group:
                    yield left()
                group, valid = (key, chunk), ValidVersions()
            valid.add(end, time, version)
    if group:
        yield left()


def _carried(cut: DataFrame) -> DataFrame:
    """Versions of keys cut into chunks, repeated in each later chunk that they reach into."""
    columns = [*_GROUP, ordered.ORDER, "_end", "_version"]
    versions = _in_order(cut.where(F.col("_version").isNotNull()).select(*columns))
    left = versions.mapInArrow(_still_valid, versions.schema)
    # Only hot keys are cut, and the number of their chunks is bounded.
    later = cut.groupBy("_key", F.col(ordered.CHUNK).alias("_later")).agg(F.min(ordered.ORDER).alias("_first"))
    return (left.join(F.broadcast(later), "_key").where((F.col("_later") > F.col(ordered.CHUNK)) & (F.col("_end") > F.col("_first")))
            .withColumn(ordered.CHUNK, F.col("_later")).select(*columns))


def version_at(rows: DataFrame, history: DataFrame, key: str, at: str, wanted: list[str],
               spec: Scd2Spec = PRODUCT_SPEC, target_rows: int = ordered.TARGET_CHUNK_ROWS) -> DataFrame:
    """Add ``version_start`` and the ``wanted`` columns of the version valid at time ``at``.

    Of several valid versions the latest start wins, then the greatest values of
    ``wanted`` in their order, NULL lowest.  Every row stays, repeats included;
    without a valid version, a key or a time the new columns are NULL.
    """
    start, end = F.col(spec.start), F.col(spec.end)
    version = F.struct(*wanted, start.alias("version_start"))
    versions = (history.where(F.col(spec.key).isNotNull() & start.isNotNull() & (end.isNull() | (end > start)))
                .select(F.col(spec.key).alias("_key"), start.alias("_at"),
                        F.coalesce(F.unix_micros(end), F.lit(_OPEN)).alias("_end"), version.alias("_version")))
    placed = F.col(key).isNotNull() & F.col(at).isNotNull()
    asking = rows.where(placed).withColumns({"_key": F.col(key), "_at": F.col(at)})
    events, split, tasks = ordered.cut_keys(asking.unionByName(versions, allowMissingColumns=True), "_key", "_at", target_rows)
    if split:
        events = events.unionByName(_carried(ordered.cut_rows(events)), allowMissingColumns=True)
    columns = [*rows.columns, *_GROUP, ordered.ORDER, "_end", "_version"]
    events = _in_order(ordered.laid_out(events.select(*columns), "_key", split, tasks))
    answered = events.mapInArrow(_answers, events.schema)
    others = rows.where(~placed).withColumn("_version", F.lit(None).cast(events.schema["_version"].dataType))
    return (answered.select(*rows.columns, "_version").unionByName(others)
            .select(*rows.columns, *[F.col(f"_version.{c}").alias(c) for c in ("version_start", *wanted)]))


def latest_current(history: DataFrame, ranked: list[str], spec: Scd2Spec = PRODUCT_SPEC) -> DataFrame:
    """One current version for each key: the latest start (NULL earliest), then the greatest ``ranked`` values."""
    best = F.max(F.struct(spec.start, *ranked)).alias("_best")
    return (history.where(F.col(spec.current) & F.col(spec.key).isNotNull()).groupBy(spec.key).agg(best)
            .select(spec.key, *[F.col(f"_best.{c}").alias(c) for c in ranked]))
