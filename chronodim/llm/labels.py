"""Labelled rows for the classifiers: the fold they may learn from, and a bounded sample of it."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """True for documents kept from training: ``crc32`` of the id's text falls into ``fold``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def even_sample(labelled: DataFrame, rows: int, key: str, max_labels: int = 1000) -> tuple[DataFrame, dict]:
    """About ``rows`` rows of ``labelled``, shared evenly between the values of ``label``.

    Rows are drawn by a hash of ``key``, so the sample does not depend on how
    the table is partitioned.  Also returns the number of rows of each label in
    the whole table.  Rows without a label or key are left out.
    """
    rated = labelled.where(F.col("label").isNotNull() & F.col(key).isNotNull())
    counts = {r["label"]: r["count"] for r in rated.groupBy("label").count().orderBy("label").take(max_labels + 1)}
    if len(counts) > max_labels:
        raise ValueError(f"more than {max_labels} different labels")
    left, chance = rows, F.pmod(F.xxhash64(F.lit("even sample"), key), F.lit(1 << 20))
    wanted = F.lit(False)
    for i, (label, count) in enumerate(sorted(counts.items(), key=lambda x: (x[1], str(x[0])))):
        share = min(count, left // (len(counts) - i))
        left -= share
        wanted = wanted | ((F.col("label") == F.lit(label)) & (chance < F.lit(share / count * (1 << 20))))
    return rated.where(wanted), counts


def collected(sample: DataFrame) -> pd.DataFrame:
    """``text`` and ``label`` of a bounded sample, in an order that reruns repeat."""
    rows = sample.where(F.col("text").isNotNull()).select("text", "label").toArrow().to_pandas()
    return rows.sort_values(["label", "text"], ignore_index=True).sample(frac=1, random_state=1, ignore_index=True)
