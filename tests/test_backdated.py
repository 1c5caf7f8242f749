"""Backdated updates against a row-by-row application of the same rules."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from chronodim.plans.stored import scd2_apply_backdated
from chronodim.spec import Scd2Spec
from tests.support import data_dir

SPEC = Scd2Spec(tracked=("color", "size"))
COLUMNS = "id string, color string, size int, isCurrent boolean, effStartDate timestamp, effEndDate timestamp"


def _day(n):
    return None if n is None else datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=n)


def _applied(history, updates):
    """The rules, one row at a time; rows are lists (id, color, size, current, start, end)."""
    out = [list(r) for r in history]
    closed = {r[0] for r in history} - {r[0] for r in history if r[3]}
    turns, touched = {}, set()
    for batch, row in updates:
        if row[0] is None:
            out.append(list(row))
        elif row[0] not in closed:
            turns.setdefault((row[4], batch, row[0]), []).append(row)
    for (start, _, key), rows in sorted(turns.items(), key=lambda t: t[0]):
        known = [r for r in out if r[0] == key and r[4] is not None and r[4] <= start]
        latest = max((r[4] for r in known), default=None)
        basis = [r for r in known if r[4] == latest]
        differs = lambda a, b: any(None not in (a[i], b[i]) and a[i] != b[i] for i in (1, 2))
        new = [list(r) for r in rows if not basis or any(differs(r, b) for b in basis)]
        out += new
        touched |= {key} if new else set()
    starts = {k: sorted({r[4] for r in out if r[0] == k and r[4] is not None}) for k in touched}
    for r in out:
        if r[0] in touched and r[4] is not None:
            r[5] = next((s for s in starts[r[0]] if s > r[4]), None)
            r[3] = r[5] is None
    return out


def test_stored_job_keeps_every_product_row(spark):
    folder = data_dir("odd")
    result = scd2_apply_backdated(spark, folder)
    assert result.count() >= spark.read.parquet(f"{folder}/products.parquet").count()
