"""Near-duplicate groups against comparing all pairs of fingerprints."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from chronodim.llm import simhash
from chronodim.llm.components import connected_components


def groups_of(prints, distance):
    """Smallest connected position of each fingerprint, by comparing all pairs."""
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return [root(i) for i in range(len(prints))]


def test_fingerprint_by_definition():
    text = "The quick  Brown\tfox jumps over the lazy dog"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint_of(text, 4) % 2**64 == expected
    assert simhash.fingerprint_of("A b", 4) % 2**64 == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint_of(None, 4) == simhash.fingerprint_of(" \n", 4) == 0


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_balls_leave_no_near_pair_out(distance):
    for parts in range(1, distance + 2):
        cut = simhash.segments(parts, distance)
        assert sum(bits for _, bits, _ in cut) == 64
        assert sum(radius + 1 for _, _, radius in cut) == distance + 1


@pytest.mark.parametrize("crowded,block", [(64, 4096), (2, 6)])
def test_links_join_the_same_groups_as_all_pairs(spark, crowded, block):
    draw = random.Random(4)
    prints = [0, 1, 3]
    for _ in range(25):
        chain = draw.getrandbits(64)
        for _ in range(draw.randint(1, 12)):
            prints.append(chain)
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                chain ^= 1 << bit
    prints = sorted({p - 2**64 if p >= 2**63 else p for p in prints})
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"), 4, crowded, block)
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = groups_of(prints, 4)
    assert [found.get(p, p) for p in prints] == [prints[i] for i in expected]


def test_odd_rows(spark):
    rows = [(5, None), (4, ""), (9, "one two three four five"), (9, "one two three four five"), (None, "one two three four five"),
            (7, "word " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as print", "'x' as component_id")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs, 4, 4).collect())
    assert got == [(0, 9), (4, 4), (5, 4), (7, 7), (9, 9), (9, 9)]
    assert simhash.near_duplicates(docs.limit(0), 4, 4).count() == 0


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark):
    from chronodim.llm.staging import join_groups, stored

    prints = spark.range(1000).select((F.xxhash64("id")).alias("print"))
    plan = simhash.near_links(prints, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    groups = stored(prints.withColumn("size", F.lit(1)), "test-groups")
    plan = join_groups(groups.select("print"), groups, "print", "size")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 1
