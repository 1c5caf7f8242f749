"""Hilbert order, shards, clusters and fill-in-the-middle examples against plain versions."""

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronodim.llm import centroids, fill_in_middle, queries, sharding
from chronodim.llm.hilbert import hilbert_index
from tests.support import data_dir


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 3), (6, 2)])
def test_each_step_on_the_curve_leads_to_a_neighbour(spark, dimensions, bits):
    every = spark.range(1 << dimensions * bits)
    cells = [F.shiftright("id", bits * i).bitwiseAND((1 << bits) - 1) for i in range(dimensions)]
    path = [r[1:] for r in sorted(every.select(hilbert_index(cells, bits), *cells).collect())]
    assert len(set(path)) == len(path)
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in itertools.pairwise(path))


def test_shards_are_even_whole_and_skippable(spark):
    docs = spark.range(1000).select("id", F.concat(F.lit("s"), F.col("id") % 20).alias("source"),
                                    F.pmod(F.xxhash64("id"), F.lit(5000)).alias("size"), F.lit("x").alias("shard"))
    placed = sharding.curve_shards(docs, ["source", "size"], 7)
    assert placed.columns == ["id", "source", "size", "shard", "slot", "curve"]
    rows = placed.collect()
    by_shard = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert sorted(r.id for r in rows) == list(range(1000))
    assert {len(v) for v in by_shard.values()} == {142, 143} and all(v == list(range(len(v))) for v in by_shard.values())
    order = [r.curve for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert order == sorted(order)
    # A filter on either column alone leaves out shards.
    spans = [({r.source for r in rows if r.shard == s}, [r["size"] for r in rows if r.shard == s]) for s in range(7)]
    assert np.mean([len(sources) for sources, _ in spans]) < 15
    assert np.mean([max(sizes) - min(sizes) for _, sizes in spans]) < 4000
    again = sharding.curve_shards(docs.repartition(5, "size"), ["source", "size"], 7)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_odd_rows_have_shards_too(spark):
    rows = [(1, None, 5), (1, None, 5), (None, "a", None), (2, "a", 7), (3, "b" * 100_000, 1)]
    placed = sharding.curve_shards(spark.createDataFrame(rows, "id long, source string, size long"), ["source", "size"], 8)
    got = placed.select("shard", "slot").collect()
    assert len({r.shard for r in got}) == 5 and {r.slot for r in got} == {0}
    empty = spark.createDataFrame([], "id long, source string, size long")
    assert sharding.curve_shards(empty, ["source", "size"], 8).isEmpty()


def test_document_shards(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").toPandas()
    got = queries.document_shards(spark, folder).toPandas()
    assert sorted(got.doc_id) == sorted(docs.doc_id)
    assert np.ptp(got.groupby("shard").size()) <= 1
    assert got["size"].sum() == docs.text.fillna("").str.encode("utf-8").str.len().sum() + len(docs)


def plain_clusters(points, count, rounds, seed=1):
    """Every vector compared with every centroid."""
    first = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:count]
    middles = [points[i] for i in first]
    away = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    choose = lambda p: min(range(len(middles)), key=lambda c: (away(p, middles[c]), c))
    for _ in range(rounds):
        own = {i: choose(p) for i, p in points.items()}
        for c in range(len(middles)):
            held = [points[i] for i in points if own[i] == c]
            if held:
                middles[c] = [sum(column) // len(held) for column in zip(*held)]
    return {i: (choose(p), away(p, middles[choose(p)]), hashlib.sha256(",".join(map(str, middles[choose(p)])).encode())
                .hexdigest()) for i, p in points.items()}


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_clusters_match_a_plain_search(spark, spread):
    draw = np.random.default_rng(5)
    middles = draw.normal(size=(6, 5))
    vectors = {i: (middles[i % 6] + draw.normal(size=5) * spread).astype(np.float32).tolist() for i in range(900)}
    vectors |= {i: vectors[0] for i in range(900, 1300)}
    odd = [(2000, None), (2001, [1.0]), (2002, [1.0, None, 1.0, 1.0, 1.0]), (2003, [1.0, float("nan"), 1.0, 1.0, 1.0]),
           (2004, [float("-inf")] * 5)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").withColumn("cluster", F.lit("x"))
    got = centroids.cluster(table.repartition(3), 5, 8, 3).collect()
    expected = plain_clusters({i: [int(np.floor(64 * float(x))) for x in v] for i, v in vectors.items()}, 8, 3)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in got} == expected
    assert {r.inertia for r in got} == {sum(d for _, d, _ in expected.values())}
    assert all(r.cluster_inertia == sum(d for c, d, _ in expected.values() if c == r.cluster) for r in got[:50])


def test_a_box_never_hides_the_nearest_centroid():
    draw = np.random.default_rng(1)
    dropped = 0
    for _ in range(200):
        points, middles = draw.integers(-9, 9, (20, 3)) // 3 + draw.integers(-20, 20, 3), draw.integers(-30, 30, (9, 3))
        low, high = points.min(0), points.max(0)
        choice, distance = centroids.nearest(points, low, high, middles)
        every = ((points[:, None] - middles) ** 2).sum(2)
        assert (choice == every.argmin(1)).all() and (distance == every.min(1)).all()
        dropped += 9 - len(centroids.candidates(low, high, middles))
    assert dropped > 800


def test_few_repeated_and_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    got = centroids.cluster(spark.createDataFrame([(None, [0.5, 3e9]), (1, [0.5, 0.5]), (1, [0.5, 0.5])], kind), 2, 16, 3)
    assert sorted(r.distance for r in got.collect()) == [0, 0, 0]
    assert centroids.cluster(spark.createDataFrame([], kind), 2, 16, 3).isEmpty()


# Texts made up to hold every odd case of cutting and restoring.
TEXTS = [None, "", "\n", "\n\n", "one", "one\n", "a\nb\nc", "é\n€\U0001f600\n", "\U0001f600", "has <P> mark\nand more",
         "<", "S>\n<", "x\r\ny", "\u0000\n\u0000", "word é " * 100_000 + "\nend", "a\nb\nc"]


def plain_example(text, key, unit, spm):
    """The example put together from Python strings."""
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = [line for line in text.replace("\n", "\n\0\0\0").split("\0\0\0") if line] if unit == "lines" else list(text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in fill_in_middle.MARKS):
        return len(units), "plain", None, None, text
    if h[3] % 100 < spm:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["lines", "characters"])
def test_examples_match_plain_cuts_and_can_be_restored(spark, unit):
    rows = [(i, text) for i, text in enumerate(TEXTS * 6)] + [(None, "a\nb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    made = docs.select("doc_id", "text", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id"), unit).alias("made"))
    got = made.select("*", fill_in_middle.restored(F.col("made.output"), F.col("made.form")).alias("back")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r.made) == plain_example(r.text, r.doc_id, unit, 50), r.text[:50]
        assert r.back == (r.text or "")
    assert {r.made.form for r in got} == {"plain", "psm", "spm"}


def test_shares_of_cut_texts_and_marks(spark):
    docs = spark.range(2000).select("id", F.lit("a\nb\nc").alias("text"))
    made = docs.select(fill_in_middle.fill_in_middle(F.col("text"), F.col("id"), percent=30, suffix_first=0).alias("made"))
    counts = {r.form: r["count"] for r in made.groupBy("made.form").count().collect()}
    assert set(counts) == {"plain", "psm"} and 500 < counts["psm"] < 700
    with pytest.raises(ValueError, match="mistaken"):
        fill_in_middle.fill_in_middle(F.col("text"), F.col("id"), marks=("<P>", "<S>", "P"))
    assert docs.limit(0).select(fill_in_middle.fill_in_middle(F.col("text"), F.col("id"))).isEmpty()
