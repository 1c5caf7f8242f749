"""Archives read back, also when damaged; language-model scores and mixing against plain versions."""

import math
from collections import Counter

from pyspark.sql import functions as F

from chronodim.llm import lm_scoring, mixing, warc


def archive(spark, path, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary").coalesce(1)
    warc.write_archives(pages, path)
    return b"".join(r.content for r in spark.read.format("binaryFile").load(path).collect())


def test_round_trip(spark, scratch):
    rows = [(1, "http://a/", b"same"), (2, None, b"same"), (3, "http://b/\r\nX: y", bytes(range(256)) * 50), (4, "u", None), (5, "u", b"")]
    archive(spark, scratch + "/a", rows)
    got = {r.record_id: r for r in warc.read_archives(spark, scratch + "/a").collect()}
    assert {k[10:-1]: (r.record_type, r.refers_to, r.payload_bytes, r.problem) for k, r in got.items()} == {
        "1": ("revisit", "<urn:page:2>", 4, None), "2": ("response", None, 4, None), "3": ("response", None, 12800, None),
        "4": ("revisit", "<urn:page:5>", 0, None), "5": ("response", None, 0, None)}
    assert bytes(got["<urn:page:3>"].payload) == rows[2][2]


def test_damage_costs_only_the_damaged_records(spark, scratch):
    data = archive(spark, scratch + "/b", [(i, "http://a/", f"page {i} ".encode() * 40) for i in range(8)])
    records = list(warc.salvage(data))
    assert len(records) == 8 and not any(r.problem for r in records)
    hurt = bytearray(data)
    hurt[records[3].offset + records[3].length // 2] ^= 0xFF
    found = list(warc.salvage(bytes(hurt[:-40])))
    assert len([r for r in found if not r.problem]) == 6
    gaps = [r for r in found if r.problem]
    assert gaps[0].offset == records[3].offset and gaps[0].length >= records[3].length
    plain = b"".join(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\n" + x + b"\r\n\r\n" for x in (b"one", b"twoo", b"six"))
    assert [(r.block, bool(r.problem)) for r in warc.salvage(plain)] == [(b"one", False), (b"", True), (b"six", False)]
    assert list(warc.salvage(b"")) == []


def test_backoff_scores_by_definition(spark):
    texts = {1: "the cat sat on the mat", 2: "The cat sat", 3: "a new dog", 4: None, 5: "mat", 6: "the cat ran on"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("block", F.lit("x"))
    words = {k: (t or "").lower().split() for k, t in texts.items()}
    ones, twos = Counter(w for v in words.values() for w in v), Counter(p for v in words.values() for p in zip(v, v[1:]))
    for block_words, slice_words in ((400_000, 4_000_000), (5, 2)):
        found = {r.doc_id: r for r in lm_scoring.score(docs, block_words=block_words, slice_words=slice_words).collect()}
        assert set(found) == set(texts) and found[4].score is None
        for k, v in words.items():
            own, pairs, total = Counter(v), Counter(zip(v, v[1:])), 0.0
            for i, w in enumerate(v):
                pair = (v[i - 1], w) if i else None
                if pair and twos[pair] > pairs[pair]:
                    total += math.log((twos[pair] - pairs[pair]) / (ones[pair[0]] - own[pair[0]]))
                else:
                    share = max(ones[w] - own[w], 0.5) / (sum(ones.values()) - len(v))
                    total += math.log(share * (lm_scoring.BACKOFF if i else 1))
            assert not v or abs(found[k].log_score - total) < 1e-4


def test_mix_meets_its_targets(spark):
    sizes = {"a": 400, "b": 10, "c": 50, None: 90}
    rows = [(i, s, "w " * (1 + i % 7)) for s, n in sizes.items() for i in range(n)] + [(7, "c", None), (None, "c", "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("key", F.lit(1))
    mixed = mixing.mix(docs, (1, 2, 3)).cache()
    assert mixed.count() == len(rows)
    by = {r.source: r for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                                           F.first("source_size").alias("size"),
                                                           F.max(F.try_divide("taken", "size")).alias("most")).collect()}
    total, weights = sum(r["size"] for r in by.values()), {"a": 1, "b": 2, "c": 3, None: 1}
    target = {s: 0.0 for s in by}
    for _ in range(10):
        open_ = [s for s in by if target[s] < 3 * by[s]["size"]]
        left = total - sum(target.values())
        for s in open_:
            target[s] = min(3 * by[s]["size"], target[s] + left * weights[s] / sum(weights[x] for x in open_))
    for s, r in by.items():
        assert abs(r.target - target[s]) < 1e-6 and abs(r.taken - r.target) <= 1 and r.most <= 3
    assert mixing.mix(docs.limit(0), (1, 2, 3)).count() == 0
