"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; a bit is set when it is set in over half of the
hashes of the document's word shingles.  Documents whose fingerprints differ in
few bits are linked, and linked documents form groups.

Fingerprints are cut into segments.  If two of them differ in at most ``d``
bits, then in some segment they differ in so few bits that one lies in a small
Hamming ball around the other.  Every fingerprint is looked up once for each
point of its balls, and each match is verified on all 64 bits.  The number of
segments follows from the number of fingerprints; the result does not depend
on it.

A large group of near copies shares segment values.  Such crowded values are
compared in blocks of bounded size that give a spanning set of links instead of
all pairs, so no link between groups is lost and no pairs are multiplied out.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.llm.components import connected_components
from chronodim.llm.staging import join_groups, stored

SEED = 42
# A segment value held by more fingerprints than this is compared in blocks ...
CROWDED = 64
# ... of at most about this many fingerprints.
BLOCK = 4096

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingle_hashes(text: str | None, width: int) -> bytes:
    """The 8-byte hashes of all shingles of ``width`` words, repeats included, end to end.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    of fewer words has one shingle, the whole sequence; an empty one has none.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return b""
    joined = b" ".join(words)
    if len(words) <= width:
        return xxhash.xxh64_digest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-width] + 1]).tolist()
    hashed = xxhash.xxh64_digest
    return b"".join([hashed(joined[a:b], SEED) for a, b in zip(begins, ends[width - 1:].tolist())])


def fingerprint_of(text: str | None, width: int) -> int:
    """The fingerprint as a signed 64-bit number; zero for a text without words."""
    hashes = np.frombuffer(shingle_hashes(text, width), np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, width: int) -> Column:
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, width) for t in texts], dtype="int64")

    return compute(text)


def segments(parts: int, distance: int) -> list[tuple[int, int, int]]:
    """(lowest bit, bits, ball radius) of each segment.

    The radii, each plus one, add up to ``distance + 1``: were every segment
    further apart than its radius, the fingerprints would differ in more than
    ``distance`` bits.
    """
    out, low = [], 0
    for i in range(parts):
        bits = (64 - low) // (parts - i)
        radius = (distance + 1) // parts - 1 + (i < (distance + 1) % parts)
        out.append((low, bits, radius))
        low += bits
    return out


def ball(bits: int, radius: int) -> list[int]:
    """Masks of at most ``radius`` set bits out of ``bits``."""
    return [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]


def best_parts(count: int, distance: int) -> int:
    """The number of segments with the fewest lookups plus expected chance matches."""
    def cost(parts: int) -> float:
        return sum(len(ball(bits, radius)) * count * (1 + count / 2.0 ** bits)
                   for _, bits, radius in segments(parts, distance))
    return min(range(min(2, distance + 1), distance + 2), key=cost)


def spanning_links(points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between near points that connect whatever all pairs of near points would."""
    points = np.unique(points).view(np.uint64)
    left, ones, others = points, [], []
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            point = waiting.pop()
            near = np.bitwise_count(left ^ point) <= distance
            found = left[near]
            if len(found):
                left = left[~near]
                waiting.extend(found)
                ones.append(np.full(len(found), point, np.uint64))
                others.append(found)
    if not ones:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(ones).view(np.int64), np.concatenate(others).view(np.int64)


def near_links(prints: DataFrame, distance: int, crowded: int = CROWDED, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints of column ``print`` that join up all near ones."""
    cut = segments(best_parts(prints.count(), distance), distance)
    value = lambda low, bits: F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << bits) - 1))
    held = stored(prints.select("print", F.posexplode(F.array(*[value(low, bits) for low, bits, _ in cut]))
                                .alias("segment", "value")), "segments").hint("merge")

    def around(segment: int, bits: int, radius: int) -> Column:
        """Every point of the ball around the fingerprint's own value."""
        masks = F.array(*[F.lit(m).cast("long") for m in ball(bits, radius)])
        return F.transform(masks, lambda mask: F.struct(F.lit(segment).alias("segment"),
                                                        F.col(f"_{segment}").bitwiseXOR(mask).alias("value")))

    lookups = F.array(*[around(i, bits, radius) for i, (_, bits, radius) in enumerate(cut)])
    asked = (prints.select("print", *[value(low, bits).alias(f"_{i}") for i, (low, bits, _) in enumerate(cut)])
             .select(F.col("print").alias("asking"), F.explode(F.flatten(lookups)).alias("at"))
             .select("asking", "at.segment", "at.value"))
    full = stored(held.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("holders"))
                  .where(F.col("holders") > crowded), "crowded-values")
    near = (F.bit_count(F.col("asking").bitwiseXOR(F.col("print"))) <= distance) & (F.col("asking") < F.col("print"))
    on = ["segment", "value"]
    if full.isEmpty():
        return asked.join(held, on).where(near).select(F.col("asking").alias("a"), F.col("print").alias("b"))
    quiet = asked.join(held.join(full, on, "left_anti").hint("merge"), on).where(near)
    groups = stored(asked.join(full.select(*on), on), "crowded-lookups")
    sizes = groups.groupBy(*on).agg(F.ceil(F.count(F.lit(1)) / F.lit(block / 2)).alias("chunks"))
    mine = F.pmod(F.xxhash64("asking"), F.col("chunks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1),
                        lambda other: F.struct(F.least(other, "mine").alias("low"), F.greatest(other, "mine").alias("high")))
    dealt = (groups.join(sizes, on).withColumn("mine", mine)
             .select(*on, "asking", F.explode(pairs).alias("pair")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(rows["asking"].to_numpy(), distance)
        return pd.DataFrame({"a": a, "b": b})

    busy = dealt.groupBy(*on, "pair").applyInPandas(compare, "a long, b long")
    return quiet.select(F.col("asking").alias("a"), F.col("print").alias("b")).unionByName(busy)


def near_duplicates(docs: DataFrame, width: int, distance: int, id_column: str = "doc_id",
                    text_column: str = "text", crowded: int = CROWDED, block: int = BLOCK) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits.

    Returns ``doc_id``, ``print`` (signed 64-bit fingerprint) and
    ``component_id``, the smallest id of the documents that a chain of links
    reaches.  Documents without words have fingerprint zero and are linked like
    any other.  A row without an id is grouped too; its group's id is null
    only if no member has one.  Repeated rows share a group.
    """
    rows = stored(docs.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), width).alias("print")),
                  "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id")),
                    "distinct-fingerprints")
    member = connected_components(near_links(prints.select("print"), distance, crowded, block))
    placed = prints.join(member.withColumnRenamed("node", "print").hint("merge"), "print", "left")
    placed = stored(placed.withColumn("component", F.coalesce("component", "print")), "print-components")
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("size"))
    named = stored(join_groups(placed.drop("first_id"), stored(lowest, "components"), "component", "size")
                   .select("print", "copies", "component_id"), "named-fingerprints")
    return join_groups(rows, named, "print", "copies").select("doc_id", "print", "component_id")
