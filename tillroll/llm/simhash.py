"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; each is the majority vote of the same bit of the
hashes of all word shingles. Two documents are linked when their fingerprints
differ in at most ``max_bits`` bits, and linked documents form groups.

Fingerprints are cut into segments. If two of them differ in few bits, at
least one segment differs in fewer still, so it is enough to look up the small
Hamming ball around each segment in a table of segments and to check the whole
distance of what is found. Copies share one fingerprint and enter once.

A segment value shared by very many different fingerprints would make its
pairs grow with the square of the group. Such crowded fingerprints are linked
through their neighbours instead: two fingerprints lie within ``max_bits``
exactly when the balls of half that radius around them meet, so everyone who
meets in a neighbour is hung below the smallest document there. No link is
lost and no group is compared pair by pair.

Defined cases: null and empty texts have fingerprint zero and are linked like
any other; a text with fewer words than a shingle is hashed whole; rows
without an id get a fingerprint and no group; an empty table gives an empty
table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.tables import read, written
from tillroll.llm.words import pieces

_BITS = 64
_SHINGLES_AT_ONCE = 200_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of one whole text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    starts = ends - size
    if len(words) > shingle_words:
        starts, ends = starts[:len(words) - shingle_words + 1], ends[shingle_words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    votes, digest = np.zeros(_BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        spans = zip(starts[at:at + _SHINGLES_AT_ONCE].tolist(), ends[at:at + _SHINGLES_AT_ONCE].tolist(), strict=True)
        hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.dtype(">u8"))
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def simhash(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Rows ``(id, simhash)`` with the fingerprint as a signed 64-bit number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                marks = np.array([fingerprint(t, shingle_words) for t in piece.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(marks.view(np.int64))], ["id", "simhash"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(hashed, rows.select("id", F.lit(0).cast("long").alias("simhash")).schema)


def _segments(count: int, max_bits: int) -> list[tuple[int, int, int]]:
    """Per segment its lowest bit, its width and the distance up to which it is searched.

    The searched distances add up to ``max_bits - count + 1``, the least that
    finds every pair; a segment whose share is below zero is left out.
    """
    spare, edges = max_bits - count + 1, [round(i * _BITS / count) for i in range(count + 1)]
    share, extra = divmod(spare, count)
    return [(low, high - low, share + (i < extra)) for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
            if share + (i < extra) >= 0]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _ball(width: int, radius: int) -> Column:
    """All patterns of at most ``radius`` set bits among the lowest ``width``, as a literal array."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    return F.expr("array(" + ",".join(f"{_signed(m)}L" if m != 2**63 else "shiftleft(1L, 63)" for m in masks) + ")")


def near_links(marks: DataFrame, max_bits: int = 2, segments: int = 2, crowded: int = 64) -> DataFrame:
    """Links ``(a, b)`` joining every two rows of ``marks(simhash, rep)`` within ``max_bits`` bits.

    Each ``simhash`` must stand in one row. Close rows may be linked through
    others; their connected groups are exactly those of all close pairs. A segment
    value held by more than ``crowded`` fingerprints is linked through neighbours.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    table = probes = None
    for i, (low, width, radius) in enumerate(_segments(segments, max_bits)):
        part = F.shiftrightunsigned("simhash", low).bitwiseAND(F.lit(_signed(2**width - 1)).cast("long"))
        own = marks.select("simhash", "rep", F.lit(i).alias("segment"), part.alias("value"))
        seen = own.select("simhash", "rep", "segment",
                          F.explode(F.filter(F.transform(_ball(width, radius), lambda m: F.col("value").bitwiseXOR(m)),
                                             lambda v: v >= F.col("value"))).alias("value"))
        table, probes = (own, seen) if table is None else (table.unionByName(own), probes.unionByName(seen))
    key = ["segment", "value"]
    full = written(table.groupBy(*key).agg(F.count("*").alias("held")).where(F.col("held") > crowded).select(*key), "crowded")
    t = table.join(full, key, "left_anti").select(*key, F.col("simhash").alias("found"), F.col("rep").alias("b"))
    pairs = (probes.join(t, key)
             .where((F.col("simhash") != F.col("found"))
                    & (F.bit_count(F.col("simhash").bitwiseXOR(F.col("found"))) <= max_bits))
             .select(F.col("rep").alias("a"), "b"))
    meeting = (table.unionByName(probes).join(full, key, "left_semi").select("simhash", "rep").distinct()
               .select("rep", F.explode(F.transform(_ball(_BITS, max_bits // 2), lambda m: F.col("simhash").bitwiseXOR(m)))
                       .alias("neighbour")))
    hubs = meeting.groupBy("neighbour").agg(F.min("rep").alias("a"), F.max("rep").alias("last")).where("a < last")
    return pairs.unionByName(meeting.join(hubs, "neighbour").where("rep > a").select("a", F.col("rep").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                          max_bits: int = 2, segments: int = 2) -> DataFrame:
    """Rows ``(id, simhash, component)``; a component is named by its smallest document id."""
    marks = written(simhash(docs, id_col, text_col, shingle_words), "simhash")
    classes = written(marks.where("id is not null").groupBy("simhash").agg(F.min("id").alias("rep")), "classes")
    groups = connected_components(near_links(classes, max_bits, segments), "a", "b")
    named = (classes.join(groups, classes["rep"] == groups["node"], "left")
             .select("simhash", F.coalesce("component", "rep").alias("component")))
    return (marks.join(named, "simhash", "left")
            .select("id", "simhash", F.when(F.col("id").isNotNull(), F.col("component")).alias("component")))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                       max_bits: int = 2) -> DataFrame:
    """The documents that name their group; rows without an id stay, as do rows that repeat an id."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    gone = written(groups.where(F.col("id") != F.col("component")).select(F.col("id").alias(id_col)).distinct(), "copies")
    return docs.join(gone, id_col, "left_anti")


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among the documents it is linked to."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))
