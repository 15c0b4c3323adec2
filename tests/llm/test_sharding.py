"""Resharding: cheapest flows against an exhaustive search, and whole tables with rows that stay where they are."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from tillroll.llm import sharding


def by_brute_force(edges, source, sink):
    """The largest flow and its least cost."""
    best = (0, 0)
    for flow in itertools.product(*(range(e[2] + 1) for e in edges)):
        net = Counter()
        for (a, b, _, _), x in zip(edges, flow, strict=True):
            net[a] -= x
            net[b] += x
        if all(x == 0 for node, x in net.items() if node not in (source, sink)) and net[sink] >= 0:
            best = min(best, (-net[sink], sum(x * e[3] for x, e in zip(flow, edges, strict=True))))
    return -best[0], best[1]


def test_cheapest_flow_matches_exhaustive_search():
    rng = random.Random(2)
    for _ in range(60):
        pairs = rng.sample([(a, b) for a in range(4) for b in range(4) if a != b and b != 0 and a != 3], 6)
        edges = [(a, b, rng.randint(0, 2), rng.randint(0, 3)) for a, b in pairs]
        flow = sharding.cheapest_flow(edges, 0, 3)
        sent = sum(x for x, e in zip(flow, edges, strict=True) if e[1] == 3)
        assert (sent, sum(x * e[3] for x, e in zip(flow, edges, strict=True))) == by_brute_force(edges, 0, 3)


def test_transfers_fill_every_shard_and_move_only_what_they_must():
    rng = random.Random(3)
    for shards in (1, 2, 7, 30):
        held, other = [rng.randint(0, 900) for _ in range(shards)], rng.randint(0, 500)
        total = sum(held) + other
        room = [total // shards + (i < total % shards) for i in range(shards)]
        plan = sharding.plan_transfers(held, other, room)
        assert [sum(p.values()) for p in plan] == [*held, other]
        assert [sum(p.get(j, 0) for p in plan) for j in range(shards)] == room
        assert sum(plan[i].get(i, 0) for i in range(shards)) == sum(map(min, held, room))


def test_every_row_gets_a_place_in_an_even_shard(spark, scratch):
    """Made-up rows: one file far larger than the others, null and repeated texts, columns named like the result's."""
    rng = random.Random(4)
    rows = [(None if i % 50 == 0 else i // 2, None if i % 9 == 0 else "é" * rng.randint(0, 200), i, "x", "y") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, slot int, row string, file string")
    for i, part in enumerate((rows[:2500], rows[2500:2600], rows[2600:])):
        spark.createDataFrame(part, table.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/docs/part={i}")
    stored = spark.read.parquet(*[f"{scratch}/docs/part={i}" for i in range(3)])
    got = sharding.reshard(stored, 5).cache()
    assert got.drop("shard", "slot").exceptAll(stored.drop("slot")).count() == 0 and got.count() == 3000
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)
    shards = got.groupBy("shard").agg(F.count("*").alias("n"), size.alias("size"), F.collect_set("slot").alias("slots")).collect()
    assert [sorted(s.slots) for s in shards] == [list(range(s.n)) for s in shards]
    assert len(shards) == 5 and max(s.size for s in shards) - min(s.size for s in shards) <= 408


def test_even_shards_stay_where_they_are(spark, scratch):
    for i in range(4):
        spark.range(100 * i, 100 * i + 100, 1, 1).select(F.col("id").alias("doc_id"), F.lit("same").alias("text")).write.mode(
            "append").parquet(f"{scratch}/docs")
    stored = spark.read.parquet(f"{scratch}/docs")
    files = sorted(stored.groupBy(F.col("_metadata.file_path").alias("f")).count().collect())
    assert [f["count"] for f in files] == [100] * 4
    placed = sharding.place_blocks([sharding.Block(f["f"], b, 10, 120) for f in files for b in range(10)], 4)
    assert all(p.stays for p in placed) and len({(p.shard, p.file) for p in placed}) == 4
    got = sharding.reshard(stored, 4)
    name = lambda path: path.rsplit("/", 1)[-1]
    assert {name(f) for f in got.inputFiles()} >= {name(f["f"]) for f in files} and got.distinct().count() == 400


def test_fewer_rows_than_shards_and_none_at_all(spark, scratch):
    spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string").coalesce(1).write.parquet(f"{scratch}/few")
    few = spark.read.parquet(f"{scratch}/few")
    assert sorted(r.slot for r in sharding.reshard(few, 24).collect()) == [0, 0]
    few.where("false").write.parquet(f"{scratch}/none")
    none = sharding.reshard(spark.read.parquet(f"{scratch}/none"), 24)
    assert none.count() == 0 and none.columns == ["doc_id", "text", "shard", "slot"]
