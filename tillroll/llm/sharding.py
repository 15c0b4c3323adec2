"""Resharding a stored table by minimum-cost flow: even shards with the fewest bytes moved.

The table's files are its old shards. A flow network leads every file's bytes
to the new shards: the bytes that a file keeps cost nothing, those that leave
it cost one each, and every new shard takes its share. The cheapest flow says
how many bytes go from which file to which shard. Whole blocks of rows then make up
these transfers, and only shards that lose or gain a block are written anew;
the files of all others stay and are read where they are.

A block is a run of rows of one file, so a row's shard and its place there follow from
its position, without sorting or numbering rows. The driver plans with the
sizes of blocks: ``BLOCKS`` for each shard and one for each file at most.

Defined cases: a null text has no bytes; repeated rows and rows without an id
are rows like others; with fewer rows than shards some shards stay empty; columns
named ``shard`` or ``slot`` are replaced; an empty table gives an empty table.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read
from tillroll.session import new_run_dir

#: Blocks a shard is made of, and so how evenly shards can be filled.
BLOCKS = 256


class Block(NamedTuple):
    """Rows of one file that stay together: which ones, how many and how large."""

    file: str
    block: int
    rows: int
    size: int


class Placed(NamedTuple):
    """Where a block goes and the place of its first row there; ``stays`` if its shard is left as it is."""

    file: str
    block: int
    shard: int
    first_slot: int
    stays: bool


def cheapest_flow(edges: list[tuple[object, object, int, int]], source: object, sink: object) -> list[int]:
    """How much each edge ``(from, to, capacity, cost)`` carries in the largest flow that costs least.

    Again and again, the cheapest path that has room left is filled; going back along an edge undoes it.
    """
    room = [x for _, _, capacity, _ in edges for x in (capacity, 0)]
    ends = [x for a, b, _, _ in edges for x in (b, a)]
    leaving = defaultdict(list)
    for i, (a, b, _, _) in enumerate(edges):
        leaving[a].append(2 * i)
        leaving[b].append(2 * i + 1)
    while True:
        cost, by, queue = {source: 0}, {}, deque([source])
        while queue:
            node = queue.popleft()
            for e in leaving[node]:
                price = cost[node] + (-edges[e // 2][3] if e % 2 else edges[e // 2][3])
                if room[e] and price < cost.get(ends[e], float("inf")):
                    cost[ends[e]], by[ends[e]] = price, e
                    queue.append(ends[e])
        if sink not in cost:
            return room[1::2]
        path, node = [], sink
        while node != source:
            path.append(by[node])
            node = ends[by[node] ^ 1]
        most = min(room[e] for e in path)
        for e in path:
            room[e] -= most
            room[e ^ 1] += most


def plan_transfers(held: list[int], other: int, room: list[int]) -> list[dict[int, int]]:
    """Bytes that each old shard sends to each new one, itself included, with the fewest bytes moved.

    Old shard ``i`` holds ``held[i]`` and turns into new shard ``i``, which takes
    ``room[i]``. The last row of the result is for the ``other`` bytes, which belong to no new shard yet.
    """
    shards = range(len(room))
    edges = [("all", ("old", i), held[i], 0) for i in shards] + [("all", ("old", -1), other, 0)]
    edges += [(("old", i), ("new", i), held[i], 0) for i in shards]
    edges += [(("old", i), "moved", held[i], 1) for i in shards] + [(("old", -1), "moved", other, 1)]
    edges += [("moved", ("new", j), room[j], 0) for j in shards] + [(("new", j), "full", room[j], 0) for j in shards]
    carried = {(a, b): flow for (a, b, _, _), flow in zip(edges, cheapest_flow(edges, "all", "full"), strict=True)}
    plan = [{i: carried[("old", i), ("new", i)]} for i in shards] + [{}]
    missing = [[j, carried["moved", ("new", j)]] for j in shards if carried["moved", ("new", j)]]
    for i in [*shards, -1]:
        left = carried[("old", i), "moved"]
        while left:
            shard, lacks = missing[-1]
            sent = min(left, lacks)
            plan[i][shard] = plan[i].get(shard, 0) + sent
            left -= sent
            missing[-1][1] -= sent
            if sent == lacks:
                missing.pop()
    return plan


def place_blocks(blocks: Iterable[Block], shards: int) -> list[Placed]:
    """The shard of every block. The largest files turn into the new shards, in the order of their names."""
    blocks = sorted(blocks)
    files: dict[str, int] = defaultdict(int)
    for b in blocks:
        files[b.file] += b.size
    base = {f: i for i, f in enumerate(sorted(sorted(files, key=lambda f: (-files[f], f))[:shards]))}
    held = [0] * shards
    for f, i in base.items():
        held[i] = files[f]
    total = sum(files.values())
    room = [total // shards + (i < total % shards) for i in range(shards)]
    left = plan_transfers(held, total - sum(held), room)
    goes: dict[int, list[Block]] = defaultdict(list)
    for b in sorted(blocks, key=lambda b: -b.size):
        plan = left[base.get(b.file, -1)]
        shard = max(plan, key=lambda j: (plan[j], -j))
        plan[shard] -= b.size
        goes[shard].append(b)
    n_blocks = defaultdict(int)
    for b in blocks:
        n_blocks[b.file] += 1
    out = []
    for shard, own in goes.items():
        own.sort()
        stays = all(base.get(b.file) == shard for b in own) and len(own) == n_blocks[own[0].file]
        firsts = accumulate((b.rows for b in own), initial=0)
        out += [Placed(b.file, b.block, shard, first, stays) for b, first in zip(own, firsts, strict=False)]
    return out


def reshard(stored: DataFrame, shards: int, text_col: str = "text", row_bytes: int = 8) -> DataFrame:
    """The rows of a table read from Parquet files, with their ``shard`` and their ``slot`` in it, from 0.

    Shards are nearly equal in bytes: those of the text and ``row_bytes`` for each row.
    What changes is written to the shared folder, one folder for each shard.
    """
    spark, at = stored.sparkSession, stored.metadataColumn("_metadata")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + row_bytes
    per_block = max(1, stored.count() // (shards * BLOCKS))
    file, row = at["file_path"], at["row_index"]
    blocks = (stored.select(file.alias("file"), F.floor(row / per_block).alias("block"), size.alias("size"))
              .groupBy("file", "block").agg(F.count("*").alias("rows"), F.sum("size").alias("size")))
    placed = place_blocks((Block(*b) for b in blocks.toLocalIterator()), shards)
    plan = F.broadcast(spark.createDataFrame(placed, "file string, block long, shard int, first_slot long, stays boolean"))
    # A row travels as one value, so that its column names can't clash with the ones used here.
    kept = [c for c in stored.columns if c not in ("shard", "slot")]
    rows = (stored.select(F.struct(*[stored[c] for c in kept]).alias("row"), file.alias("file"),
                          F.floor(row / per_block).alias("block"), (row % per_block).alias("nth"))
            .join(plan, ["file", "block"])
            .select("row", "shard", (F.col("first_slot") + F.col("nth")).alias("slot"), "stays"))
    path = new_run_dir(spark, "shards")
    changed = rows.where(~F.col("stays")).drop("stays")
    changed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    result = spark.read.schema(changed.schema).parquet(path)
    if any(p.stays for p in placed):
        result = result.unionByName(rows.where(F.col("stays")).drop("stays"))
    return result.select("row.*", "shard", "slot")


def run_reshard(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among 24 shards of nearly equal bytes, read back from the shards."""
    rows = reshard(read(spark, folder, "documents").select("doc_id", "text"), 24)
    return rows.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
