"""Mix sources to target weights by temperature, in DataFrame operations only.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (shares as they are). The exponent is bisected until
the weights are as even as asked for, or until no source repeats more than is
allowed. Weights become whole copies of documents: each source streams its
documents in a new random order for every pass over it, the last pass may be
partial, and the streams are laid side by side into blocks so that every block
holds the sources in their target weights.

Defined cases: a null source is a source of its own; texts count one token for
every four bytes and at least one; repeated rows are documents of their own; a
single source keeps its documents once; an empty table gives an empty table.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.tables import read, written

#: Slices of a source by a hash of its documents; a partial pass takes whole slices and orders only one,
#: which holds a few hundred megabytes of a source of tens of terabytes.
SLICES = 1 << 16

_CUTS = 32


class Mix(NamedTuple):
    """The exponent found and the tokens to give out in all."""

    exponent: float
    budget: float


def _states(sources: DataFrame, exponents: list[float], budget: float | None) -> list[tuple[float, float, float]]:
    """For each exponent: the weights' entropy, the most passes over a source, and the budget."""
    columns = []
    for a in exponents:
        power = F.pow("share", F.lit(a))
        columns += [F.sum(power), F.sum(power * F.log("share")), F.max(power / F.col("share")), F.min(power / F.col("share"))]
    row = sources.agg(F.sum("tokens"), *columns).first()
    out = []
    for i, a in enumerate(exponents):
        total, logs, most, least = row[1 + 4 * i:5 + 4 * i]
        given = budget if budget is not None else row[0] * total / least
        out.append((math.log(total) - a * logs / total, given * most / total / row[0], given))
    return out


def _bracket(sources: DataFrame, budget: float | None, holds: Callable[[tuple], bool], rounds: int = 5) -> tuple[float, float]:
    """The last exponent for which ``holds`` is true and the first for which it isn't, very close together.

    ``holds`` must turn from true to false once, or never, as the exponent grows.
    Each round tries many exponents in one job and keeps the gap between two.
    """
    low, high = 0.0, 1.0
    for _ in range(rounds):
        tries = [low + (high - low) * i / _CUTS for i in range(_CUTS + 1)]
        held = [holds(state) for state in _states(sources, tries, budget)]
        if all(held):
            return high, high
        if not any(held):
            return low, low
        last = held.index(False) - 1
        low, high = tries[last], tries[last + 1]
    return low, high


def find_mix(sources: DataFrame, evenness: float, most_passes: float, budget: float | None = None) -> Mix:
    """The largest exponent whose weights reach ``evenness``, raised as far as ``most_passes`` needs.

    ``sources`` has ``tokens`` and ``share``. Evenness is the weights' entropy over
    that of equal weights. Without a budget, it is what gives every document out at
    least once.
    """
    n = sources.count()
    if not n:
        return Mix(1.0, 0.0)
    even = _bracket(sources, budget, lambda state: state[0] >= evenness * math.log(n) - 1e-9)[0]
    few = _bracket(sources, budget, lambda state: state[1] > most_passes + 1e-9)[1]
    exponent = max(even, few)
    return Mix(exponent, _states(sources, [exponent], budget)[0][2])


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                evenness: float = 0.97, most_passes: float = 4.0, budget: float | None = None,
                block_tokens: int = 4_000_000) -> DataFrame:
    """The documents with ``copy`` (from 1), ``block`` (from 0) and ``place``, the order inside a block.

    These three replace columns of the same names.
    """
    key = F.xxhash64(id_col, text_col)
    # The row travels as one value, so that its column names can't clash with the ones used here.
    held = docs.drop("copy", "block", "place").select(
        F.struct("*").alias("_row"), F.col(id_col).alias("_id"), F.col(source_col).alias("_from"),
        key.alias("_key"), F.pmod(key, F.lit(SLICES)).cast("int").alias("_slice"),
        F.greatest(F.ceil(F.coalesce(F.octet_length(text_col), F.lit(0)) / 4), F.lit(1)).alias("_tokens"))
    slices = written(held.groupBy(F.col("_from").alias("source"), F.col("_slice").alias("slice"))
                     .agg(F.sum("_tokens").alias("tokens")), "slices")
    sums = slices.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    every = slices.agg(F.sum("tokens")).first()[0] or 1
    sources = written(sums.withColumn("share", F.col("tokens") / F.lit(float(every))), "sources")
    mix = find_mix(sources, evenness, most_passes, budget)
    weight = F.pow("share", F.lit(mix.exponent))
    whole = sources.agg(F.sum(weight)).first()[0] or 1.0
    passes = F.round(F.lit(mix.budget / whole) * weight / F.col("tokens"), 9)
    planned = sources.select("source", F.col("tokens").alias("all"), passes.alias("passes"))
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("slice")) - F.col("tokens")
    left = (F.col("passes") - F.floor("passes")) * F.col("all") - F.col("before")
    # The first slice that the last pass doesn't take whole, and the tokens it takes of it.
    cut = F.min(F.when(F.col("left") < F.col("tokens"), F.struct("slice", "left")))
    plan = written(slices.withColumn("before", before).join(planned, slices["source"].eqNullSafe(planned["source"]))
                   .select(slices["source"].alias("_source"), "passes", "slice", "tokens", left.alias("left"))
                   .groupBy("_source", "passes").agg(cut.alias("cut")), "plan")
    rows = held.join(plan, held["_from"].eqNullSafe(plan["_source"]))
    full = F.floor("passes").cast("int") + F.when(F.col("_slice") < F.col("cut.slice"), 1).otherwise(0)
    copies = rows.where(full > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), full)))
    order = Window.partitionBy("_source").orderBy("_key", "_id").rowsBetween(Window.unboundedPreceding, -1)
    last = (rows.where("_slice = cut.slice and cut.left > 0").withColumn("_taken", F.coalesce(F.sum("_tokens").over(order), F.lit(0)))
            .where("_taken < cut.left").drop("_taken").withColumn("copy", F.floor("passes").cast("int") + 1))
    return copies.unionByName(last).select("_row.*", "copy", *_lay_out(mix.budget, block_tokens))


def _lay_out(budget: float, block_tokens: int) -> list[Column]:
    """Where a copy goes: its stream's progress picks the block, a hash the place in it."""
    blocks = max(1, math.ceil(budget / block_tokens))
    chance = F.pmod(F.xxhash64("_key", "copy"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.least(F.lit(1.0), F.col("passes") - F.col("copy") + 1)
    progress = (F.col("copy") - 1 + chance * share) / F.col("passes")
    return [F.least(F.floor(progress * blocks), F.lit(blocks - 1)).cast("long").alias("block"),
            F.xxhash64("copy", "_key").alias("place")]


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to train on, how often and in what order."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "copy", "block", "place")
