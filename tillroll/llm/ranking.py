"""Ranked lexical search by a pipeline of term owners.

Every term of the queries belongs to one owner: the first owns the rarest
terms, each next one terms four times as frequent. An item's bundle carries its
terms and a sparse set of document accumulators from owner to owner. Each owner
adds what its posting lists contribute, and after the last one the best
documents are selected. Bundles and posting lists are cut into parts by
document, so that every machine is busy at every stage and no task holds an
item's or a frequent term's documents all at once.

Accumulators stay sparse without losing anything: after each stage the k-th
best score so far is a lower bound of the final one, and what the remaining
owners can add to an item at most is known. A document that can no longer reach
the bound is let go. As rare terms come first, few documents are ever carried.

All contributions are integers, so results don't depend on the order of sums:

    term's weight  w = floor(1000 * ln((2 N + 2) / (2 df + 1)))
    contribution     = w * (10^9 tf div (1000 tf + 8 m)),  m = 25 + (75 n N) div L

with ``N`` documents that hold a term, ``L`` terms in all of them, ``n`` in the
document, ``tf`` of them the term, and ``df`` documents holding it. A term is
a run of letters, digits and non-ASCII characters; only A-Z are lower-cased.

Defined cases: null and empty texts hold no term and are neither counted nor
found; a term repeated in an item counts as often; items with the same id and
text are one item; every row of ``docs`` is a document, so a repeated id can be
listed repeatedly; equal scores are ordered by id, then at random but the same
in every attempt; empty tables give an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.tables import read, written
from tillroll.llm.words import NOT_ALNUM, lower_texts, pieces, run_starts, split_words, word_hashes

#: Stages of the pipeline; an owner's terms are at most ``_STEP`` times as frequent as those of the one before.
OWNERS, _STEP = 4, 4.0

#: Distinct query terms (8 bytes each) that tasks get to choose postings by. With more, all postings are kept until they meet the queries.
MOST_TERMS = 2_000_000

#: Accumulators a part may need, and documents it holds at most.
_PART_SCORES, _PART_DOCS = 4_000_000, 4096

#: Text that a task takes terms from at once.
_PIECE_BYTES = 1_000_000

#: The row that tells a document's id has this in place of a term.
_DOCUMENT = 0


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every term."""
    texts = lower_texts(column)
    words = split_words(texts, NOT_ALNUM)
    return words.text, word_hashes(texts, words).view(np.int64)


def _query_terms(items: DataFrame) -> DataFrame:
    """``(item, term, times)`` for the distinct items of ``(item, text)``."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, terms = _terms(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(text)), pa.array(terms)], ["item", "term"])

    return items.mapInArrow(listed, "item long, term long").groupBy("item", "term").agg(F.count("*").alias("times"))


def _counted(docs: DataFrame, wanted: np.ndarray | None) -> DataFrame:
    """``(row, id, n, terms)`` for the rows of ``docs(id, text)`` with a term: all their terms, and how often the wanted ones stand there."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch, "text", _PIECE_BYTES):
                text, terms = _terms(piece.column("text"))
                sizes = np.bincount(text, minlength=piece.num_rows)
                if wanted is not None and len(wanted):
                    held = wanted[np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)] == terms
                    text, terms = text[held], terms[held]
                order = np.lexsort([terms, text])
                text, terms = text[order], terms[order]
                first = np.union1d(run_starts(text), run_starts(terms))
                docs = np.flatnonzero(sizes)
                ends = np.searchsorted(text[first], np.append(docs, piece.num_rows))
                times = np.diff(np.append(first, len(text)))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(terms[first]), pa.array(times, pa.int64())], ["term", "tf"]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + docs), piece.column("id").take(pa.array(docs)), pa.array(sizes[docs]), lists], ["row", "id", "n", "terms"])
                row += piece.num_rows

    return docs.mapInArrow(counted, StructType.fromDDL(
        f"row long, id {docs.schema['id'].dataType.simpleString()}, n long, terms array<struct<term long, tf long>>"))


def _owner(df: Column, n_docs: int) -> Column:
    """Which owner has a term: the last one has the terms in a quarter of all documents or more."""
    rarity = F.floor(F.log(_STEP, F.lit(float(n_docs)) / df))
    return F.greatest(OWNERS - 1 - rarity, F.lit(0)).cast("int")


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """A column of lists as arrays."""
    held = column.combine_chunks()
    ends, values = held.offsets.to_numpy(), held.values.to_numpy()
    return [values[a:b] for a, b in zip(ends, ends[1:], strict=False)]


def _advance(bundles: pa.Table, postings: pa.Table, owner: int, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Add one owner's contributions to the bundles of a part: for each its item, documents and their scores."""
    # Spark hands over a missing side without columns.
    rows, terms, value = (postings[c].to_numpy() if len(postings) else np.zeros(0, np.int64) for c in ("row", "term", "value"))
    order = np.argsort(terms, kind="stable")
    rows, terms, value = rows[order], terms[order], value[order]
    begins = run_starts(terms)
    lists = {t: slice(a, b) for t, a, b in zip(terms[begins].tolist(), begins, np.append(begins, len(terms))[1:], strict=True)}
    carried = _lists(bundles["docs"])
    every = np.unique(np.concatenate([rows, *carried]))
    rows = np.searchsorted(every, rows)
    about = zip(*(bundles[c].to_pylist() for c in ("item", "wanted", "bound")), carried, _lists(bundles["scores"]), strict=True)
    for item, wanted, bound, docs, held in about:
        score, rest = np.zeros(len(every), np.int64), 0
        score[np.searchsorted(every, docs)] = held
        for term in wanted:
            if term["owner"] > owner:
                rest += term["gain"] * term["most"]
            elif term["owner"] == owner and term["term"] in lists:
                own = lists[term["term"]]
                score[rows[own]] += term["gain"] * value[own]
        alive = np.flatnonzero(score)
        if len(alive) > k:
            bound = max(bound, int(np.partition(score[alive], -k)[-k]))
        alive = alive[score[alive] + rest >= bound]
        yield item, every[alive], score[alive]


def _passed_on(bundles: pa.Table, postings: pa.Table, owner: int, k: int) -> pa.Table:
    """The bundles of a part as they leave an owner, each with its best scores so far."""
    _, docs, scores = zip(*_advance(bundles, postings, owner, k), strict=True)
    lists = {"docs": docs, "scores": scores, "best": [np.sort(s)[-k:] for s in scores]}
    return pa.table({c: bundles[c] for c in ("part", "item", "wanted")}
                    | {c: pa.array(x, pa.list_(pa.int64())) for c, x in lists.items()})


def _selected(bundles: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """The best documents of a part for each item, after its last owner."""
    about = postings.filter(pc.equal(postings["term"], _DOCUMENT)).sort_by("row")
    place, found = about["row"].to_numpy(), []
    for item, docs, scores in _advance(bundles, postings, OWNERS - 1, k):
        ids = about["id"].take(pa.array(np.searchsorted(place, docs)))
        rows = pa.table({"item": np.full(len(docs), item), "id": ids, "row": docs, "score": scores})
        found.append(rows.sort_by([("score", "descending"), ("id", "ascending"), ("row", "ascending")]).slice(0, k))
    return pa.concat_tables(found)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Rows ``(item_id, rank, id, score)``: the ``k`` documents with the highest scores above zero for each item."""
    numbered = written(items.select(F.col(item_col).alias("item_id"), F.coalesce(item_text_col, F.lit("")).alias("text")).distinct()
                       .withColumn("item", F.monotonically_increasing_id()), "items")
    queries = written(_query_terms(numbered.select("item", "text")), "queries")
    n_items, n_terms = queries.agg(F.count_distinct("item"), F.count_distinct("term")).first()
    wanted = None
    if n_terms <= MOST_TERMS:
        wanted = np.sort(queries.select("term").distinct().toArrow()["term"].to_numpy())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    held = written(_counted(texts, wanted), "terms-of-documents")
    n_docs, length = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    parts = max(1, n_docs * max(n_items, 1) // _PART_SCORES, n_docs // _PART_DOCS)
    part = F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias("part")
    value = F.expr(f"(1000000000L * tf) div (1000 * tf + 8 * (25 + (75 * n * {n_docs}L) div {max(length, 1)}L))")
    postings = held.select("row", "n", F.inline("terms")).select(part, "row", "term", value.alias("value"))
    df = postings.groupBy("term").agg(F.count("*").alias("df"), F.max("value").alias("most"))
    weight = F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    terms = written(queries.join(df, "term").select(
        "item", "term", _owner(F.col("df"), n_docs).alias("owner"), (weight * F.col("times")).alias("gain"), "most"), "terms")
    owners = terms.select("term", "owner").distinct()

    empty = F.array().cast("array<long>")
    bundles = terms.groupBy("item").agg(F.collect_list(F.struct("owner", "term", "gain", "most")).alias("wanted")).select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "item", "wanted",
        empty.alias("docs"), empty.alias("scores"), F.lit(0).cast("long").alias("bound"))
    passed_on = StructType.fromDDL("part int, item long, wanted array<struct<owner int, term long, gain long, most long>>, "
                                   "docs array<long>, scores array<long>, best array<long>")
    by_score = Window.partitionBy("item").orderBy(F.desc("score"))
    none = to_arrow_schema(passed_on).empty_table()

    def visit(owner: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda held, lists: _passed_on(held, lists, owner, k).cast(none.schema) if len(held) else none

    for owner in range(OWNERS - 1):
        own = postings.join(owners.where(F.col("owner") == owner), "term", "left_semi")
        left = written(bundles.groupBy("part").cogroup(own.groupBy("part")).applyInArrow(visit(owner), passed_on), "bundles")
        bound = (left.select("item", F.explode("best").alias("score")).withColumn("place", F.row_number().over(by_score))
                 .where(F.col("place") <= k).groupBy("item").agg(F.when(F.count("*") == k, F.min("score")).alias("bound")))
        bundles = left.drop("best").join(bound, "item", "left").withColumn("bound", F.coalesce("bound", F.lit(0)))

    ids = held.select(part, "row", F.lit(_DOCUMENT).cast("long").alias("term"), F.lit(0).cast("long").alias("value"), "id")
    own = postings.join(owners.where(F.col("owner") == OWNERS - 1), "term", "left_semi").unionByName(ids, allowMissingColumns=True)
    selected = StructType.fromDDL(f"item long, id {docs.schema[id_col].dataType.simpleString()}, row long, score long")
    nothing = to_arrow_schema(selected).empty_table()
    best = bundles.groupBy("part").cogroup(own.groupBy("part")).applyInArrow(
        lambda held, lists: _selected(held, lists, k) if len(held) and len(lists) else nothing, selected)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k).join(numbered.select("item", "item_id"), "item")
            .select("item_id", "rank", "id", "score"))


def run_rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = rank_documents(docs, read(spark, folder, "benchmark"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
