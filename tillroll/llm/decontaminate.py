"""Find documents that hold benchmark items, word for word or reworded.

Retrieval is latent semantic. Passages of the corpus become TF-IDF vectors, and
a distributed randomised SVD of a sample of them finds the few directions in
which words are used alike, so that a passage and an item can be close though
they share few words. Every passage of every document is compared with the
benchmark there, and also by the words themselves, which finds every copy
however its words are used elsewhere. A passage that weighs more than an item is measured by the
item's weight, so words around a copy don't hide it. What comes close in either way
is then checked: enough of the item must stand in the document in the same
order (longest common subsequence), and its answer too unless the item is
there almost word for word.

Word weights are counted over all passages of all documents. All pieces of the benchmark
are looked for in one pass over the corpus, up to ``MOST_PIECES``; a larger
benchmark takes further passes.

Defined cases: null and empty texts match nothing; an item with fewer than
``LEAST_WORDS`` words is found where they stand next to each other in the same order, and
an item of one word only where it is the whole text; an item repeated under several ids is
found under each; repeated rows and rows without an id are checked like
others; empty tables give an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillroll.llm.tables import read, written
from tillroll.llm.words import NOT_ALNUM, Texts, lower_texts, pieces, run_starts, split_words, word_hashes

#: Words in a passage of a document, and from one passage's start to the next.
PASSAGE, STRIDE = 32, 16

#: Longest piece of a benchmark item that is looked for at once, in words.
ITEM_WORDS = 64

LEAST_WORDS = 5

#: Pieces that one pass looks for, and that are compared at once.
MOST_PIECES, _AT_ONCE = 50_000, 256

#: Documents and passages that the latent space is fitted on at most, and the passages that a word of it stands in at least.
SAMPLE_DOCS, SAMPLE_PASSAGES, LEAST_PASSAGES = 20_000, 40_000, 5

#: Closeness from which a passage's words are compared with the item's: their cosine, or
#: the share of the item's weight that the passage holds if that is more. Some passage of a
#: whole copy always reaches it: two or three passages end to end cover a piece, so one of
#: them holds over this share of it or lies inside it with a cosine over this.
CANDIDATE = 0.35

#: Share of the item's words found in order, for a paraphrase with its answer and for a copy.
PARAPHRASE, COPY = 0.6, 0.85


class Item(NamedTuple):
    """A piece of a benchmark item: its words and those of its answer, as hashes."""

    item_id: object
    words: np.ndarray
    answer: np.ndarray


class Index(NamedTuple):
    """What tasks compare passages with.

    ``words`` are sorted hashes with their weights ``idf``; ``rare`` is the weight of a word not among them.
    ``space`` has a row for each word, its weight times its place in the latent space, and
    ``latent`` has the items' sums of such rows. Lengths are those of the items' TF-IDF vectors.
    ``asked`` tells which words stand in items, and ``least`` is the weight of such words
    below which a passage can't hold enough of any item.
    """

    words: np.ndarray
    idf: np.ndarray
    rare: float
    space: np.ndarray
    latent: np.ndarray
    lengths: np.ndarray
    items: list[Item]
    short: list[Item]
    asked: np.ndarray
    least: float


def _hashes(column: pa.Array) -> tuple[Texts, np.ndarray, np.ndarray]:
    texts = lower_texts(column)
    words = split_words(texts, NOT_ALNUM)
    return texts, words.text, word_hashes(texts, words)


def cut_items(rows: list, answer_col: str | None) -> list[Item]:
    """Benchmark rows as pieces of words; without an answer of its own, a piece's last words are its answer."""
    out = []
    for row in rows:
        words = _hashes(pa.array([row["text"]], pa.string()))[2]
        given = _hashes(pa.array([row[answer_col]], pa.string()))[2] if answer_col else words[:0]
        for at in range(0, max(len(words) - LEAST_WORDS, 0) + 1, ITEM_WORDS):
            piece = words[at:at + ITEM_WORDS]
            if len(words) - at - len(piece) < LEAST_WORDS:
                piece = words[at:]
            if len(piece):
                out.append(Item(row["item_id"], piece, given if len(given) else piece[-max(3, len(piece) // 5):]))
    return out


def _passes(rows: Iterator, answer_col: str | None, most: int) -> Iterator[list[Item]]:
    """The pieces of all rows, ``most`` at a time."""
    held: list[Item] = []
    for row in rows:
        held += cut_items([row], answer_col)
        while len(held) >= most:
            yield held[:most]
            held = held[most:]
    if held:
        yield held


def _places(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where each word stands among the sorted ``known`` ones, or -1."""
    if not len(known):
        return np.full(len(words), -1)
    maybe = np.zeros(1 << 20, bool)
    maybe[(known >> np.uint64(44)).astype(np.int64)] = True
    out, some = np.full(len(words), -1), np.flatnonzero(maybe[(words >> np.uint64(44)).astype(np.int64)])
    place = np.minimum(np.searchsorted(known, words[some]), len(known) - 1)
    same = known[place] == words[some]
    out[some[same]] = place[same]
    return out


def _weights(texts: DataFrame, known: np.ndarray) -> tuple[np.ndarray, float]:
    """Inverse document frequency of the known words and of an unseen one, over all passages of all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = 0, np.zeros(len(known), np.int64)
        for batch in batches:
            for part in pieces(batch, "text"):
                _, text, words = _hashes(part.column("text"))
                if not len(text):
                    continue
                first = run_starts(text)
                nth = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
                passage = np.cumsum(nth % PASSAGE == 0) - 1
                total += int(passage[-1]) + 1
                place = _places(known, words)
                pairs = np.sort(passage[place >= 0] * len(known) + place[place >= 0])
                held += np.bincount(pairs[run_starts(pairs)] % len(known), minlength=len(known))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"word": np.append(some, -1), "passages": np.append(held[some], total)})

    counts = {r["word"]: r["n"] for r in texts.mapInArrow(counted, "word long, passages long")
              .groupBy("word").agg(F.sum("passages").alias("n")).collect()}
    total = counts.pop(-1, 0)
    held = np.zeros(len(known))
    held[list(counts)] = list(counts.values())
    return np.log((total + 2) / (held + 1)), float(np.log(total + 2))


def sample_passages(texts: DataFrame) -> DataFrame:
    """``(passage, words)``: hashed words of up to about ``SAMPLE_PASSAGES`` passages, from up to about ``SAMPLE_DOCS`` texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                _, text, words = _hashes(part.column("text"))
                first = run_starts(text)
                nth = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
                begins = np.flatnonzero(nth % PASSAGE == 0)
                lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(text)), pa.int32()), pa.array(words.view(np.int64)))
                yield pa.RecordBatch.from_arrays([lists], ["words"])

    chosen = lambda rows, most: rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)) < (most << 30) // max(rows.count(), 1))
    passages = written(chosen(texts, SAMPLE_DOCS).mapInArrow(cut, "words array<long>"), "passages")
    return written(chosen(passages, SAMPLE_PASSAGES), "passages")


def latent_space(passages: DataFrame, known: np.ndarray, idf: np.ndarray, rank: int, rounds: int = 3, seed: int = 7) -> np.ndarray:
    """Directions in which the known words are used alike, by a distributed randomised SVD: (words, rank).

    Each round multiplies a thin matrix by the passages' TF-IDF vectors and back, passages in
    separate tasks, and only the sums come to the driver to be made orthogonal.
    """
    sc = passages.sparkSession.sparkContext
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(known), min(rank + 8, len(known)))))[0]
    for _ in range(rounds):
        shared = sc.broadcast((known, idf, basis.astype(np.float32)))

        def multiplied(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known, idf, thin = shared.value
            out = np.zeros(thin.shape, np.float32)
            for batch in batches:
                lists = batch.column("words")
                ends = lists.offsets.to_numpy()
                place = _places(known, lists.values.to_numpy().view(np.uint64))
                for a, b in zip(ends, ends[1:], strict=False):
                    own, times = np.unique(place[a:b], return_counts=True)
                    own, times = own[own >= 0], times[own >= 0]
                    if len(own):
                        weight = (times * idf[own]).astype(np.float32)
                        weight /= np.linalg.norm(weight)
                        out[own] += np.outer(weight, weight @ thin[own])
            some = np.flatnonzero(out.any(axis=1))
            yield pa.RecordBatch.from_pydict({"places": pa.array([some.tobytes()], pa.binary()), "sums": pa.array([out[some].tobytes()], pa.binary())})

        total = np.zeros(basis.shape)
        for part in passages.mapInArrow(multiplied, "places binary, sums binary").toLocalIterator():
            total[np.frombuffer(part["places"], np.int64)] += np.frombuffer(part["sums"], np.float32).reshape(-1, basis.shape[1])
        basis = np.linalg.qr(total)[0]
        shared.destroy()
    return basis[:, :rank]


def build_index(texts: DataFrame, passages: DataFrame, parts: list[Item], rank: int) -> Index:
    """Word weights over the corpus, and the pieces in its latent space."""
    items, short = ([i for i in parts if (len(i.words) >= LEAST_WORDS) == long] for long in (True, False))
    if not items:
        none = np.zeros(0)
        return Index(none.astype(np.uint64), none, 0.0, none, none, none, items, short, none, 0.0)
    common = (passages.select("words").withColumn("word", F.explode(F.array_distinct("words"))).groupBy("word").count()
              .where(F.col("count") >= LEAST_PASSAGES).select("word").toArrow()["word"].to_numpy().view(np.uint64))
    known = np.unique(np.concatenate([common, *[i.words for i in items]]))
    idf, rare = _weights(texts, known)
    space = (latent_space(passages, known, idf, rank) * idf[:, None]).astype(np.float32)
    rows = [np.searchsorted(known, i.words) for i in items]
    latent = np.array([space[r].sum(axis=0) for r in rows])
    lengths = np.array([np.linalg.norm(idf[r]) for r in rows], np.float32)
    least = min((CANDIDATE * length**2 / np.bincount(r).max() for r, length in zip(rows, lengths, strict=True)), default=0.0)
    return Index(known, idf, rare, space, latent, lengths, items, short,
                 np.isin(np.arange(len(known)), np.concatenate([*rows, []])), least)


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a machine word of the item at a time."""
    where: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for word in text.tolist():
        if found := row & where.get(word, 0):
            row = (row + found | row - found) & full
    return len(item) - row.bit_count()


def _sums(matrix: np.ndarray, rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each passage, the sum of its words' rows of a matrix; a word without a row has -1."""
    out = np.zeros((len(start), matrix.shape[1]), np.float32)
    for step in range(PASSAGE):
        at = np.minimum(start + step, len(rows) - 1)
        here = np.flatnonzero((start + step < end) & (rows[at] >= 0))
        out[here] += matrix[rows[at[here]]]
    return out


def _close(values: np.ndarray, lengths: np.ndarray, length: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Passage, item and cosine where enough weight is shared; ``values`` holds what they share over the item's length."""
    for passage, item in zip(*np.nonzero(values >= CANDIDATE * np.minimum(length[:, None], lengths)), strict=True):
        yield int(passage), int(item), float(values[passage, item] / length[passage])


def _candidates(index: Index, place: np.ndarray, start: np.ndarray, end: np.ndarray, length: np.ndarray) -> dict[tuple[int, int], float]:
    """Passages and items that are close in the latent space or by the words they share, with their cosine."""
    found: dict[tuple[int, int], float] = {}

    def note(close: Iterator[tuple[int, int, float]], passages: np.ndarray, first_item: int) -> None:
        for passage, item, cosine in close:
            key = int(passages[passage]), first_item + item
            found[key] = max(found.get(key, 0.0), cosine)

    shortest, most = index.lengths.min(), (np.linalg.norm(index.latent, axis=1) / index.lengths).max()
    for at in range(0, len(start), 2000):
        vectors = _sums(index.space, place, start[at:at + 2000], end[at:at + 2000])
        own = length[at:at + 2000]
        some = np.flatnonzero(np.linalg.norm(vectors, axis=1) * most >= CANDIDATE * 0.999 * np.minimum(own, shortest))
        for i in range(0, len(index.items), _AT_ONCE):
            items = slice(i, i + _AT_ONCE)
            note(_close(vectors[some] @ index.latent[items].T / index.lengths[items], index.lengths[items], own[some]), at + some, i)

    # A passage can't hold enough of any item if all its words that stand in items weigh too little.
    asked = np.append(index.idf**2 * index.asked, 0)[place]
    weight = np.concatenate([[0], np.cumsum(asked)])
    some = np.flatnonzero(weight[end] - weight[start] >= np.minimum(length**2 * CANDIDATE**2 / 2, index.least * 0.999))
    for i in range(0, len(index.items), _AT_ONCE):
        items, lengths = index.items[i:i + _AT_ONCE], index.lengths[i:i + _AT_ONCE]
        words = np.unique(np.concatenate([item.words for item in items]))
        own = np.searchsorted(index.words, words)
        held = np.zeros((len(words), len(items)), np.float32)
        for column, item in enumerate(items):
            np.add.at(held[:, column], np.searchsorted(words, item.words), 1)
        held *= index.idf[own, None] ** 2 / lengths
        row = np.full(len(index.words) + 1, -1)
        row[own] = np.arange(len(own))
        rows = row[place]
        for at in range(0, len(some), 2000):
            passages = some[at:at + 2000]
            note(_close(_sums(held, rows, start[passages], end[passages]), lengths, length[passages]), passages, i)
    return found


def _short_matches(text: np.ndarray, words: np.ndarray, items: list[Item]) -> Iterator[tuple[int, Item]]:
    """Texts where all words of a short item stand next to each other; a single word counts only as the whole text."""
    for item in items:
        at = np.flatnonzero(words == item.words[0])
        at = at[at + len(item.words) <= len(words)]
        for i, word in enumerate(item.words[1:], 1):
            at = at[(words[at + i] == word) & (text[at + i] == text[at])]
        if len(item.words) == 1:
            at = at[np.bincount(text)[text[at]] == 1]
        for found in np.unique(text[at]).tolist():
            yield found, item


def _matches(column: pa.Array, index: Index) -> Iterator[tuple[int, object, float, float, float]]:
    """``(text, item id, cosine, overlap, answer overlap)`` for every passage that holds an item."""
    _, text, words = _hashes(column)
    if not len(text):
        return
    for found, item in _short_matches(text, words, index.short):
        yield found, item.item_id, 1.0, 1.0, 1.0
    if not index.items:
        return
    place = _places(index.words, words)
    every = np.concatenate([[0], np.cumsum(np.append(index.idf, index.rare)[place] ** 2)])
    first = run_starts(text)
    sizes = np.diff(np.append(first, len(text)))
    begin, last = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
    start = np.flatnonzero((np.arange(len(text)) - begin) % STRIDE == 0)
    end = np.minimum(start + PASSAGE, last[start])
    length = np.sqrt(np.maximum(every[end] - every[start], 1e-9))
    for (passage, number), cosine in _candidates(index, place, start, end, length).items():
        item, a, b = index.items[number], start[passage], end[passage]
        around = words[max(begin[a], a - len(item.words)):min(last[a], b + len(item.words))]
        overlap = common_words(item.words, around) / len(item.words)
        if overlap >= PARAPHRASE:
            answer = common_words(item.answer, around) / len(item.answer)
            if overlap >= COPY or answer >= PARAPHRASE:
                yield int(text[a]), item.item_id, cosine, overlap, answer


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       answer_col: str | None = None, rank: int = 64) -> DataFrame:
    """Rows ``(id, item_id, cosine, overlap, answer_overlap)``, the best passage of each document and item.

    ``benchmark`` holds ``item_id``, ``text`` and optionally an answer column. ``rank`` is
    the number of directions of the latent space.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    columns = ["item_id", "text", *([answer_col] if answer_col else [])]
    ordered = benchmark.select(*columns).where("text is not null").orderBy("item_id", "text")
    schema = texts.select("id").join(benchmark.select("item_id")).select(
        "id", "item_id", *[F.lit(0.0).alias(c) for c in ("cosine", "overlap", "answer_overlap")]).schema
    passages, found = None, []
    for items in _passes(ordered.toLocalIterator(), answer_col, MOST_PIECES):
        passages = passages or sample_passages(texts.select("text"))
        found.append(written(_search(texts, build_index(texts.select("text"), passages, items, rank), schema), "leaks"))
    if not found:
        return docs.sparkSession.createDataFrame([], schema)
    best = F.max(F.struct("overlap", "answer_overlap", "cosine")).alias("best")
    return (reduce(DataFrame.unionByName, found).groupBy("id", "item_id").agg(best)
            .select("id", "item_id", "best.cosine", "best.overlap", "best.answer_overlap"))


def _search(texts: DataFrame, index: Index, schema: StructType) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(index)
    item_type = to_arrow_type(schema["item_id"].dataType)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                rows = list(_matches(part.column("text"), shared.value))
                if rows:
                    text, item, *scores = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(text)), pa.array(item, item_type), *[pa.array(s, pa.float64()) for s in scores]],
                        schema.fieldNames())

    return texts.mapInArrow(searched, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item; rows without an id are told apart by their texts."""
    own, text_hash = F.col(f"d.{id_col}"), F.xxhash64(f"d.{text_col}")
    key = F.struct(own.alias("id"), F.when(own.isNull(), text_hash).alias("text_hash"))
    rows = docs.alias("d")
    found = written(find_contamination(rows.select(key.alias("key"), F.col(f"d.{text_col}").alias("text")), benchmark, "key", "text")
                    .select("id.*").distinct(), "leaks").alias("f")
    return rows.join(found, own.eqNullSafe(F.col("f.id")) & F.when(own.isNull(), text_hash).eqNullSafe(F.col("f.text_hash")), "left_anti")


def run_find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(docs, read(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")
