"""Toxicity categories by a chain of linear classifiers.

A document is described by which telling terms stand anywhere in it: whole
words, and word beginnings, which catch inflected forms. The terms are chosen
by counting, over the training documents, in how many toxic and other
documents each stands, so one insult in a very long text weighs as much as in
a short one.

Categories are predicted one after the other. Each model also reads the
probabilities of the categories before it; for training these come from
models that have not seen the document (out-of-fold predictions), so later
models learn to trust earlier ones as far as they deserve.

Where labels only say "toxic", kinds of toxicity are told apart by the company
telling terms keep: terms that stand in the same toxic documents form a kind,
in whatever language they are.

Defined cases: a null or empty text holds no term and is judged on the models'
intercepts; labels that are null count as absent; without a labelled document
of a category its probability is 0 everywhere; repeated rows are judged each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.sampling import training_rows
from tillroll.llm.tables import read, written
from tillroll.llm.words import NOT_ALNUM, hash_spans, lower_texts, pieces, split_words

#: Kinds of toxicity found in the labelled documents, the one with the most frequent terms first.
KINDS = ("kind_1", "kind_2", "kind_3", "kind_4")

#: Lengths in bytes of the word beginnings used as terms.
BEGINNINGS = (4, 5, 6)

FOLDS = 3

#: Probability from which a document is rejected.
THRESHOLD = 0.5


class Chain(NamedTuple):
    """Term hashes in order and, per category, the weights of terms, earlier categories and a constant."""

    categories: list[str]
    terms: np.ndarray
    weights: list[np.ndarray]


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's terms as (text, hash) pairs; a term can come more than once."""
    texts = lower_texts(column)
    words = split_words(texts, NOT_ALNUM)
    text, found = [words.text], [hash_spans(texts, words.start, words.end)]
    for size in BEGINNINGS:
        longer = words.end - words.start > size
        start = words.start[longer]
        text.append(words.text[longer])
        found.append(hash_spans(texts, start, start + size) ^ np.uint64(size))
    return np.concatenate(text), np.concatenate(found)


def _term_counts(texts: DataFrame, most_terms: int, least_docs: int) -> np.ndarray:
    """The terms that tell toxic training documents from others, surest first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                text, found = text_terms(part.column("text"))
                order = np.lexsort((found, text))
                text, found = text[order], found[order]
                first = np.concatenate([[True], (text[1:] != text[:-1]) | (found[1:] != found[:-1])]) if len(text) else np.zeros(0, bool)
                bad = part.column("any").to_numpy(zero_copy_only=False).astype(bool)[text[first]]
                terms, place = np.unique(found[first], return_inverse=True)
                yield pa.RecordBatch.from_pydict({
                    "term": terms.view(np.int64), "bad": np.bincount(place, bad, len(terms)).astype(np.int64),
                    "good": np.bincount(place, ~bad, len(terms)).astype(np.int64)})

    sums = (texts.select("text", "any").mapInArrow(counted, "term long, bad long, good long")
            .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    sure = F.col("bad") / (F.col("good") + 1)
    best = sums.where((F.col("bad") >= least_docs) & (F.col("bad") >= 4 * F.col("good"))).orderBy(
        F.desc(F.col("bad") * F.log(sure + 1)), "term").limit(most_terms)
    return np.sort(np.array([r["term"] for r in best.collect()], np.int64).view(np.uint64))


def presence(column: pa.Array, terms: np.ndarray) -> np.ndarray:
    """A row per text with 1 for each chosen term that stands in it."""
    out = np.zeros((len(column), len(terms)), np.float32)
    if len(terms):
        text, found = text_terms(column)
        maybe = np.zeros(1 << 20, bool)
        maybe[(terms >> np.uint64(44)).astype(np.int64)] = True
        held = maybe[(found >> np.uint64(44)).astype(np.int64)]
        text, found = text[held], found[held]
        place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
        same = terms[place] == found
        out[text[same], place[same]] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 800, rate: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Adam over all different rows."""
    alike = np.ascontiguousarray(np.hstack([x, y[:, None]])).view(np.dtype((np.void, 4 * (x.shape[1] + 1)))).ravel()
    _, first, place = np.unique(alike, return_index=True, return_inverse=True)
    x, y, weight = x[first], y[first], np.bincount(place, weight)
    out, mean, square = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    weight = (weight / weight.sum()).astype(np.float32)
    for step in range(1, steps + 1):
        slope = ((_sigmoid(x @ out) - y) * weight) @ x + 1e-5 * out
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        out -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return out


def _with_constant(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), np.float32)])


def train_chain(x: np.ndarray, labels: np.ndarray, weight: np.ndarray, categories: list[str], terms: np.ndarray) -> Chain:
    """Fit the chain; ``labels`` has a 0/1 column for each category, in the order they are predicted."""
    fold, weights = np.arange(len(x)) % FOLDS, []
    for k in range(len(categories)):
        rows, y = _with_constant(x), labels[:, k]
        weights.append(_logistic(rows, y, weight))
        guess = np.zeros((len(x), 1), np.float32)
        for f in range(FOLDS):
            if (fold != f).any():
                guess[fold == f, 0] = _sigmoid(rows[fold == f] @ _logistic(rows[fold != f], y[fold != f], weight[fold != f]))
        x = np.hstack([x, guess])
    return Chain(categories, terms, weights)


def chain_probabilities(chain: Chain, x: np.ndarray) -> np.ndarray:
    """The probability of each category, each model reading those before it."""
    given = x.shape[1]
    for weights in chain.weights:
        x = np.hstack([x, _sigmoid(_with_constant(x) @ weights)[:, None]])
    return x[:, given:]


def group_terms(held: np.ndarray, groups: int, rounds: int = 20) -> np.ndarray:
    """The group of each term, by which terms stand in the same documents (rows of ``held``)."""
    often = held.sum(axis=0)
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    terms = unit(unit(held.T) @ unit(held.T).T)
    chosen = [int(np.argmax(often))] if len(often) else []
    while 0 < len(chosen) < min(groups, len(often)):
        chosen.append(int(np.argmax((1 - (terms @ terms[chosen].T).max(axis=1)) * often)))
    group, middle = np.zeros(len(often), np.int64), terms[chosen]
    for _ in range(rounds if chosen else 0):
        group = np.argmax(terms @ middle.T, axis=1)
        middle = unit(np.array([often[group == g] @ terms[group == g] for g in range(len(chosen))]))
    return group


def find_kinds(held: np.ndarray, toxic: np.ndarray, kinds: int) -> np.ndarray:
    """A 0/1 column for each kind; a toxic document is of every kind with an even share of its telling terms or more.

    So each toxic document that holds a telling term is of one kind at least.
    """
    group = group_terms(held[toxic], kinds)
    count = held @ (group[:, None] == np.arange(kinds)).astype(np.float32)
    return ((count * kinds >= count.sum(axis=1, keepdims=True)) & (count > 0) & toxic[:, None]).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, categories: list[str], kinds: tuple[str, ...] = (),
        id_col: str = "doc_id", text_col: str = "text", per_label: int = 5000, most_terms: int = 300,
        least_docs: int = 3) -> Chain | None:
    """Fit on about ``per_label`` toxic and as many other labelled documents.

    ``labels`` holds the id and a 0/1 column for each of ``categories``; a document is
    toxic if any of them is 1. The chain predicts ``kinds`` first, which are found in the
    toxic documents. Returns None without labelled documents.
    """
    marks = labels.where(F.coalesce(*categories).isNotNull()).select(id_col, *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in categories])
    sample = training_rows(marks, id_col, F.greatest(F.lit(0), *categories), per_label, tuple(categories))
    toxic = F.col("label") > 0
    found = [F.col(c) > 0 for c in categories]
    known = written(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(sample), "id")
                    .select("id", "text", "weight", toxic.alias("any"), F.array(*found).alias("marks")), "labelled")
    terms = _term_counts(known, most_terms, least_docs)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                rows = presence(part.column("text"), terms).astype(bool)
                yield pa.RecordBatch.from_arrays([part.column("weight"), part.column("marks"),
                                                  pa.array([np.packbits(r).tobytes() for r in rows], pa.binary())], ["weight", "marks", "held"])

    rows = (known.orderBy(F.xxhash64("id"), "id").select("text", "weight", "marks")
            .mapInArrow(described, "weight double, marks array<boolean>, held binary").collect())
    if not rows:
        return None
    x = np.unpackbits(np.array([np.frombuffer(r["held"], np.uint8) for r in rows]).reshape(len(rows), -1), axis=1)[:, :len(terms)]
    x, y = x.astype(np.float32), np.array([r["marks"] for r in rows], np.float32)
    y = np.hstack([find_kinds(x, y.any(axis=1), len(kinds)), y])
    return train_chain(x, y, np.array([r["weight"] for r in rows]), [*kinds, *categories], terms)


def score_toxicity(docs: DataFrame, chain: Chain | None, categories: list[str], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Rows ``(id, <a probability for each category>)``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = [f"p{i}" for i in range(len(categories))]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 4_000_000):
                out = chain_probabilities(chain, presence(part.column("text"), chain.terms)) if chain else np.zeros((part.num_rows, len(names)))
                yield pa.RecordBatch.from_arrays([part.column("id"), *[pa.array(p, pa.float64()) for p in out.T.astype(np.float64)]], ["id", *names])

    schema = rows.select("id", *[F.lit(0.0).alias(n) for n in names]).schema
    return rows.mapInArrow(scored, schema).withColumnsRenamed(dict(zip(names, categories, strict=True)))


def learn_kinds(docs: DataFrame, labels: DataFrame) -> Chain | None:
    """The chain for the kinds of toxicity and, last, for ``toxic`` itself."""
    return fit(docs, labels, ["toxic"], KINDS)


def drop_toxic(docs: DataFrame, chain: Chain | None, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose last category stays below the threshold, as they are."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, text_col, 4_000_000):
                last = chain_probabilities(chain, presence(part.column(text_col), chain.terms))[:, -1]
                yield part.filter(pa.array(last < threshold))

    return docs.mapInArrow(kept, docs.schema) if chain else docs


def run_judge(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by category, and whether it is too toxic to keep."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scores = score_toxicity(docs, learn_kinds(docs, read(spark, folder, "labels")), [*KINDS, "toxic"])
    return scores.withColumnRenamed("id", "doc_id").withColumn("rejected", F.col("toxic") >= THRESHOLD)
