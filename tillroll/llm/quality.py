"""Document quality by supervised subword embeddings.

Every word and every run of three or four bytes of a text is hashed to a
learnt vector, and a word repeating the one before it adds a vector that all
such pairs share. A document is the average of its vectors, and a softmax layer
on top gives the probability of each label. Vectors and layer are trained
together by stochastic gradient descent on a bounded sample of labelled
documents; scoring reads every whole text once.

Defined cases: a null or empty text has no vectors and gets the score of an
all-zero average; labels other than the two classes are ignored; with labels of
one class only, or none, every score is 0.5; repeated rows are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.sampling import training_rows
from tillroll.llm.tables import crc_of_id, read
from tillroll.llm.words import Texts, mix, pieces, raw_texts, split_words, word_hashes

#: Hash buckets, each with a learnt vector.
BUCKETS = 1 << 14

_ROWS_AT_ONCE = 32

#: Text whose words and runs are hashed at once.
_SLICE_BYTES = 1_000_000


class Model(NamedTuple):
    """Bucket vectors and the softmax layer."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def _slices(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut bytes into slices of about ``_SLICE_BYTES`` that end behind a blank."""
    at = 0
    while at < len(data):
        end = at + _SLICE_BYTES
        blanks = np.flatnonzero(data[end:end + _SLICE_BYTES] <= 32)
        end = min(end + (int(blanks[0]) + 1 if len(blanks) else 0), len(data))
        yield at, end
        at = end


def subword_shares(texts: Texts) -> np.ndarray:
    """Per text, the share of its words and 3- and 4-byte runs that falls in each bucket.

    Counts are added up over slices, so memory doesn't follow the length of a text.
    """
    rows = len(texts.offsets) - 1
    counts = np.zeros(rows * BUCKETS, np.float32)
    last = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    for at, end in _slices(texts.data):
        own = Texts(texts.data[at:end], np.clip(texts.offsets, at, end) - at)
        words = split_words(own)
        text, hashes = np.append(last[0], words.text), np.append(last[1], word_hashes(own, words))
        again = text[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])]
        found = [text[len(last[0]):] * BUCKETS + _bucket(hashes[len(last[1]):]), np.repeat(again * BUCKETS, 4)]
        last = text[-1:], hashes[-1:]
        wide = texts.data[at:end + 3].astype(np.uint64)
        text = np.repeat(np.arange(rows), np.diff(np.clip(texts.offsets, at, at + len(wide))))
        for size in (3, 4):
            starts = min(end - at, len(wide) - size + 1)
            if starts <= 0:
                continue
            run = np.full(starts, size, np.uint64)
            for i in range(size):
                run = (run << np.uint64(8)) | wide[i:starts + i]
            whole = text[:starts] == text[size - 1:starts + size - 1]
            found.append((text[:starts] * BUCKETS + _bucket(mix(run, run >> np.uint64(7))))[whole])
        counts += np.bincount(np.concatenate(found), minlength=len(counts)).astype(np.float32)
    counts = counts.reshape(rows, BUCKETS)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def predict(model: Model, shares: np.ndarray) -> np.ndarray:
    """Class probabilities of rows of bucket shares."""
    return _softmax(shares @ model.vectors @ model.weights + model.bias)


def train(shares: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, weights: np.ndarray, classes: int = 2,
          size: int = 16, epochs: int = 12, rate: float = 4.0, batch: int = 32, seed: int = 7) -> Model:
    """Fit the vectors and the softmax layer; ``shares`` holds each document's buckets and their shares."""
    rng = np.random.default_rng(seed)
    model = Model(rng.normal(0, 1 / size, (BUCKETS, size)).astype(np.float32),
                  rng.normal(0, 1, (size, classes)).astype(np.float32), np.zeros(classes, np.float32))
    weights = np.asarray(weights, np.float32) / np.mean(weights)
    steps, step = epochs * -(-len(shares) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(shares))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            x = np.zeros((len(rows), BUCKETS), np.float32)
            for i, r in enumerate(rows):
                x[i, shares[r][0]] = shares[r][1]
            hidden = x @ model.vectors
            error = _softmax(hidden @ model.weights + model.bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error *= weights[rows, None] / len(rows)
            now = np.float32(rate * (1 - step / steps))
            back = error @ model.weights.T
            model.weights[:] -= 0.1 * now * (hidden.T @ error)
            model.bias[:] -= 0.1 * now * error.sum(axis=0)
            model.vectors[:] -= BUCKETS ** 0.5 * now * (x.T @ back)
            step += 1
    return model


def _collect_shares(texts: DataFrame) -> list:
    """Each training document's non-empty buckets, computed by the executors."""

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                rows = subword_shares(raw_texts(part.column("text")))
                held = [np.flatnonzero(r) for r in rows]
                yield pa.RecordBatch.from_pydict({
                    "label": part.column("label"), "weight": part.column("weight"),
                    "buckets": pa.array([h.astype(np.uint16).tobytes() for h in held], pa.binary()),
                    "shares": pa.array([r[h].tobytes() for r, h in zip(rows, held, strict=True)], pa.binary())})

    return texts.mapInArrow(sparse, "label int, weight double, buckets binary, shares binary").collect()


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
        per_label: int = 3000) -> Model | None:
    """Fit on up to ``per_label`` documents of each class; None if there are not two classes."""
    sample = training_rows(labels.where(F.col(label_col).isin(0, 1)), id_col, F.col(label_col).cast("int"), per_label)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    rows = _collect_shares(texts.select("text", "label", "weight"))
    rows.sort(key=lambda r: (r["label"], bytes(r["buckets"]), bytes(r["shares"])))
    marks = np.array([r["label"] for r in rows], np.int64)
    if len(set(marks.tolist())) < 2:
        return None
    shares = [(np.frombuffer(r["buckets"], np.uint16), np.frombuffer(r["shares"], np.float32)) for r in rows]
    return train(shares, marks, np.array([r["weight"] for r in rows]))


def score_quality(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id, score)``: the probability that a document is good, from 0 to 1."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 2_000_000):
                out = [np.zeros(0)]
                for start in range(0, part.num_rows, _ROWS_AT_ONCE):
                    shares = subword_shares(raw_texts(part.column("text").slice(start, _ROWS_AT_ONCE)))
                    out.append(predict(model, shares)[:, 1] if model else np.full(len(shares), 0.5))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.concatenate(out), pa.float64())], ["id", "score"])

    return rows.mapInArrow(scored, rows.select("id", F.lit(0.0).alias("score")).schema)


def held_out(doc_id: Column) -> Column:
    """The fold of documents whose labels are never learnt from."""
    return F.pmod(crc_of_id(doc_id), F.lit(4)) == 2


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from the labelled documents outside the held-out fold."""
    docs, labels = read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels")
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))), "quality")
    return score_quality(docs, model).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
