"""Language identification by a small convolutional network over bytes.

A text is cut into windows of fixed length. Each byte has a learnt vector;
filters two, three and four bytes wide slide over a window, the strongest
response of each filter is kept, and a softmax layer tells the language. A
text's prediction averages the log-probabilities of all its windows, so the
whole text counts. The network is trained on windows of a bounded sample of
documents whose language is known.

Defined cases: a null text or one without a letter is ``und`` with score 0;
without any document of known language every text is ``und``; upper- and
lower-case letters are alike; repeated rows are predicted each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.sampling import training_rows
from tillroll.llm.tables import crc_of_id, read
from tillroll.llm.words import Texts, pieces, raw_texts

#: Bytes in a window; the last window of a text is filled up with zeros.
WINDOW = 256

#: Filter widths in bytes, and filters of each width.
WIDTHS, FILTERS = (2, 3, 4), 16

_SIZE = 4
_WINDOWS_AT_ONCE = 512

UNKNOWN = "und"


class Network(NamedTuple):
    """Byte vectors, filters (laid out for the widest width), and the softmax layer."""

    names: list[str]
    bytes: np.ndarray
    filters: np.ndarray
    start: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def cut_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, and the text each comes from; an empty text has one empty window."""
    size = np.diff(texts.offsets)
    count = np.maximum(-(-size // WINDOW), 1)
    text = np.repeat(np.arange(len(size)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    out = np.zeros(len(text) * WINDOW, np.uint8)
    first = (np.cumsum(count) - count) * WINDOW
    out[np.arange(len(texts.data)) + np.repeat(first - texts.offsets[:-1], size)] = texts.data
    return out.reshape(-1, WINDOW), text


def _spans(net: Network, windows: np.ndarray) -> np.ndarray:
    """The byte vectors under a filter at each place: (windows, places, widest * vector size)."""
    held = net.bytes[windows].reshape(len(windows), WINDOW * _SIZE)
    return sliding_window_view(held, max(WIDTHS) * _SIZE, axis=1)[:, ::_SIZE]


def log_probabilities(net: Network, windows: np.ndarray) -> np.ndarray:
    """Log-probability of each language for each window."""
    out = []
    for at in range(0, len(windows), _WINDOWS_AT_ONCE):
        spans = _spans(net, windows[at:at + _WINDOWS_AT_ONCE])
        shape = spans.shape
        strongest = (np.ascontiguousarray(spans).reshape(-1, shape[2]) @ net.filters).reshape(shape[0], shape[1], -1).max(axis=1)
        logits = np.maximum(strongest + net.start, 0) @ net.weights + net.bias
        logits -= logits.max(axis=1, keepdims=True)
        out.append(logits - np.log(np.exp(logits).sum(axis=1, keepdims=True)))
    return np.concatenate(out) if out else np.zeros((0, len(net.names)))


def train(windows: np.ndarray, labels: np.ndarray, names: list[str], epochs: int = 8, rate: float = 0.01,
          batch: int = 64, seed: int = 7) -> Network:
    """Fit the network by stochastic gradient descent with Adam steps."""
    rng = np.random.default_rng(seed)
    widest, total = max(WIDTHS), FILTERS * len(WIDTHS)
    inside = np.repeat(np.array([[j < w for w in WIDTHS] for j in range(widest)]), _SIZE, axis=0).repeat(FILTERS, axis=1)
    net = Network(names, rng.normal(0, 0.5, (256, _SIZE)).astype(np.float32),
                  (rng.normal(0, 0.3, (widest * _SIZE, total)) * inside).astype(np.float32), np.zeros(total, np.float32),
                  rng.normal(0, 0.1, (total, len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    held = [net.bytes, net.filters, net.start, net.weights, net.bias]
    mean, square, step = [np.zeros_like(p) for p in held], [np.zeros_like(p) for p in held], 0
    steps = epochs * -(-len(windows) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            spans = np.ascontiguousarray(_spans(net, windows[rows]))
            responses = spans @ net.filters + net.start
            place = responses.argmax(axis=1)
            hidden = np.maximum(np.take_along_axis(responses, place[:, None], axis=1)[:, 0], 0)
            error = np.exp(log_softmax(hidden @ net.weights + net.bias))
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (hidden > 0)
            under = spans[np.arange(len(rows))[:, None], place]
            to_bytes = (back[:, :, None] * net.filters.T[None]).reshape(len(rows), total, widest, _SIZE)
            moved = np.zeros_like(net.bytes)
            np.add.at(moved, windows[rows][np.arange(len(rows))[:, None, None], place[:, :, None] + np.arange(widest)], to_bytes)
            slopes = [moved, np.einsum("nf,nfk->kf", back, under) * inside, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(held, slopes, mean, square, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (1 - (step - 1) / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _folded(texts: pa.Array) -> Texts:
    return raw_texts(pc.utf8_lower(texts))


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        per_language: int = 1000, windows_each: int = 4) -> Network | None:
    """Fit on up to ``per_language`` documents of each language, ``windows_each`` windows spread over each."""
    sample = training_rows(labelled, id_col, F.col(lang_col), per_language)
    texts = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                windows, text = cut_windows(_folded(part.column("text")))
                count = np.bincount(text, minlength=part.num_rows)
                first = np.cumsum(count) - count
                some = np.unique((first[:, None] + count[:, None] * np.arange(windows_each) // windows_each).ravel())
                yield pa.RecordBatch.from_arrays([part.column("label").take(pa.array(text[some])),
                                                  pa.array([w.tobytes() for w in windows[some]], pa.binary())], ["label", "window"])

    rows = texts.select("text", "label").mapInArrow(cut, "label string, window binary").collect()
    rows = sorted((r["label"], bytes(r["window"])) for r in rows)
    names = sorted({label for label, _ in rows})
    if not names:
        return None
    return train(np.frombuffer(b"".join(w for _, w in rows), np.uint8).reshape(-1, WINDOW),
                 np.array([names.index(label) for label, _ in rows]), names)


def identify(docs: DataFrame, net: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id, lang_pred, score)``; the score is the share the language has in the averaged windows."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 1_000_000):
                names, score = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
                if net:
                    windows, text = cut_windows(_folded(part.column("text")))
                    share = np.exp(log_softmax(np.add.reduceat(log_probabilities(net, windows), np.searchsorted(text, np.arange(part.num_rows)))
                                               / np.bincount(text)[:, None]))
                    letters = part.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
                    names[letters] = np.array(net.names, object)[share.argmax(axis=1)][letters]
                    score[letters] = share.max(axis=1)[letters]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                                 ["id", "lang_pred", "score"])

    return rows.mapInArrow(predicted, rows.select("id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def run_identify(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from the documents outside the held-out fold."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(crc_of_id(F.col("doc_id")), F.lit(5)) == 0
    net = fit(docs.where(~held_out))
    return identify(docs, net).select(
        F.col("id").alias("doc_id"), (F.pmod(crc_of_id(F.col("id")), F.lit(5)) == 0).alias("held_out"), "lang_pred", "score")
