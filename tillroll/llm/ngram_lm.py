"""Log-probabilities of whole texts under a bigram model run as a backoff automaton.

The model is an automaton with a root and one state for every word seen in
training. A state has an arc for every word that followed its word in
training; where there is none, a failure arc leads to the root at a price and
the root's arc is taken. Arcs are smoothed so that each state's probabilities
add up to one:

    p(w | u) = (c(u w) + strength * p(w)) / (c(u) + strength)
    p(w)     = (c(w) - discount) / N,   p(any unknown word) = discount * V / N

``c(u w) = 0`` leaves ``strength / (c(u) + strength)``, the price of the
failure arc out of ``u``. A text is traversed once from left to right: after a
word the automaton is in that word's state, or in the root if it is unknown.
Texts end with an end token, whose state is also where the next text starts.

The automaton is never held in one place. Texts are dealt into blocks of
bounded size; a block asks for the counts of just the words and word pairs
that stand in it, counting tasks each sum one range of hashed keys over all
blocks and answer, and the block then traverses its own part of the automaton.
Frequent words are asked for once a block, however often they stand there.

Defined cases: a null text is an empty one and holds the end token alone;
repeated rows are texts of their own; without training texts every score is
null; an empty table gives an empty table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import crc_of_id, read, written
from tillroll.llm.words import Texts, lower_texts, mix, run_starts, split_words, word_hashes

#: The end token's key; words have hashes of their bytes.
END = np.uint64(0x7F4A7C159E3779B9)

_PAIR = np.uint64(0xD6E8FEB86659FD93)

#: Text a block holds, and so the size of the automaton part a task builds.
BLOCK_BYTES = 5_000_000


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every text's word hashes followed by the end token, and where each text begins."""
    words = split_words(texts)
    count = np.bincount(words.text, minlength=len(texts.offsets) - 1)
    first = np.concatenate([[0], np.cumsum(count + 1)])[:-1]
    out = np.full(len(words.text) + len(count), END)
    out[np.arange(len(words.text)) + words.text] = word_hashes(texts, words)
    return out, first


def _keys(tokens: np.ndarray) -> np.ndarray:
    """The keys of each token and, after them, of each pair of a token and the one before."""
    before = np.concatenate([[END], tokens[:-1]])
    return np.concatenate([tokens | np.uint64(1), mix(mix(before, _PAIR), tokens) & ~np.uint64(1)])


def _small(counts: np.ndarray) -> tuple[bytes, bytes]:
    """Counts in a byte each, and in full those that don't fit."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype(np.uint64).tobytes()


def _full(small: list[bytes], large: list[bytes]) -> np.ndarray:
    """The counts of several ``_small`` pairs, one after the other."""
    out = np.frombuffer(b"".join(small), np.uint8).astype(np.uint64)
    out[out == 255] = np.frombuffer(b"".join(large), np.uint64)
    return out


def _ask(block: pa.Table, parts: int) -> pa.Table:
    """The distinct keys of a block, cut by range, with how often its training texts hold them."""
    tokens, first = _tokens(lower_texts(block["text"]))
    sizes = np.diff(np.concatenate([first, [len(tokens)]]))
    learn = np.repeat(block["learn"].to_numpy(zero_copy_only=False).astype(bool), sizes)
    keys = _keys(tokens)
    every = np.sort(keys)
    every = every[run_starts(every)]
    learnt = np.sort(keys[np.concatenate([learn, learn])])
    runs = run_starts(learnt)
    counts = np.zeros(len(every), np.uint32)
    counts[np.searchsorted(every, learnt[runs])] = np.diff(np.concatenate([runs, [len(learnt)]]))
    part = (every >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    cuts = np.append(run_starts(part), len(part))
    spans = list(zip(cuts, cuts[1:], strict=False))
    small, large = zip(*[_small(counts[a:b]) for a, b in spans], strict=True)
    return pa.table({
        "block": pa.array(np.full(len(spans), block["block"][0].as_py(), np.int64)),
        "part": pa.array(part[cuts[:-1]].astype(np.int64)),
        "keys": pa.array([every[a:b].tobytes() for a, b in spans], pa.binary()),
        "counts": pa.array(small, pa.binary()), "large": pa.array(large, pa.binary()),
    })


def _answer(asked: pa.Table) -> pa.Table:
    """Sum one range of keys over all blocks and give each block the sums in the order it asked.

    The number of different training words in the range goes with one answer only,
    so that adding it up over all blocks counts every word once.
    """
    keys = [np.frombuffer(k, np.uint64) for k in asked["keys"].to_pylist()]
    every = np.sort(np.concatenate(keys))
    every = every[run_starts(every)]
    total, places = np.zeros(len(every), np.uint64), []
    for own, counts, large in zip(keys, asked["counts"].to_pylist(), asked["large"].to_pylist(), strict=True):
        places.append(np.searchsorted(every, own).astype(np.uint32))
        total[places[-1]] += _full([counts], [large])
    words = int(np.count_nonzero((every & np.uint64(1)).astype(bool) & (total > 0)))
    small, large = zip(*[_small(total[p]) for p in places], strict=True)
    return pa.table({
        "block": asked["block"], "part": asked["part"],
        "totals": pa.array(small, pa.binary()), "large": pa.array(large, pa.binary()),
        "words": pa.array([words] + [0] * (len(places) - 1), pa.int64()),
    })


def _traverse(block: pa.Table, answers: pa.Table, train_tokens: int, strength: float, discount: float) -> pa.Table:
    """Run each text of a block through the block's part of the automaton."""
    tokens, first = _tokens(lower_texts(block["text"]))
    keys = _keys(tokens)
    order = np.argsort(keys)
    ordered = keys[order]
    runs = run_starts(ordered)
    answers = answers.sort_by("part")
    totals = _full(answers["totals"].to_pylist(), answers["large"].to_pylist())
    held = np.empty(len(keys), np.float64)
    held[order] = np.repeat(totals, np.diff(np.append(runs, len(keys))))
    word, pair = held[:len(tokens)], held[len(tokens):]
    state = np.concatenate([[0.0], word[:-1]])
    state[first] = word[first[1:2] - 1] if len(first) > 1 else word[-1]
    known = word > 0
    root = np.where(known, (word - discount) / max(train_tokens, 1), 1.0)
    arc = np.log10((pair + strength * root) / (state + strength))
    add = lambda x: np.add.reduceat(x, first)
    words = np.zeros(len(first), np.int64)
    words[0] = sum(answers["words"].to_pylist())
    return pa.table({
        "id": block["id"], "learn": block["learn"],
        "n_tokens": np.diff(np.append(first, len(tokens))), "n_known": add(known.astype(np.int64)),
        "plain": add(np.log10(word + 1)), "arcs": add(arc), "words": words,
    })


def _count_tokens(texts: DataFrame) -> tuple[int, int]:
    """Bytes of all texts, and the tokens of the training texts."""

    def sizes(batches):
        for batch in batches:
            laid = lower_texts(batch.column("text"))
            words = np.bincount(split_words(laid).text, minlength=batch.num_rows) + 1
            learn = batch.column("learn").to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_pydict({"bytes": [len(laid.data)], "tokens": [int(words[learn].sum())]})

    row = texts.mapInArrow(sizes, "bytes long, tokens long").agg(F.sum("bytes"), F.sum("tokens")).first()
    return row[0] or 0, row[1] or 0


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                strength: float = 4.0, discount: float = 0.5) -> DataFrame:
    """Score every text with a model learnt from the rows where ``learn`` holds.

    Returns ``id, learn, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` is the text's log10 probability under add-one single-word counts.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size, train_tokens = _count_tokens(texts)
    blocks = max(1, -(-size // BLOCK_BYTES))
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    id_type = docs.schema[id_col].dataType.simpleString()
    asked = dealt.groupBy("block").applyInArrow(
        lambda block: _ask(block, blocks), "block long, part long, keys binary, counts binary, large binary")
    answers = asked.groupBy("part").applyInArrow(_answer, "block long, part long, totals binary, large binary, words long")
    scored = written(dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda block, told: _traverse(block, told, train_tokens, strength, discount),
        f"id {id_type}, learn boolean, n_tokens long, n_known long, plain double, arcs double, words long"), "scores")
    known_words = scored.agg(F.sum("words")).first()[0] or 0
    unknown = F.log10(F.lit(discount * max(known_words, 1) / max(train_tokens, 1)))
    trained = F.lit(train_tokens > 0)
    return scored.select(
        "id", "learn", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.when(trained, F.col("plain") - F.col("n_tokens") * F.log10(F.lit(float(train_tokens + known_words + 1)))).alias("base_score"),
        F.when(trained, F.col("arcs") + (F.col("n_tokens") - F.col("n_known")) * unknown).alias("score"))


def run_score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability; one fold in seven is held out of the counts."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(crc_of_id(F.col("doc_id")), F.lit(7)) == 2
    return score_texts(docs, ~held_out).select(
        F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")
