"""Periodic runs of words, such as a phrase repeated over and over, found by dyadic square catching.

Words are appended one after the other. As soon as a block of ``2^k`` words is
complete it gets a catcher, which compares the last ``2^k`` words after every
appended word with its own. If they are the same ``p`` words later, and stay
so block after block, the two copies grow into a square: a phrase of ``p``
words said twice. A catcher watches only the periods for which its block is
the largest that surely fits into a copy, so two catchers of each size are at work on
any word. Squares of one period that overlap are one run, which is extended
word by word to where the repetition breaks.

The comparisons of many appended words are done at once: the words that come
``d`` blocks after each block of a size are the rows of a table, compared
with the column of the blocks. The last words are known by one number, made
from the two numbers of half as many words.

Time grows with the words times the logarithm of the longest text, and memory
with the longest single text (about 100 bytes a word).

Defined cases: a null, empty or blank text has no words and no runs, and an
empty text is left of it; repeated rows and rows without an id are texts of
their own; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import mix, pieces, raw_texts, split_words, word_hashes

_LEFT = np.uint64(0xD6E8FEB86659FD93)

#: Blocks in a row that must repeat before a square is looked at; longer runs are no reason to wait longer.
_MOST_BLOCKS = 8

RUNS = "array<struct<start:long,length:long,period:long>>"


class Run(NamedTuple):
    """``length`` words from ``start`` on, each the same as the one ``period`` words before."""

    start: int
    length: int
    period: int


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common from their beginning."""
    at, step, end = 0, 64, min(len(a), len(b))
    while at < end:
        differ = a[at:min(at + step, end)] != b[at:min(at + step, end)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return end


def _caught(last: np.ndarray, block: int, behind: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``blocks`` blocks in a row begin to repeat: the last word of the first copy's repetition, and the period.

    ``last[i]`` stands for the ``block`` words up to word ``i``; the words compared lie ``behind`` blocks after their catcher.
    """
    table = np.append(last, np.zeros(-len(last) % block, np.uint64)).reshape(-1, block)
    if len(table) < behind + blocks:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    same = table[behind:] == table[:-behind, -1:]
    lasting = same[:len(same) - blocks + 1].copy()
    for i in range(1, blocks):
        lasting &= same[i:len(same) - blocks + 1 + i]
    lasting[1:] &= ~same[:len(lasting) - 1]
    word, row = np.nonzero(lasting.T)
    return (row + behind) * block + word, (behind - 1) * block + 1 + word


def catch_runs(words: np.ndarray, longest: int, min_words: int, min_repeats: int) -> list[Run]:
    """Every run of at least ``min_words`` words and ``min_repeats`` periods, which can't be extended, by its smallest period.

    ``longest`` is the length of the longest text in ``words``; what stands between two texts must differ from all else.
    """
    found: dict[tuple[int, int], int] = {}
    begins, periods, inside = [0], [1], np.zeros(len(words), np.int32)
    last, block = words, 1
    while min_repeats * (2 * block + 1) <= longest or block == 1:
        for behind in (1, 2, 3, 4) if block == 1 else (3, 4):
            shortest = (behind - 1) * block + 1
            repeated = max((min_repeats - 1) * shortest, min_words - behind * block)
            blocks = min(max((repeated - block + 1) // block, 1), _MOST_BLOCKS)
            at, period = _caught(last, block, behind, blocks)
            if not len(at):
                continue
            # What repeats inside a run because the run does, is no news.
            until = at + (blocks - 1) * block
            run = inside[until]
            known = (run > 0) & (period % np.array(periods)[run] == 0) & (until + 1 - np.array(begins)[run] >= period)
            for i, p in zip(at[~known].tolist(), period[~known].tolist(), strict=True):
                before = _alike(words[:i][::-1], words[:i - p][::-1])
                start, end = i - before - p, i + _alike(words[i:], words[i - p:])
                if end - start >= max(min_words, min_repeats * p) and (start, end) not in found:
                    found[start, end] = p
                    inside[start:end] = len(begins)
                    begins.append(start)
                    periods.append(p)
        longer = last.copy()
        longer[block:] = mix(mix(last[:-block], _LEFT), last[block:])
        last, block = longer, block * 2
    return sorted(Run(start, end - start, p) for (start, end), p in found.items())


def _runs_of_texts(column: pa.Array, min_words: int, min_repeats: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and each text without the repetitions."""
    texts = raw_texts(column)
    words = split_words(texts)
    count = np.bincount(words.text, minlength=len(column))
    first = np.concatenate([[0], np.cumsum(count + 1)])
    # Between two texts stands a number that no other place has.
    stream = mix(np.arange(first[-1], dtype=np.uint64), np.uint64(1))
    stream[np.arange(len(words.text)) + words.text] = word_hashes(texts, words)
    runs = catch_runs(stream, int(count.max(initial=0)), min_words, min_repeats)
    text = np.searchsorted(first, [r.start for r in runs], side="right") - 1
    kept = np.ones(len(stream), bool)
    for r in runs:
        kept[r.start + r.period:r.start + r.length] = False
    left = []
    for i, held in enumerate(pc.fill_null(column, "").cast(pa.binary()).to_pylist()):
        own = held.split()
        keep = kept[first[i]:first[i] + len(own)]
        left.append(b" ".join(own if keep.all() else [own[k] for k in np.flatnonzero(keep)]))
    start, length, period = (np.array([r[k] for r in runs], np.int64) for k in range(3))
    ends = np.searchsorted(text, np.arange(len(column) + 1))
    rows = pa.StructArray.from_arrays([pa.array(start - first[text]), pa.array(length), pa.array(period)], list(Run._fields))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows), pa.array(left, pa.binary()).cast(pa.string())


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """Rows ``(id, runs, collapsed)``, one for each row of ``docs``.

    ``runs`` are ``(start, length, period)`` in words, by start and then period.
    ``collapsed`` is the text's words with one space between them, without those that a
    run only repeats: of each run its first period stays.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats at least twice")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                runs, collapsed = _runs_of_texts(piece.column("text"), min_words, min_repeats)
                yield pa.RecordBatch.from_arrays([piece.column("id"), runs, collapsed], ["id", "runs", "collapsed"])

    return rows.mapInArrow(searched, rows.select("id", F.lit(None).cast(RUNS).alias("runs"), F.lit("").alias("collapsed")).schema)


def run_digest(found: DataFrame) -> DataFrame:
    """Per row of ``find_runs``: how many runs, the longest one, and digests of all runs and of the collapsed text.

    Of several longest runs the first counts, then the one with the smallest period.
    """
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    rows = found.select("id", "runs", "collapsed", longest.alias("longest"))
    length = -F.col("longest.col1")
    return rows.select(
        "id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        F.col("longest.period").alias("period"), F.floor(1000 * length / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
