"""Words of whole text columns as flat numpy arrays, for use inside Arrow tasks.

A column of texts is laid out as one run of bytes. Unless told otherwise a word
is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, and never crosses from one text into the next. A null
text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Separators that leave bare words: every ASCII byte but letters and digits.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)

#: Texts are worked on in pieces of about this many bytes, so that a task's
#: memory follows the piece (or the longest single text), not the batch.
PIECE_BYTES = 4_000_000


class Texts(NamedTuple):
    """Bytes of several texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word ``j`` is ``data[start[j]:end[j]]`` and belongs to text ``text[j]``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def pieces(batch: pa.RecordBatch, column: str, most_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``most_bytes`` of text, one row at least."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + most_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last


def raw_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts' UTF-8 bytes as they are."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    texts = pc.fill_null(column, "")
    if not len(texts):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    held = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(held[at[0]:at[-1]], at - at[0])


def lower_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts' UTF-8 bytes with A-Z lower-cased."""
    return raw_texts(pc.ascii_lower(column))


def split_words(texts: Texts, separators: np.ndarray = _SPACE) -> Words:
    """Every word of every text, in order; ``separators[b]`` tells whether byte ``b`` separates words."""
    inside = ~separators[texts.data]
    if not len(inside):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    joins = texts.offsets[1:-1]
    joins = joins[(joins > 0) & (joins < len(inside))]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[joins] = inside[joins]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[joins - 1] = inside[joins - 1]
    start = np.flatnonzero(opens)
    text = np.searchsorted(texts.offsets, start, side="right") - 1
    return Words(text, start, np.flatnonzero(closes) + 1)


def mix(value: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Fold ``more`` into the 64-bit hashes ``value``."""
    out = (value ^ more) * _MULTIPLIER
    out ^= out >> _SHIFT
    return out


def hash_spans(texts: Texts, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, eight bytes a step; equal bytes give equal hashes."""
    padded = np.concatenate([texts.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(texts.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    size = (end - start).astype(np.int64)
    out = mix(size.astype(np.uint64), np.uint64(0x5851F42D4C957F2D))
    keep = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
    left, at, rows = size, start.astype(np.int64), None
    while len(left):
        chunk = eight[at] & keep[np.minimum(left, 8)]
        if rows is None:
            out = mix(out, chunk)
            rows = np.arange(len(left))
        else:
            out[rows] = mix(out[rows], chunk)
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return mix(out, out >> np.uint64(32))


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return hash_spans(texts, words.start, words.end)


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in a sorted array."""
    if not len(ordered):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
