"""Document fingerprints by one-permutation MinHash, in column expressions only.

Every five-word shingle is hashed once. The top bits of a hash name its bin
and each bin keeps its smallest hash. An empty bin borrows from the first
filled one in an order of its own that is the same for all documents (optimal
densification), so fingerprints of short and long texts compare alike. Only
the lowest four bits of each bin are stored, packed into 64-bit words; the
chance that such bits agree by accident is taken out of the similarity.

Defined cases: a null text is an empty one; texts with up to five words are
one shingle, and all texts without words are alike; equal texts have equal
fingerprints whatever their id, source or place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.tables import BLANKS

SHINGLE_WORDS = 5

#: Bins and the bits stored of each; both powers of two.
BINS, BITS = 256, 4

_BIN_SHIFT = 64 - BINS.bit_length() + 1
_EMPTY = (1 << _BIN_SHIFT) - 1
_PER_WORD = 64 // BITS

#: Bins an empty bin looks at first; only when all are empty does it look at every bin.
_FIRST_LOOK = 8


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), 0)


def _shingles(words: Column) -> Column:
    def slide(hashes: Column) -> Column:
        last = F.size(hashes) - SHINGLE_WORDS
        runs = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                           lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(SHINGLE_WORDS)]))
        return F.when(last >= 0, runs).otherwise(F.array(F.xxhash64(hashes)))

    return _bind(F.transform(words, lambda w: F.xxhash64(w)), slide)


def _smallest_per_bin(hashes: Column) -> Column:
    """One value for each bin in order; an empty bin has all bits below its number set."""
    markers = F.transform(F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long")),
                          lambda b: F.shiftleft(b, _BIN_SHIFT).bitwiseOR(F.lit(_EMPTY)))
    number = lambda value: F.shiftright(value, _BIN_SHIFT)
    return _bind(F.sort_array(F.concat(hashes, markers)), lambda ordered: F.filter(
        ordered, lambda v, i: (i == 0) | (number(v) != number(F.get(ordered, i - 1)))))


def _filled(bins: Column) -> Column:
    empty = lambda value: value.bitwiseAND(F.lit(_EMPTY)) == _EMPTY

    def borrowed(i: Column, first: int, last: int) -> Column:
        step = F.pmod(F.xxhash64(i), F.lit(BINS // 2)) * 2 + 1
        start = F.pmod(F.xxhash64(i, F.lit("start")), F.lit(BINS))
        seen = F.transform(F.sequence(F.lit(first), F.lit(last)),
                           lambda j: F.get(bins, F.pmod(start + step * j, F.lit(BINS)).cast("int")))
        return F.get(F.filter(seen, lambda v: ~empty(v)), 0)

    return F.transform(bins, lambda v, i: F.when(~empty(v), v).otherwise(
        F.coalesce(borrowed(i, 1, _FIRST_LOOK), borrowed(i, _FIRST_LOOK + 1, BINS))))


def _packed(bins: Column) -> Column:
    low = lambda value: value.bitwiseAND(F.lit(2**BITS - 1))
    return F.transform(F.sequence(F.lit(0), F.lit(BINS // _PER_WORD - 1)), lambda w: F.aggregate(
        F.slice(bins, w * _PER_WORD + 1, _PER_WORD), F.lit(0).cast("long"),
        lambda held, value: F.shiftleft(held, BITS).bitwiseOR(low(value))))


def minhash(text: Column) -> Column:
    """The fingerprint of a whole text: an array of 64-bit words."""
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)), r"[\x20\x09-\x0D]+")
    return _bind(_bind(_smallest_per_bin(_shingles(words)), _filled), _packed)


def similarity(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two fingerprints, from 0 to 1."""

    def unlike(x: Column, y: Column) -> Column:
        return _bind(x.bitwiseXOR(y), lambda z: F.bit_count(
            z.bitwiseOR(F.shiftrightunsigned(z, 1)).bitwiseOR(F.shiftrightunsigned(z, 2))
            .bitwiseOR(F.shiftrightunsigned(z, 3)).bitwiseAND(F.lit(0x1111111111111111))))

    differing = F.aggregate(F.zip_with(a, b, unlike), F.lit(0), lambda total, n: total + n)
    by_chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (1 - differing / BINS - by_chance) / (1 - by_chance))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(fingerprint, lambda w: F.lpad(F.lower(F.hex(w)), 16, "0")), "")
