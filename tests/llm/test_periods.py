"""Periodic runs against a brute-force search, and what is left of texts without repetitions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm import periods


def by_brute_force(words, min_words, min_repeats):
    found = {}
    for p in range(1, len(words) // min_repeats + 1):
        i = p
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end > i and end - i + p >= max(min_words, min_repeats * p):
                found.setdefault((i - p, end - i + p), p)
            i = max(end, i + 1)
    return sorted((start, length, p) for (start, length), p in found.items())


@pytest.mark.parametrize("min_repeats", [2, 3, 4, 7])
def test_runs_match_brute_force(min_repeats):
    rng = random.Random(min_repeats)
    for case in range(250):
        words = [rng.randrange(1 + case % 4) for _ in range(rng.randint(1, 150))]
        at, cycle = rng.randrange(len(words)), words[:rng.randint(1, 40)]
        words[at:at] = cycle * rng.randint(1, 9) + cycle[:rng.randrange(len(cycle))]
        got = periods.catch_runs(np.array(words, np.uint64) + np.uint64(10**12), len(words), 6, min_repeats)
        assert [tuple(r) for r in got] == by_brute_force(words, 6, min_repeats)


def test_one_word_repeated_very_often_takes_little_time():
    assert periods.catch_runs(np.full(300_000, 7, np.uint64), 300_000, 6, 4) == [(0, 300_000, 1)]


def test_texts_keep_the_first_period_of_a_run(spark):
    # Made-up texts; the second begins as the first one ends, which is no run.
    rows = [(1, "so x y x y x\ty x y x end"), (2, "x y x y"), (3, "ha " * 6), (3, "ha " * 6), (4, "Ha ha Ha ha"), (5, None), (6, ""),
            (7, " \n"), (None, "é é é é é é"), (8, "ha ha ha ha ha")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int")
    got = [(r.id, [tuple(x) for x in r.runs], r.collapsed) for r in periods.find_runs(docs).collect()]
    assert sorted(got, key=str) == sorted([
        (1, [(1, 9, 2)], "so x y end"), (2, [], "x y x y"), (3, [(0, 6, 1)], "ha"), (3, [(0, 6, 1)], "ha"), (4, [], "Ha ha Ha ha"),
        (5, [], ""), (6, [], ""), (7, [], ""), (None, [(0, 6, 1)], "é"), (8, [], "ha ha ha ha ha")], key=str)
    longest = {r.id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in periods.run_digest(periods.find_runs(docs)).collect()}
    assert longest[1] == (1, 1, 9, 2, 4500) and longest[5] == (0, None, None, None, None)
    assert periods.find_runs(docs.where("false")).count() == 0
