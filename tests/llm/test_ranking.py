"""Ranked search against a plain computation of every score."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tillroll.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(docs, items, k):
    held = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    held = [(doc_id, terms) for doc_id, terms in held if terms]
    count, length = len(held), sum(sum(t.values()) for _, t in held)
    df = Counter(t for _, terms in held for t in terms)
    out = []
    for item, text in sorted(set(items), key=str):
        scores = []
        for doc_id, terms in held:
            m = 25 + 75 * sum(terms.values()) * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t in terms_of(text) if terms[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item, rank, None if none else doc_id, -score) for rank, (score, none, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("part_docs", [4096, 7])
def test_ranks_match_brute_force(spark, monkeypatch, part_docs):
    """Made-up texts of words from very common to unique, with copies, repeated ids and texts without terms."""
    monkeypatch.setattr(ranking, "_PART_DOCS", part_docs)
    rng = random.Random(part_docs)
    words = [f"w{i}é" if i % 5 else f"W{i}" for i in range(300)]
    text = lambda n: " ".join(words[min(int(rng.paretovariate(0.4)) - 1, 299)] for _ in range(n))
    docs = [(i, text(rng.randint(1, 80))) for i in range(150)]
    docs += [(500 + i, docs[3][1]) for i in range(30)] + [(3, docs[3][1]), (600, None), (601, " .\n"), (None, docs[4][1]), (602, docs[5][1] * 50)]
    items = [(i, text(rng.randint(1, 30))) for i in range(12)] + [(20, docs[3][1]), (20, docs[3][1]), (21, None), (22, "unseen"), (23, "w1é w1é W5")]
    got = ranking.rank_documents(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int"),
                                 spark.createDataFrame(items, "item_id long, text string"), k=10)
    key = lambda r: (r[0], r[1])
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(by_brute_force(docs, items, 10), key=key)


def test_without_documents_or_items_nothing_is_found(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranking.rank_documents(docs.where("false"), items).count() == 0
    assert ranking.rank_documents(docs, items.where("false")).count() == 0
    assert ranking.rank_documents(docs, items.select("item_id", items["item_id"].cast("string").alias("text"))).count() == 0
