"""Whole results of text jobs against plain Python versions, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from tillroll.llm import chat, line_dedup, ngram_lm, simhash

LINES = ["", " ", "All rights reserved by their owners", "  ALL rights reserved by their owners\t", "Home | News | About | Contact us", "short line",
         "Ärger über zu lange Zeilen im Text", "ärger über zu lange Zeilen im Text", "one two three four five six seven"]


@pytest.fixture(scope="module")
def texts():
    """Null, empty and blank texts, copies, near copies, one very long text, and texts of shared lines."""
    rng = random.Random(21)
    words = [f"{a}{b}" for a in ("ba", "Ko", "mi", "TÜ") for b in ("den", "LIS", "ru", " x")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    out = [None, "", " \t\n", "one", "two words", "\n\n", prose(9000)]
    out += ["\n".join(rng.choice(LINES) for _ in range(rng.randint(1, 6))) for _ in range(40)] + [prose(rng.randint(1, 60)) for _ in range(40)]
    out += [out[-1], out[-1], out[6] + " end", out[6], out[50].upper()]
    return dict(enumerate(out, 5))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_language_model_scores(spark, folder, texts):
    end, strength, discount = object(), 4.0, 0.5
    learnt = {i: [*split(t), end] for i, t in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2}
    count, pairs = Counter(), Counter()
    for tokens in learnt.values():
        count.update(tokens)
        pairs.update(zip([end, *tokens], tokens))
    total = sum(count.values())

    def root(word):
        return (count[word] - discount) / total if count[word] else discount * len(count) / total

    def arc(before, word):
        return (pairs[before, word] + strength * root(word)) / (count[before] + strength)

    unseen = object()
    for state in [*count, unseen]:
        assert math.isclose(sum(arc(state, word) for word in [*count, unseen]), 1.0)

    got = {r.doc_id: r for r in ngram_lm.run_score_texts(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        tokens, r = [*split(text), end], got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i not in learnt, len(tokens), sum(t in count for t in tokens), total)
        assert math.isclose(r.base_score, sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in tokens), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(arc(a, b)) for a, b in zip([end, *tokens], tokens)), rel_tol=1e-9)


def test_repeated_lines(spark, folder, texts):
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.run_drop_repeated_lines(spark, folder).collect()} == want
    assert sum(dropped for _, dropped, _ in want.values()) > 40


def test_fingerprint_bits_and_groups(spark, folder, texts):
    def fingerprint(text):
        words = split(text)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 2) for i in marks}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.run_near_duplicate_groups(spark, folder).collect()}
    assert got == {i: (f"{marks[i]:016x}", group[i]) for i in marks}


def test_conversation_digests(spark):
    rng = random.Random(4)
    said = [None, "", "hello", "</s>", "[INST] ok [/INST]", "a\nb", "\\", "<s>\\</s>", "café \U0001f600", "x" * 5000]
    turns = [(c, t, "user" if t % 2 else "assistant", rng.choice(said)) for c in range(12) for t in range(1, rng.randint(2, 9))]
    want = {}
    for c in {c for c, *_ in turns}:
        own = [(role, text or "") for cc, _, role, text in turns if cc == c]
        learnt = "".join(text for role, text in own if role == "assistant")
        want[c] = (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)), len(learnt), sha(learnt))
    rows = chat.digest(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in rows} == want
