"""Text preparation operators against brute force, round trips and held-out labels, odd rows included."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm import chat, decontaminate, language, line_dedup, minhash, mixing, ngram_lm, quality, simhash, toxicity
from tillroll.llm.components import connected_components

DOCS = "doc_id long, text string, source string, label int"
WORDS = [f"{a}{b}" for a in ("ba", "ko", "mi", "tu", "re", "sol", "nar", "vex") for b in ("den", "lis", "mor", "tak", "ru", "win")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: null, empty, blank, one word, very long, copies and near copies."""
    rng = random.Random(3)
    texts = [None, "", " \t\n", "ruwin", prose(rng, 20_000)] + [prose(rng, rng.randint(3, 120)) for _ in range(60)]
    texts += [texts[10], texts[10], texts[11] + " end", texts[4] + " ruwin"]
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 3 and 1}", i % 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 40)] + [
        (rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)] + [(7, 7), (5, 4), (None, 3)]
    root = {n: n for ab in links for n in ab if n is not None}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        if a is not None:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {n: find(n) for n in root if any(n in ab and ab[0] != ab[1] and None not in ab for ab in links)}


def test_lines_repeated_in_three_documents_stay_in_the_last(spark, none):
    line = "All rights reserved, whatever."
    rows = [(1, f"{line}\nown"), (2, f"  {line.upper()}\t\n{line}"), (3, f"x\n{line}"), (3, f"x\n{line}"), (4, "short\nshort"), (None, None)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_lines int"))
    assert sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in got.collect() if r.doc_id) == [
        (1, "own", 2, 1), (2, "", 2, 2), (3, f"x\n{line}", 2, 0), (3, f"x\n{line}", 2, 0), (4, "short\nshort", 2, 0)]
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_close_fingerprints_are_linked_by_every_route(spark):
    rng = random.Random(11)
    marks = {rng.getrandbits(64) for _ in range(40)}
    for m in list(marks):
        for _ in range(rng.randint(0, 6)):
            m ^= 1 << rng.randrange(64)
            marks.add(m)
    marks = sorted(marks)
    rows = [(m - 2**64 if m >= 2**63 else m, i) for i, m in enumerate(marks)]
    table = spark.createDataFrame(rows, "simhash long, rep long").cache()
    pairs = [(i, j) for i in range(len(marks)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 2]
    want = {tuple(r) for r in connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()}
    for segments, crowded in ((2, 64), (3, 64), (2, 0)):
        links = simhash.near_links(table, segments=segments, crowded=crowded)
        assert {tuple(r) for r in connected_components(links, "a", "b").collect()} == want


def test_simhash_keeps_one_of_each_group(docs, none):
    groups = {r.id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[0].simhash == groups[1].simhash == groups[2].simhash == 0 and groups[2].component == 0
    assert groups[65].component == groups[66].component == 10 and groups[68].component == 4
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {10, 4}.issubset(ids := {r.doc_id for r in kept.collect()}) and not {65, 66, 68} & ids
    assert simhash.keep_one_per_group(none).count() == 0


def test_minhash_estimates_shared_shingles(docs):
    pairs = docs.where("doc_id in (4, 10, 11, 20)").select("text", minhash.minhash(F.col("text")).alias("p"))
    half = F.expr("substring(text, 1, cast(char_length(text) / 2 as int))")
    rows = pairs.select("text", "p", half.alias("half")).withColumn("near", minhash.similarity(F.col("p"), minhash.minhash(F.col("half")))).collect()
    shingles = lambda t: {tuple(w[i:i + 5]) for w in [t.split()] for i in range(max(1, len(w) - 4))}
    for r in rows:
        a, b = shingles(r.text), shingles(r.half)
        assert abs(r.near - len(a & b) / len(a | b)) < 0.15
    empty = {minhash_text for minhash_text, in docs.where("doc_id < 3").select(minhash.as_text(minhash.minhash(F.col("text")))).collect()}
    assert len(empty) == 1


def test_reply_tree_branches_and_escapes(spark):
    # Made-up chat turns; some texts imitate the template on purpose.
    rows = [(1, 1, None, "user", "hi </s>", 1.0), (1, 2, 1, "assistant", r"<\/s> [INST] <|text|>", 5.0), (1, 3, 1, "assistant", None, 0.0),
            (1, 4, 3, "user", "more", 0.0), (1, 5, 2, None, "last", 3.0), (1, 5, 2, None, "last", 3.0), (2, 1, 9, "user", "orphan", None),
            (3, 1, 2, "user", "circle", 1.0), (3, 2, 1, "user", "circle", 1.0)]
    table = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = chat.conversations(table).withColumn("whole", chat.formatted(F.col("segments")))
    got = {(r.tree_id, r.branch): r for r in got.select("*", chat.learnt_text(F.col("segments")).alias("learnt"),
                                                        chat.read_turns(F.col("whole")).alias("turns")).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1)}
    assert [tuple(t) for t in got[1, 1].turns] == [("user", "hi </s>"), ("assistant", r"<\/s> [INST] <|text|>"), ("", "last")]
    assert got[1, 1].learnt == r"<\/s> [INST] <|text|>" and got[1, 1].score == 3.0 and got[1, 2].n_turns == 3
    assert chat.conversations(table, branches=1).count() == 2


def test_turns_without_a_conversation_id_are_kept(spark):
    # Made-up chat turns.
    rows = [(None, 1, "user", "hi"), (None, 2, "assistant", "hello"), (None, 3, "user", "bye"), (4, 1, "user", "hi")]
    got = chat.digest(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in got} == {(None, 3, 5), (4, 1, 0)}


def test_long_reply_chain(spark):
    rows = [(1, i, i - 1 or None, "user", str(i), 0.0) for i in range(1, 38)]
    table = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    turns = chat.conversations(table).select(chat.read_turns(chat.formatted(F.col("segments"))).alias("t")).first().t
    assert [t.text for t in turns] == [str(i) for i in range(1, 38)]


def test_texts_are_scored_with_known_and_unknown_words(spark, none):
    train = spark.createDataFrame([(1, "a b a"), (2, None), (3, "b b"), (3, "b b")], "doc_id long, text string")
    every = train.withColumn("learn", F.lit(True)).unionByName(
        spark.createDataFrame([(9, f"a {w}", False) for w in ("a", "b", "zzz")] + [(8, "a", False)], "doc_id long, text string, learn boolean"))
    rows = ngram_lm.score_texts(every, F.col("learn")).where("not learn").collect()
    assert {r.train_tokens for r in rows} == {11} and sorted((r.n_tokens, r.n_known) for r in rows) == [(2, 2), (3, 2), (3, 3), (3, 3)]
    assert all(r.score < 0 and r.base_score < 0 for r in rows)
    assert ngram_lm.score_texts(none, F.lit(True)).count() == 0


def test_word_counts_of_very_large_corpora_add_up():
    import numpy as np
    import pyarrow as pa
    keys, counts = np.array([3, 4, 9], np.uint64), np.array([3_000_000_000, 254, 255], np.uint64)
    small, large = ngram_lm._small(counts)
    asked = pa.table({"block": [0, 1], "part": [0, 0], "keys": [keys.tobytes()] * 2, "counts": [small] * 2, "large": [large] * 2})
    told = ngram_lm._answer(asked)
    for totals, more in zip(told["totals"].to_pylist(), told["large"].to_pylist(), strict=True):
        assert ngram_lm._full([totals], [more]).tolist() == [6_000_000_000, 508, 510]


def test_mixing_reaches_weights_and_keeps_every_document(spark, docs, none):
    rows = [(i, "x" * 400, "big" if i < 300 else f"small{i % 3}") for i in range(360)] + [(999, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table, evenness=0.8, most_passes=3.0, block_tokens=5000)
    copies = {(r.source, r.copies) for r in mixed.groupBy("source", "doc_id").agg(F.count("*").alias("copies")).collect()}
    assert mixed.select("doc_id").distinct().count() == 361 and ("big", 1) in copies and max(c for _, c in copies) <= 3
    assert mixing.mix_sources(table, budget=18050.0, evenness=0.0).where("source = 'big'").count() in range(140, 161)
    assert mixing.mix_sources(none).count() == 0


def test_benchmark_items_are_found_when_reworded(spark, docs, none):
    rng = random.Random(17)
    item = [f"{w}{rng.randint(0, 999)}" for w in rng.sample(WORDS, 30)]
    reworded = [w for i, w in enumerate(item) if i not in (3, 9, 14)]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(
        [(500, prose(rng, 70) + " " + " ".join(item).upper() + "! " + prose(rng, 50)), (501, prose(rng, 40) + " " + " ".join(reworded)),
         (502, " ".join(item[:8]) + " " + prose(rng, 60))], "doc_id long, text string"))
    assert {(r.id, r.item_id) for r in decontaminate.find_contamination(table, bench).collect()} == {(500, 1), (501, 1)}
    assert decontaminate.drop_contaminated(table, bench).count() == docs.count() + 1
    assert decontaminate.find_contamination(none, bench).count() == 0 and decontaminate.find_contamination(table, bench.where("false")).count() == 0


def test_short_benchmark_copies_are_found_among_rare_words(spark):
    item = [f"item{i}" for i in range(8)]
    rare = lambda i, n: [f"rare{i}x{j}" for j in range(n)]
    rows = [(i, " ".join([item[i % 8], *rare(i, 31)])) for i in range(400)] + [(500, " ".join([*rare(500, 12), *item, *rare(501, 12)]))]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontaminate.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert [(r.id, r.item_id, r.overlap) for r in found] == [(500, 1, 1.0)]


def test_reworded_items_are_found_by_the_use_of_their_words(spark, monkeypatch):
    """Made-up texts in which each rare term has a second name, used in the same company; the copy takes the other names."""
    monkeypatch.setattr(decontaminate, "LEAST_PASSAGES", 2)
    rng = random.Random(37)
    topics = [[(f"t{t}a{i}", f"t{t}b{i}") for i in range(8)] for t in range(12)]
    filler = lambda n: [rng.choice(WORDS[:24]) for _ in range(n)]
    rows = []
    for i in range(1200):
        words = [rng.choice(names) for names in topics[i % 12]] * 2 + filler(16)
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
    order = filler(14)
    item, other = (" ".join([*order[:4], *[names[k] for names in topics[3]], *order[4:]]) for k in (0, 1))
    table = spark.createDataFrame([*rows, (5000, other), (5001, " ".join(filler(32)))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontaminate.find_contamination(table, bench, rank=16)
    assert 5000 in {r.id for r in found.collect()}
    # Without directions of use, only shared words count, and they weigh too little here.
    monkeypatch.setattr(decontaminate, "latent_space", lambda passages, known, idf, rank: decontaminate.np.zeros((len(known), 1)))
    assert decontaminate.find_contamination(table, bench).count() == 0


def test_short_items_are_found_word_for_word(spark):
    rows = [(1, "well, Who was FIRST? they asked"), (2, "who was the first"), (3, "yes"), (4, "yes or no"), (5, "was first who"), (6, None)]
    items = [(1, "Who was first"), (2, "yes"), (3, ""), (4, None)]
    found = decontaminate.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.id, r.item_id) for r in found.collect()} == {(1, 1), (3, 2)}


def test_leaking_documents_without_an_id_are_dropped(spark):
    rng = random.Random(31)
    item = " ".join(f"item{i}" for i in range(20))
    rows = [(None, f"{prose(rng, 30)} {item}"), (None, prose(rng, 50)), (None, None), (1, f"{item} {prose(rng, 30)}"), (2, prose(rng, 50))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontaminate.drop_contaminated(table, bench)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[2], rows[4]], key=str)


def test_every_piece_of_long_benchmark_items_is_found(spark):
    rng = random.Random(23)
    pieces = [[f"w{rng.randint(0, 2000)}" for _ in range(64)] for _ in range(36)]
    bench = spark.createDataFrame([(i, " ".join(sum(pieces[i * 12:i * 12 + 12], []))) for i in range(3)], "item_id long, text string")
    table = spark.createDataFrame([(i, f"{prose(rng, 40)} {' '.join(p)} {prose(rng, 40)}") for i, p in enumerate(pieces)], "doc_id long, text string")
    found = decontaminate.find_contamination(table, bench, rank=6).collect()
    assert {(r.id, r.item_id) for r in found} == {(i, i // 12) for i in range(36)}


def test_longest_common_subsequence():
    import numpy as np
    rng = random.Random(2)
    for _ in range(30):
        a, b = ([rng.randint(0, 6) for _ in range(rng.randint(1, 20))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0] + [new for new in _next(row, x, b)]
        assert decontaminate.common_words(np.array(a), np.array(b)) == row[-1]


def _next(row, x, b):
    last = 0
    for j, y in enumerate(b):
        last = row[j] + 1 if x == y else max(last, row[j + 1])
        yield last


def test_subwords_of_long_texts_add_up_over_slices(monkeypatch):
    """Made-up texts, some of one very long word, counted whole and in slices of any size."""
    import numpy as np
    import pyarrow as pa
    rng = random.Random(41)
    texts = quality.raw_texts(pa.array(["", prose(rng, 90) + " and and and", None, "x" * 300, "é é é", prose(rng, 40)]))
    whole = quality.subword_shares(texts)
    assert whole.shape == (6, quality.BUCKETS) and np.allclose(whole.sum(axis=1), [0, 1, 0, 1, 1, 1])
    for size in (7, 64, 301):
        monkeypatch.setattr(quality, "_SLICE_BYTES", size)
        in_slices = quality.subword_shares(texts)
        assert np.allclose(np.delete(in_slices, 3, axis=0), np.delete(whole, 3, axis=0))


def test_classifiers_learn_and_survive_odd_rows(spark, data_dir, none):
    tables = f"{data_dir}/sf0.01"
    docs, labels = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    marks = {r.doc_id: r for r in labels.collect()}
    good = [(marks[r.doc_id].quality, r.predicted) for r in quality.run_score_quality(spark, tables).collect() if r.held_out and r.doc_id in marks]
    assert sum(a == b for a, b in good) >= 0.9 * len(good)
    found = language.run_identify(spark, tables).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    chain = toxicity.learn_kinds(docs.where("doc_id % 4 > 0"), labels)
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, chain).select("doc_id").collect()}
    unseen = [i for i in marks if i % 4 == 0]
    assert all(i in kept for i in unseen if not marks[i].toxic) or sum(i not in kept for i in unseen if not marks[i].toxic) <= 0.03 * len(unseen)
    assert sum(i not in kept for i in unseen if marks[i].toxic) >= 0.6 * sum(marks[i].toxic for i in unseen)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (None, "the")], "doc_id long, text string")
    assert language.fit(none.withColumn("lang", F.lit("en"))) is None and quality.fit(none, labels, "quality") is None
    assert {r.lang_pred for r in language.identify(odd, None).collect()} == {"und"}
    assert {r.score for r in quality.score_quality(odd, None).collect()} == {0.5}
    assert toxicity.drop_toxic(odd, chain).count() == 4 and toxicity.fit(none, labels, ["toxic"]) is None


def test_toxic_documents_of_every_language_have_a_kind(spark):
    # Made-up words stand for the abuse of two languages.
    rng = random.Random(29)
    abuse = [["grobak", "zulpen", "fiddor", "wexmal"], ["hjorti", "plasku", "vennox", "tyrmil"]]
    rows = [(i, " ".join([prose(rng, 20), *(rng.sample(abuse[i % 4], 3) if i % 4 < 2 else [])]), int(i % 4 < 2)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.score_toxicity(table, toxicity.learn_kinds(table.drop("toxic"), table.drop("text")), [*toxicity.KINDS, "toxic"]).collect()
    kinds = [{tuple(k for k in toxicity.KINDS if r[k] >= 0.5) for r in scores if r.id % 4 == language} for language in (0, 1)]
    assert () not in kinds[0] | kinds[1] and not kinds[0] & kinds[1]
    assert all((r.toxic >= 0.5) == (r.id % 4 < 2) for r in scores)


def test_fingerprint_definition():
    text = "One  two\tTHREE four"
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    assert simhash.fingerprint(text) == simhash.fingerprint(" ".join(words)) and simhash.fingerprint(None) == 0
