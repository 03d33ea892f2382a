"""Spelling variants, periodic runs and vector search against brute force, on small made-up tables."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from backroom.llm import spelling_variants as spelling
from backroom.llm.periodic_runs import periodic_runs, runs
from backroom.llm.vector_search import top_matches

DOCS = "doc_id long, text string, word string, n string, key string, runs string"


def table(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "w", "n", "k", "r") for i, t in texts], DOCS)


ODD = [(None, None), (1, None), (1, ""), (2, " \n\t "), (2, " \n\t "), (3, "lone"), (4, "﻿é中 \U0001f600\x1f\x85x" * 9)]


def one_apart(a, b):
    """Whether two words differ by one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_forms(counts):
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants_match_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice("abcéàßÿ") for _ in range(rng.randint(5, 9)))
        counts[word] = n = rng.randint(12, 60)
        for _ in range(rng.randint(0, 4)):          # variants of variants make chains
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", rng.choice("abcdéÿ"), word[i] + rng.choice("abz")]) + word[i + 1:]
            if len(word) >= 5:
                n = counts.setdefault(word, max(3, n // rng.choice([1, 2, 3])))
    long = "ab" * 2_000
    counts |= {long: 6, long + "c": 3}
    bag = [w for w, n in counts.items() for _ in range(n)] + ["toorare"] * 2 + ["tiny"] * 9
    rng.shuffle(bag)
    texts = [(i, rng.choice(["-", " ", "7"]).join(w[:1].upper() + w[1:] if w[0] < "z" else w for w in bag[i::20])) for i in range(20)]
    want = expected_forms(counts)
    found = [tuple(r) for r in spelling.spelling_variants(table(spark, texts + ODD)).collect()]
    assert len(found) == len(counts) and set(found) == want
    assert sum(r[1] is not None and r[1] != r[2] for r in want) > 3
    # A filter broadcast in many small windows finds the same.
    monkeypatch.setattr(spelling, "WINDOW_BLOCKS", 7)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    pairs = {(r.word, r.near) for r in spelling.near_words(words).collect()}
    assert pairs == {(a, b) for a in counts for b in counts if one_apart(a, b)}


def test_spelling_variants_without_words(spark):
    assert spelling.spelling_variants(table(spark, ODD)).count() == 0
    assert spelling.spelling_variants(table(spark, ODD).limit(0)).count() == 0


def expected_runs(words):
    """(start, end, period) by trying every period at every word."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, p, e) for (s, e), p in found.items())


def test_runs_match_brute_force():
    rng = random.Random(6)
    total = 0
    for k in range(1500):
        words = [rng.randint(0, k % 5) for _ in range(rng.randint(0, 70))]
        if k % 3 == 0:
            period = rng.randint(1, 20)
            words = [words[i % period % len(words)] for i in range(len(words))]
            if words and k % 2:
                words[rng.randrange(len(words))] = 9
        start, end, period = (x.tolist() for x in runs(np.array(words, np.int64)))
        assert sorted(zip(start, period, end)) == expected_runs(words)
        total += len(start)
    assert total > 300


def test_periodic_runs_of_texts(spark):
    verse = "one two three\tfour\n\nfive six "
    texts = [(10, "so " + verse * 3 + "seven"), (10, "so " + verse * 3 + "seven"), (11, "a " * 50_000), (12, verse), (13, verse),
             (14, "x y " * 6 + "x x x x x x x x x x x x")]
    docs = table(spark, texts + ODD)
    found = {}
    for r in periodic_runs(docs).collect():
        assert found.setdefault((r.doc_id, r.text), r) == r         # repeated rows get equal results
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        if len(words) < 1000:
            want = expected_runs(words)
            assert sorted((x.start, x.period, x.start + x.length) for x in r.runs) == want
            repeated = {i for s, p, e in want for i in range(s + p, e)}
            assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert periodic_runs(docs).count() == len(texts) + len(ODD)
    assert found[10, texts[0][1]].collapsed == "so one two three four five six seven"
    assert found[11, texts[2][1]].collapsed == "a" and [tuple(x) for x in found[11, texts[2][1]].runs] == [(0, 50_000, 1)]
    assert found[12, verse].runs == [] == found[13, verse].runs      # equal texts side by side are no run
    assert periodic_runs(docs.limit(0)).count() == 0
    assert set(docs.columns) < set(periodic_runs(docs.drop("runs")).columns)


def expected_matches(rows, chosen, k):
    whole = [(i, [int(np.floor(256 * float(x))) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and np.isfinite(256 * float(x)) for x in v)]
    out = []
    for at, (query, v) in enumerate(whole):
        if chosen(query):
            scores = [(-max(min(sum(a * b for a, b in zip(v, w)), 2**63 - 1), -2**63), i) for j, (i, w) in enumerate(whole)
                      if j != at and len(w) == len(v)]
            out += [(query, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_top_matches_are_exact(spark):
    rng = np.random.default_rng(7)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(400)]             # a large group of equal vectors
    rows += [rows[10], rows[10], (20, rows[30][1])]                 # repeated rows and ids
    rows += [(40 + i, v) for i, v in enumerate([None, [], [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], [3.0, -1.0]])]
    rows += [(None, [1.0] * 8), (2000, [1e17] * 8), (2010, [-1e17] * 8), (2020, [1e307] * 8)]
    data = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, score int, rank int").repartition(5)
    for k in (1, 5):
        found = sorted(tuple(r) for r in top_matches(data, F.col("vec_id") % 10 == 0, k).collect())
        assert found == expected_matches(rows, lambda i: i % 10 == 0, k)
    assert top_matches(data.limit(0), "vec_id % 10 = 0").count() == 0
    assert top_matches(data, "vec_id = -1").count() == 0


def test_queries_in_several_blocks(spark, monkeypatch):
    from backroom.llm import vector_search
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(60)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    single = [(i, np.array(v, np.float32).tolist()) for i, v in rows]
    assert sorted(tuple(r) for r in top_matches(data, "vec_id % 3 = 0", 3).collect()) == expected_matches(single, lambda i: i % 3 == 0, 3)
