"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up tables."""

import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from backroom.llm import byte_bpe, chat_format, lm_scoring, personal_data, quality_rules
from backroom.llm.common import read
from backroom.llm.decontamination import benchmark_leaks, without_leaks
from backroom.llm.line_dedup import without_repeated_passages
from backroom.llm.ngram_join import least_matches, one_of_each_class, similar_documents
from backroom.llm.quality_classifier import good_documents, quality_scores
from backroom.llm.sharding import permuted, shard
from shop_data import data_dir

DOCS = "doc_id long, text string, item_id long, key string, row string, spans string, h string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so") for b in ("ba", "den", "fi", "gor", "hul")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 40)) for _ in range(n))


def table(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, t, 1, "k", "r", "s", "h") for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


ODD = [(None, None), (None, "x"), (1, None), (2, ""), (3, " \n \n"), (4, "one"), (4, "one"), (5, "long " * 30_000),
       (6, "ab" * 50_000), (7, "﻿é中 \U0001f600\n" * 50), (7, "other text under a repeated id")]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD)


def test_leaks_match_brute_force(spark, odd):
    rng = random.Random(1)
    items = [(i, prose(rng, rng.randint(5, 60))) for i in range(30)] + [(90, None), (91, "too short"), (None, "a b c d e f")]
    docs = []
    for i in range(200):
        text = prose(rng, rng.randint(0, 300))
        if i % 3 == 0:
            words = items[rng.randrange(30)][1].split()
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = "Changed"
            text += ", " + " ".join(words).upper() + ". " + prose(rng, 20)
        docs.append((i, text))

    def cut(text):
        w = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    want = {(d, i) for d, t in docs for i, x in items if cut(x) and len(cut(x) & cut(t)) >= 0.8 * len(cut(x))}
    bench = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    all_docs = table(spark, docs).unionByName(odd)
    got = benchmark_leaks(all_docs, bench).collect()
    assert len(want) > 30 and {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    kept = without_leaks(all_docs, bench)
    assert kept.columns == all_docs.columns and kept.count() == len(docs) + len(ODD) - len({d for d, _ in want})
    assert benchmark_leaks(all_docs.limit(0), bench).count() == benchmark_leaks(all_docs, bench.limit(0)).count() == 0


def test_similar_documents_match_brute_force(spark, odd):
    rng = random.Random(2)
    docs = []
    for group in range(25):
        base = prose(rng, rng.randint(3, 120)).split()
        for _ in range(rng.choice([1, 2, 3, 12])):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            docs.append((len(docs) + 100, " ".join(words)))
    docs += [(1000 + i, docs[0][1]) for i in range(5)]
    # A group larger than one block, all texts different.
    base = prose(rng, 200).split()
    for i in range(600):
        docs.append((2000 + i, " ".join([*base[:i % 150], f"new{i}", *base[i % 150 + 1:]])))

    def cut(text):
        w = text.lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}

    sets = {d: cut(t) for d, t in docs}
    links, first = dict.fromkeys(sets, 0), {d: d for d in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared >= 0.8 * (len(sets[a]) + len(sets[b]) - shared):
            links[a] += 1
            links[b] += 1
            x, y = sorted((first[a], first[b]))
            first = {d: x if r == y else r for d, r in first.items()} if x != y else first
    found = {r.doc_id: r for r in similar_documents(table(spark, docs)).collect()}
    assert {d: r.links for d, r in found.items()} == links
    assert {d: r.class_id for d, r in found.items()} == first
    kept = one_of_each_class(table(spark, docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(first.values()))
    # Equal texts, null and empty ones among them, form a class; of a repeated row one stays.
    left = sorted((r.doc_id or -1, (r.text or "")[:5]) for r in one_of_each_class(odd).collect())
    assert left == [(-1, "x"), (1, ""), (3, " \n \n"), (4, "one"), (5, "long "), (6, "ababa"),
                    (7, "other"), (7, "﻿é中 \U0001f600")]
    assert one_of_each_class(odd.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(0)
    equal = np.cumsum(rng.random((20_000, 96)) < 0.8, axis=1)
    bounds = least_matches(0.8, 1e-6)
    assert all((equal[:, n - 1] >= m).mean() > 0.9999 for n, m in bounds.items())
    assert bounds[96] > 40


def test_line_dedup_keeps_first_occurrence(spark, odd):
    rng = random.Random(3)
    passage = "\n".join(prose(rng, 12) for _ in range(12))
    docs = [(i, "\n".join([prose(rng, 8) for _ in range(i % 4 + 1)] + ([passage] if i % 2 else []) + [prose(rng, 9)]))
            for i in range(20)] + [(50, None), (51, "a\nb")]
    docs += [(60, docs[3][1])]
    out = without_repeated_passages(table(spark, docs))
    assert out.columns == [*DOCS.replace(" long", "").replace(" string", "").split(", "), "removed_words"]
    got = {r.doc_id: r for r in out.collect()}
    texts = dict(docs)
    first = min(i for i in range(20) if i % 2)
    assert got[first].text == texts[first] and got[50].text is None and got[51].text == "a\nb"
    assert got[60].text == ""
    for i in range(20):
        if i % 2 == 0:
            assert got[i].text == texts[i]
        elif i != first:
            assert got[i].removed_words >= 96
            own = set(texts[i].split("\n")) - set(passage.split("\n"))
            assert own <= set(got[i].text.split("\n"))
    assert without_repeated_passages(odd).count() == len(ODD)
    assert without_repeated_passages(odd.limit(0)).count() == 0


def test_line_dedup_finds_passages_inside_longer_lines(spark):
    rng = random.Random(4)

    def sentences(n):
        return [prose(rng, 9) + "." for _ in range(n)]

    passage = sentences(8)
    notice = "All rights reserved. See the licence file for terms."
    texts = []
    for i in range(12):
        own = sentences(6)
        texts.append((own, " ".join(own[:3] + (passage if i % 3 == 0 else []) + own[3:]) + "\n" + notice))
    got = {r.doc_id: r for r in without_repeated_passages(table(spark, [(i, t) for i, (_, t) in enumerate(texts)])).collect()}
    for i, (own, text) in enumerate(texts):
        if i % 3 or i == 0:
            assert got[i].text == text and got[i].removed_words == 0
        else:
            assert got[i].removed_words >= 54
            assert all(x in got[i].text for x in own) and got[i].text.endswith(notice)
            assert sum(x in got[i].text for x in passage) <= 2


def test_line_dedup_matches_brute_force(spark):
    # Passages of one sentence, of parts of sentences and of a few words, in texts of one line.
    rng = random.Random(9)
    passages = [prose(rng, n).split() for n in (24, 25, 26, 30, 50, 55, 80)]
    docs = []
    for i in range(120):
        words = prose(rng, rng.randint(0, 60)).split()
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(passages)
            start = rng.randint(0, 10)
            words += passage[start if i % 2 else 0:] + prose(rng, rng.randint(1, 20)).split()
        docs.append((i, rng.choice([" ", "  "]).join(words)))
    docs += [(200, "again and " * 60), (None, docs[5][1] + " without id")]
    first, want = {}, {}
    for i, text in docs:
        words = text.split()
        gone = set()
        for at in range(len(words) - 24):
            place = first.setdefault(tuple(words[at:at + 25]), (i, at))
            if place[0] != i or at >= place[1] + 25:
                gone.update(range(at, at + 25))
        want[i] = [w for k, w in enumerate(words) if k not in gone]
    got = {r.doc_id: r for r in without_repeated_passages(table(spark, docs)).collect()}
    assert {i: r.text.split() for i, r in got.items()} == want
    assert all(r.removed_words == len(dict(docs)[i].split()) - len(want[i]) for i, r in got.items())
    assert sum(r.removed_words > 0 for r in got.values()) > 50


def test_line_dedup_counts_characters_of_unspaced_text(spark):
    # Made-up strings of random characters.
    rng = random.Random(10)

    def signs(n):
        return "".join(chr(rng.randint(0x4E00, 0x9FA0)) for _ in range(n))

    passage = signs(12) + "，" + signs(18) + "。"
    docs = [(i, signs(15) + "。" + passage + "Latin " + signs(9)) for i in range(3)] + [(3, signs(4) + passage[:24] + signs(4))]
    got = {r.doc_id: r for r in without_repeated_passages(table(spark, docs)).collect()}
    assert [got[i].removed_words for i in range(4)] == [0, 31, 31, 0]
    assert all(got[i].text == docs[i][1].replace(passage + "Latin ", "") for i in (1, 2))


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 16, 17, 1000, 65_537):
        p = permuted(np.arange(n), n, seed=5)
        assert sorted(p) == list(range(n))
        assert (permuted(np.arange(n)[::-1], n, seed=5)[::-1] == p).all()
    assert permuted(np.empty(0, int), 0, 1).size == 0


def test_shards_are_even_gapless_and_reproducible(spark, odd):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("x").alias("slot"))
    first = {r.doc_id: (r.shard, r.slot) for r in shard(rows, ["doc_id"], 16).collect()}
    again = {r.doc_id: (r.shard, r.slot) for r in shard(rows.repartition(5), ["doc_id"], 16).collect()}
    assert first == again
    by_shard = [sorted(slot for s, slot in first.values() if s == k) for k in range(16)]
    assert all(slots == list(range(len(slots))) for slots in by_shard)
    assert {len(slots) for slots in by_shard} == {62, 63}
    assert shard(odd, ["doc_id", "text"], 4).count() == len(ODD) and shard(odd.limit(0), ["doc_id"], 4).count() == 0


def test_scores_follow_the_target(spark, odd):
    rng = random.Random(4)
    wanted = [(i, "the cat sat on the mat and " + prose(rng, 3)) for i in range(0, 60)]
    others = [(i, "zzq xxw qqv " * rng.randint(2, 9)) for i in range(60, 200)]
    docs = table(spark, wanted + others).unionByName(odd.withColumn("doc_id", F.col("doc_id") + 1000))
    target = spark.range(0, 30).select(F.col("id").alias("doc_id"))
    got = lm_scoring.cross_entropy_difference(docs, target).collect()
    score = {r.doc_id: r.score for r in got if r.doc_id is not None}
    assert len(got) == 200 + len(ODD)
    assert max(score[i] for i in range(60)) < 0 < min(score[i] for i in range(60, 200))
    assert score[1002] == 0
    assert {r.score for r in lm_scoring.cross_entropy_difference(docs, target.limit(0)).collect()} == {0.0}
    assert lm_scoring.cross_entropy_difference(docs.limit(0), target).count() == 0


def test_losses_are_a_distribution():
    code = lm_scoring.codes("abcabd")
    loss = lm_scoring.losses(code, np.ones(len(code)), 1.0, 5.0).reshape(256, 256, 256)
    assert np.allclose(np.exp(-loss[[97, 10, 0], [98, 10, 0]]).sum(axis=1), 1, atol=1e-3)


def test_base_statistics_match_brute_force(spark, odd):
    rng = random.Random(5)
    docs = [(i, "".join(rng.choices(["a", "b ", " ", "\n", "#", "c\x0b", "é ", "\xa0", "|", "de "], k=rng.randint(0, 120))))
            for i in range(300)]

    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(words, words[1:], words[2:]))
        covered = {k for i, r in enumerate(runs) if runs.count(r) > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))

    got = quality_rules.rule_verdicts(table(spark, docs)).collect()
    assert all((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.text) for r in got)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in got)
    assert quality_rules.rule_verdicts(odd).where("kept").count() == 0
    assert quality_rules.rule_verdicts(odd.limit(0)).count() == 0


def test_rule_order_does_not_change_verdicts(spark):
    rules = quality_rules.default_rules()
    docs = read(spark, data_dir("sf0.001"), "documents")
    one, two = ({r.doc_id: r.kept for r in quality_rules.rule_verdicts(docs, x).select("doc_id", "kept").collect()}
                for x in (rules, rules[::-1]))
    assert one == two and 0 < sum(one.values()) < len(one)


def test_quality_on_held_out_labels(spark, odd):
    root = data_dir("sf0.1")
    labels = read(spark, root, "labels")
    docs = read(spark, root, "documents").join(labels.select("doc_id"), "doc_id", "left_semi")
    got = quality_scores(docs, labels).join(labels, "doc_id").where("held_out").select("quality", "predicted").collect()
    assert len(got) > 500 and np.mean([r.quality == r.predicted for r in got]) > 0.98
    for table_, known in ((odd, labels), (odd, labels.limit(0)), (odd.limit(0), labels)):
        scores = quality_scores(table_, known).collect()
        assert len(scores) == table_.count() and all(0 <= r.score <= 1 for r in scores)
    assert good_documents(odd, labels.limit(0)).columns == odd.columns


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tokens_match_tiktoken(spark, odd, ranks):
    rng = random.Random(6)
    known = tiktoken.Encoding("same", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    parts = ["a", "the", " ", "  ", "\n", "'s", "1", "é", "中", "😀", "<|endoftext|>", "ing", "=" * 9, " ", "."]
    docs = [(i, "".join(rng.choices(parts, k=rng.randint(0, 80)))) for i in range(300)] + [(900, "etaoin" * 200)]
    rows = table(spark, docs).unionByName(odd)
    got = byte_bpe.encoded(rows, ranks).withColumn("back", byte_bpe.decoder(spark, ranks)("ids")).collect()
    assert len(got) == len(docs) + len(ODD)
    for r in got:
        assert r.ids == known.encode_ordinary(r.text or "") and bytes(r.back) == bytes(r.decoded) == (r.text or "").encode()
    assert byte_bpe.encoded(odd.limit(0), ranks).count() == 0


def test_chats_come_back_from_their_tokens(spark):
    # Made-up turns full of marks and near-marks.
    rng = random.Random(7)
    parts = ["<|", "<\\|", "<\\\\|", "|>", "<|end|>", "</s>[INST]", " ", "\n", "é", "😀", "text", "<|endoftext|>"]
    turns = [(c, t, rng.choice(["user", "assistant", "<|text|>", None]),
              rng.choice([None, "".join(rng.choices(parts, k=rng.randint(0, 15)))])) for c in range(80) for t in range(rng.randint(1, 6))]
    turns += [(None, 0, "assistant", "without id"), (3, None, "user", "without turn"), (3, 0, "user", "again"), (3, 0, "user", "again")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, ids string")
    with open(path, encoding="utf-8") as f:
        tokenizer = chat_format.load_tokenizer(f.read())
    for r in chat_format.formatted(rows, path).collect():
        key = lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
        want = [(t[2] or "", t[3] or "") for t in sorted((t for t in turns if t[0] == r.conv_id), key=key)]
        assert chat_format.parse(r.formatted) == want and r.n_turns == len(want)
        learnt = chat_format.learnt_texts(np.array(r.ids), np.array(r.mask), tokenizer)
        assert learnt == [text for role, text in want if role == "assistant" and text]
    assert chat_format.formatted(rows.limit(0), path).count() == 0


def test_checked_spans_match_plain_patterns(spark, odd):
    # Made-up fragments that look like personal data.
    rng = random.Random(8)
    parts = ["a.b", "@", "x-y", ".", "com", " ", "1.2.3.4", "256", "4111 1111 1111 1111", "4111111111111111", "+1 (55) 123-4567",
             "-", "+", "7", "é", "%", "_", 'token = "' + "0af9" * 10 + '"', "\n"]
    docs = [(i, "".join(rng.choices(parts, k=rng.randint(0, 25)))) for i in range(500)]

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def expected(text):
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                        "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                    yield kind, m.start(), m.end()

    texts = dict(docs)
    found = personal_data.personal_data(table(spark, docs)).collect()
    assert len(found) == len(docs)
    for r in found:
        base = [tuple(s) for s in r.base]
        assert base == list(expected(texts[r.doc_id]))
        assert [tuple(s) for s in r.spans][:len(base)] == base
    assert all(not r.spans for r in personal_data.personal_data(odd).collect())
    assert personal_data.personal_data(odd.limit(0)).count() == 0


def test_cards_beside_other_digits_are_found(spark):
    # Made-up numbers and addresses.
    rng = random.Random(11)

    def card():
        body = "4" + "".join(rng.choices("0123456789", k=14))
        total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(body))
        return body + str(-total % 10)

    docs, want = [], {}
    for i in range(600):
        a, b = card(), card()
        wrong = b[:-1] + str((int(b[-1]) + 1) % 10)
        text, inner = [(f"paid {a} {b} today", [a, b]), (f"paid {a} today", []), (f"no {wrong} here", []),
                       (f"write to ann{i} (at) host.org now", [f"ann{i} (at) host.org"]), (f"write to ann{i}@host.org", []),
                       (f"see ann{i} @ host", [])][i % 6]
        docs.append((i, text))
        want[i] = inner
    for r in personal_data.personal_data(table(spark, docs)).collect():
        assert [docs[r.doc_id][1][s.start:s.stop] for s in r.spans[len(r.base):]] == want[r.doc_id]


def test_spans_of_texts_with_many_matches(spark):
    # A made-up server log; lengths on both sides of a block of matches.
    for n in (31, 32, 33, 3000):
        text = "".join(f"{i % 7 * 'x'} 10.0.{i % 256}.{i % 199}\n" for i in range(n))
        [found] = personal_data.candidates(table(spark, [(1, text)])).select("base").collect()
        assert [(s.start, s.stop) for s in found.base if s.kind == "ip"] == [
            m.span() for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text)]


def test_threshold_uses_all_spans_not_learnt_from(spark):
    spans = spark.range(5000).select("id", (F.col("id") % 5 == 0).alias("known"), ((F.col("id") * 7 % 5000) / 5000).alias("draw"))
    learn, judge = ({r.id for r in part.collect()} for part in personal_data.parted(spans, 100))
    assert len(learn) == 100 and judge == {i for i in range(5000) if i % 5} - learn


def test_encoding_holds_few_texts_of_a_batch_at_a_time():
    import tracemalloc

    import pyarrow as pa

    from backroom.llm.byte_bpe import Vocabulary, encode_batches

    vocabulary = Vocabulary({bytes([b]): b for b in range(256)} | {b"a" * 2**i: 255 + i for i in range(1, 8)})
    texts = pa.array([" ".join(["a" * 200] * 10)] * 10_000)
    tracemalloc.start()
    n = sum(len(part) for part in encode_batches(vocabulary, [texts]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 10_000 and peak < texts.nbytes / 2
