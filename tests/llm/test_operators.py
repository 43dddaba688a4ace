"""Corpus operators against brute force and exact round trips, on small rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from wardline.llm import chat, decontaminate, mixing, quality, scoring, simhash, toxicity, vectors
from wardline.operators import components

DOCS = "doc_id long, text string"
# Made-up texts: null, empty, blank, very long, repeated and ordinary ones.
TEXTS = [None, "", " \n ", "word " * 30_000, "One two three four five six.", "One two three four five six.", "É ü ñ 漢字\x0bx"]


def table(spark, texts=TEXTS):
    return spark.createDataFrame(list(enumerate(texts)), DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_no_links_give_no_components(spark):
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_close_fingerprints_are_all_found(spark):
    rng = random.Random(3)
    marks = [rng.getrandbits(63) for _ in range(40)]
    marks += [m ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for m in marks]
    for radius in (1, 2, 3):
        want = {(a, b) for a in marks for b in marks if a < b and (a ^ b).bit_count() <= radius}
        pairs = simhash.close_pairs(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), min(radius, 2))
        got = {(r.a, r.b) for r in pairs.collect()}
        assert got == {p for p in want if (p[0] ^ p[1]).bit_count() <= min(radius, 2)}


def test_blank_texts_share_fingerprint_zero(spark):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(table(spark)).collect()}
    assert got[0] == got[1] == got[2] == (0, 0)
    assert got[4] == got[5] and len(got) == len(TEXTS)


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 24))
    rows = np.concatenate([base, base[:30] + 0.2 * rng.standard_normal((30, 24)), base[:5], base[:5] * 3])
    odd = [None, [0.0] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [None] * 24, [1.0, 2.0]]
    held = [*map(lambda r: [float(x) for x in r], rows), *odd]
    got = vectors.vector_groups(spark.createDataFrame(list(enumerate(held)), "vec_id long, embedding array<double>")).collect()
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    assert {r.vec_id: r.n_links for r in got} == {i: int(n) for i, n in enumerate(near.sum(1))} | {
        len(rows) + k: 0 for k in range(len(odd))
    }


def test_equal_vectors_and_visitors_are_compared_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART_VECTORS", 50)
    placed = spark.range(1000).selectExpr("0L AS block", "0L AS cell", "id < 300 AS home", "id AS vec_id", "CAST('' AS binary) AS held")
    pairs = vectors.in_parts(placed)
    groups = pairs.groupBy("part", "visiting").agg(F.sum(F.size("mine") + F.size("others")).alias("count")).collect()
    assert len(groups) == 20 * 21 // 2 and max(r["count"] for r in groups) < 200
    # every vector is held in one part only, however many parts that is compared with
    assert pairs.filter("part = visiting").agg(F.sum(F.size("mine"))).first()[0] == 1000
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(300)], "vec_id long, embedding array<double>")
    assert {(r.n_links, r.component_id) for r in vectors.vector_groups(same).collect()} == {(299, 0)}


def test_vectors_of_many_cells_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART_VECTORS", 40)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    rows = (centres[rng.integers(0, 12, 500)] + 0.3 * rng.standard_normal((500, 16))).astype(np.float32)
    rows[rng.integers(0, 500, 60)] = rows[0]
    held = [(i, [float(x) for x in row]) for i, row in enumerate(rows)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.vector_groups(spark.createDataFrame(held, "vec_id long, embedding array<float>")).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    low = np.arange(500)
    while (low != (new := np.where(near, low, 500).min(1))).any():
        low = new
    assert got == {i: (int(near[i].sum()) - 1, int(low[i])) for i in range(500)}


def test_conversations_read_back(spark):
    # Made-up turns that look like the template's own marks.
    turns = [(1, 0, "user", "a\\</turn>b"), (1, 1, "user", "<turn user>\\"), (1, 2, "assistant", "<turn+>x"), (1, 3, None, None)]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = formatted.select(chat.read_turns(formatted.formatted).alias("turns")).first().turns
    assert [(t.role, t.text) for t in read] == [(r or "", t or "") for _, _, r, t in turns]
    assert chat.conversation_digests(formatted).first().loss_chars == len("<turn+>x")


def test_leaks_are_found_when_reordered(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = [f"Noise. {item.upper()}! noise", "x zeta eta theta iota kappa y alpha beta gamma delta epsilon z", "alpha beta gamma", None, ""]
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.coverage, r.tiles) for r in decontaminate.benchmark_leaks(table(spark, docs), items).collect()}
    assert got == {(0, 1, 1.0, 1), (1, 1, 1.0, 2)}


def test_mix_meets_its_targets(spark):
    rows = [(i, ["a", "b", "c", None][i % 4], 1 + i % 7, 1.0 + i % 2) for i in range(4000)] + [(-1, "a", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, weight double")
    got = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(got) == len(rows) and all(r.taken <= 2 * r["size"] for r in got)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 4


def test_scores_count_words_exactly(spark):
    texts = TEXTS + ["one two", "one new"]
    docs = table(spark, texts).selectExpr("*", "doc_id < 8 AS learn")
    tokens = [[*words(t), "\n"] for t in texts]
    seen = Counter(w for t in tokens[:8] for w in t)
    floor = math.log10(sum(seen.values()) + 0.5 * (len(seen) + 1))
    for r in scoring.score_documents(docs).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in seen for w in own))
        assert r.base_score == pytest.approx(sum(math.log10(seen[w] + 0.5) - floor for w in own))
        assert r.score < 0


def test_scores_depend_on_the_order_of_words(spark):
    texts = ["red fox sees blue owl"] * 50 + ["blue fox sees red owl", "owl blue sees fox red"]
    got = {r.doc_id: r for r in scoring.score_documents(table(spark, texts).selectExpr("*", "doc_id < 50 AS learn")).collect()}
    assert got[0].base_score == pytest.approx(got[50].base_score) == pytest.approx(got[51].base_score)
    assert got[0].score > got[50].score + 1 and got[0].score > got[51].score + 1


def test_bytes_are_priced_by_the_weighted_context_tree(spark):
    def estimate(bits):
        return scoring.log_estimate(np.array([bits.count(0)]), np.array([bits.count(1)]))[0]

    def weighted(seen, depth=0):
        if depth == scoring.DEPTH:
            return estimate([b for _, b in seen])
        longer = {c[depth] for c, _ in seen}
        return np.logaddexp(estimate([b for _, b in seen]), sum(weighted([s for s in seen if s[0][depth] == c], depth + 1) for c in longer)) - math.log(2)

    def decisions(text):
        data = bytes(scoring.DEPTH) + " ".join([*words(text), "\n"]).encode()
        for i in range(scoring.DEPTH, len(data)):
            for k in range(8):
                yield (1 << k) | (data[i] >> (8 - k)), data[i - scoring.DEPTH : i][::-1], data[i] >> (7 - k) & 1

    texts = ["abab ab abba", "ab ba ab", "ba abab"]
    seen = {}
    for text in texts[:2]:
        for node, context, bit in decisions(text):
            seen.setdefault(node, []).append((context, bit))
    want = 0
    for node, context, bit in decisions(texts[2]):
        held = seen.get(node, [])
        want += weighted([*held, (context, bit)]) - weighted(held)
    got = {r.doc_id: r.score for r in scoring.score_documents(table(spark, texts).selectExpr("*", "doc_id < 2 AS learn")).collect()}
    assert got[2] == pytest.approx(want / math.log(10))


def test_classifiers_learn_and_take_any_text(spark):
    rng = random.Random(1)
    prose = lambda: " ".join(rng.choice(["red", "green", "blue", "grey", "pink"]) for _ in range(rng.randint(6, 60)))
    # Made-up insult and junk.
    rude = spark.createDataFrame([(prose() + " nitwit" * (i % 2), i % 2) for i in range(200)], "text string, toxic int")
    got = [r.score for r in toxicity.score_toxicity(table(spark, [prose() + " nitwit", prose(), *TEXTS]), toxicity.fit_toxicity(rude)).orderBy("doc_id").collect()]
    assert got[0] > 0.5 > got[1] and all(0 <= s <= 1 for s in got)
    junk = spark.createDataFrame([(prose() if i % 2 else "$$$ ### " * rng.randint(3, 30), i % 2) for i in range(200)], "text string, quality int")
    got = [r.score for r in quality.score_quality(table(spark, [prose(), "### $$$ " * 9, *TEXTS]), quality.fit_quality(junk)).orderBy("doc_id").collect()]
    assert got[0] > 0.5 > got[1] and all(0 <= s <= 1 for s in got)


def test_training_draws_null_texts_and_copies_one_by_one(spark, monkeypatch):
    drawn = []
    monkeypatch.setattr(quality, "train", lambda texts, good: drawn.append(texts.to_pylist()))
    rows = [(i, [None, "the same text", f"text {i}"][i % 3], i % 2) for i in range(3000)]
    quality.fit_quality(spark.createDataFrame(rows, "doc_id long, text string, quality int"), 300)
    assert 200 < len(drawn[0]) < 400
    assert 50 < drawn[0].count(None) < 150 and 50 < drawn[0].count("the same text") < 150


@pytest.mark.parametrize("run", [simhash.simhash_groups, lambda d: scoring.score_documents(d.selectExpr("*", "true AS learn"))])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], DOCS)).count() == 0
