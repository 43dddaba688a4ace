"""Secret scans, source audits and hard negatives against brute force, on small tables with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import divergence, negatives, secrets

HEX = "0123456789abcdef"


def made_up_texts():
    """Null, empty, very long and ordinary texts; every key and password in them is made up for the test."""
    rng = random.Random(11)
    run = lambda n, of=HEX: "".join(rng.choice(of) for _ in range(n))
    texts = [None, "", "é" * 5, "word " * 700_000 + "AKIA" + "Z" * 16, f"toKEN = '{run(40)}'", "token=token=abcdefghijkl", "secret: token= abcdefghijkl"]
    texts += ["api-key: abcdefghijklmnop", "apikey:abcdefghijklmnop", "API_KEY := 'x'", "漢字 passwd:" + run(12), "AKIA" + "Q" * 13, "Key toKen=abcdefghijklmnop"]
    texts += [f"ghp_{run(36)} xoxb-{run(12)}", "-----BEGIN RSA PRIVATE KEY-----", "https://user:pass99@host/", "AK", "IA" + "7" * 20, run(16), run(15)]
    pieces = ["token", "SECRET", "password", '"', "'", " ", "=", ":", "AKIA", "Q7", "0af3", "é", "-", "\n"]
    return texts + ["".join(rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(800)] + texts[:8]


def test_secrets_equal_a_plain_scan(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit("clash"))
    rules = secrets.GENERAL_RULES + secrets.ISSUER_RULES
    want = {}
    for i, text in enumerate(texts):
        found = [
            (m.start(), k, m.end())
            for k, r in enumerate(rules)
            for m in re.finditer(r.pattern, text or "", re.ASCII)
            if len(m[r.group]) >= r.least
        ]
        want[i] = [(rules[k].kind, a, b) for a, k, b in sorted(found)]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert got == want
    assert {kind for spans in want.values() for kind, _, _ in spans} >= {"assign", "access", "hex", "github", "slack", "private_key", "url_password"}


@pytest.mark.parametrize(
    "pattern, query",
    [
        ("abcd", {(b"abc", b"bcd")}),
        ("(?i:AB)(c|D)e?", {(b"abc",), (b"abd",)}),
        ("x(foo|[a-z]+bar)y", {(b"foo",), (b"bar",)}),
        ("(abc)+d", {(b"abc",)}),
        ("(abc)*[0-9]+", {()}),
        ("(?=abc)...", {()}),
        ("ab[^c]cde", {(b"cde",)}),
    ],
)
def test_expressions_become_trigram_queries(pattern, query):
    assert secrets.trigram_query(pattern) == {frozenset(every) for every in query}


def audited(rows, min_docs, top):
    """The audit written out over all terms of all pairs."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        docs[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    apart = lambda p, q: (p - q) ** 2 // q
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        whole, each = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s, own in each.items():
            pairs = [(-sum(apart(own[t], other[t]) for t in kept), o.encode(), o) for o, other in each.items() if o != s]
            terms = [(-apart(own[t], whole[t]), t.encode(), t) for t in kept if sources[s][t] and own[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(sorted(items), 1)]
    return sorted(out)


@pytest.mark.parametrize("vocabulary", [divergence.VOCABULARY, 20])
def test_source_audit_equals_all_pairs(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(divergence.term_counts, "__defaults__", (divergence.MIN_DOCS, vocabulary))
    monkeypatch.setattr(divergence, "BLOCK", 40)
    rng = random.Random(2)
    terms = ["The", "the", "Été", "été", "漢字", "𝔘x", "a1b", "under_score", "it's"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [
        (rng.choice(["en", "en", "fr", None, "x y"]), rng.choice(["s1", "s1", "s1", "s2", "", None, "é"]), " ".join(rng.choice(terms) for _ in range(rng.randrange(12))))
        for _ in range(150)
    ]
    rows += [("en", "void", None), ("en", "void", ""), ("de", "only", "Haus"), ("de", "other", "Hof"), ("it", "s1", "solo"), ("en", "long", "the end " * 50_000)] + rows[:9]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumns({"term": F.lit(1), "count": F.lit("clash")})
    got = sorted(tuple(r) for r in divergence.source_divergence(docs, top_terms=7).collect())
    assert got == audited(rows, divergence.MIN_DOCS, 7)


def mined(rows):
    """Hard negatives from the full score matrix; the anchors are every fifth id."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.array([[math.floor(256 * x) for x in r[1]] for r in rows], dtype=object)
    out = []
    for k in np.flatnonzero(ids % 5 == 0):
        score = whole @ whole[k]
        order = sorted(range(len(rows)), key=lambda j: (-score[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[k] and j != k][:5]:
            near = [j for j in order if labels[j] != labels[k] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            out += [(ids[k], ids[p], n, ids[j], score[p], score[j]) for n, j in enumerate(near[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("size, reach", [(11, 1.0), (64, 0.5), (3, 9000.0)])
def test_hard_negatives_equal_the_full_matrix(spark, monkeypatch, size, reach):
    monkeypatch.setattr(negatives, "ANCHOR_PART", 20)
    monkeypatch.setattr(negatives, "ROW_PART", 50)
    rng = np.random.default_rng(size)
    base = rng.uniform(-reach, reach, (12, size))
    rows = [(i, [float(x) for x in base[i % 12] + reach * rng.normal(0, 0.05, size) * (i % 3)], int(rng.integers(3))) for i in range(240)]
    odd = [(1000, None, 1), (1005, [1.0] * size, None), (1010, [math.nan] * size, 1), (1015, [math.inf] * size, 1), (1020, [None] * size, 1), (None, [1.0] * size, 1)]
    table = spark.createDataFrame(rows + odd + rows[:7], "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("clash"))
    got = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in got.collect()) == mined(rows)


def test_empty_tables_give_empty_results(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(vectors, F.col("vec_id") % 5 == 0).count() == 0
