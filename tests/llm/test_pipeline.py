"""Every stage of the corpus pipeline on small tables with odd rows and clashing columns."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo") for b in ("den", "fal", "gor", "hum", "lit", "mar", "nos", "pel")]
ITEM = "the heron counts seven silver bells before the tide turns and the lamps go out again"
LINE = "This made-up notice stands at the foot of several pages, word for word."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents, benchmark items and labels; ``nitwit`` marks the toxic ones."""
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(8)
    prose = lambda n=60: " ".join(rng.choice(WORDS) for _ in range(n))
    texts = {i: prose() + (" nitwit" * 3 if i % 4 == 0 else "") for i in range(400)}
    near = prose(300)
    texts |= {1001: f"{prose()}\n{LINE}", 1002: f"{prose()}\n{LINE}", 1003: near, 1004: near, 1005: f"{prose()} {ITEM} {prose()}"}
    texts |= {1006: None, 1007: "", 1008: prose(40_000), 1009: prose() + " nitwit" * 4}
    rows = [(i, t, "en", None if i == 1001 else f"s{i % 3}", len(t or ""), "a", "b") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, removed string, uses string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs


def test_stages_take_effect_and_keep_clean_documents(spark, corpus):
    folder, docs = corpus
    stages, ids = dict(pipeline.STAGES), lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    every = ids(docs)
    left = {name: stage(spark, docs, folder) for name, stage in stages.items()}
    for name, kept in left.items():
        assert kept.columns == [c for c in docs.columns if name != "mixing" or c != "uses"] + ["uses"] * (name == "mixing")
    assert every - ids(left["toxicity"]) == {i for i in range(0, 400, 4)} | {1009}
    texts = {r.doc_id: r.text for r in left["line dedup"].collect()}
    assert LINE in texts[1001] and LINE not in texts[1002] and every - set(texts) == {1004}
    assert every - ids(left["near-duplicates"]) == {1004, 1007}
    assert every - ids(left["decontamination"]) == {1005}
    assert ids(left["mixing"]) <= every - {1006, 1007}


def test_stages_take_empty_tables(spark, corpus):
    folder, docs = corpus
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
