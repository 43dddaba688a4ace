"""Timelines against DuckDB, and releases against counting level by level."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck, spark_rows, sql_rows
from tests.test_linked_loads import tables
from wardline.plans import patient_records as records


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timelines_match_sql(spark, folder):
    path = data_dir(folder)
    text = F.transform("events", lambda e: F.array(*[e[c].cast("string") for c in records.EVENT]))
    got = records.patient_timeline(spark, path).withColumn("events", text)
    assert spark_rows(got) == sql_rows(duck(path), records.PATIENT_TIMELINE_SQL)


def test_every_shown_combination_is_shared(spark, scratch):
    # Made-up people.
    rng = random.Random(4)
    people = [(i, rng.choice(["F", "f ", "M", None]), rng.choice(["1980", "1981", "1995", None]), rng.choice(["Ayr", " ayr", "Erin", "Hull", None])) for i in range(120)]
    t = tables(
        spark,
        patient=[{"patient_id": i} for i in range(130)],
        person=[{"person_id": i, "gender": g, "date_of_birth": y and f"01/02/{y}", "city": c} for i, g, y, c in people],
        diagnosis=[{"patient_id": 5, "physician_id": 1, "disease": d} for d in ("Flu ", "flu", None, "Asthma")],
    )
    plain = lambda x: x and x.strip().lower()
    left = [(i, plain(g), y and int(y), plain(c)) for i, g, y, c in people]
    decade = lambda y: y and y // 10 * 10
    want = {}
    for level, shown in enumerate([lambda g, y, c: (g, y, c), lambda g, y, c: (g, decade(y), c), lambda g, y, c: (g, decade(y), None)], 1):
        shared = Counter(shown(*p[1:]) for p in left)
        want |= {p[0]: (level, *shown(*p[1:])) for p in left if shared[shown(*p[1:])] >= 6}
        left = [p for p in left if p[0] not in want]
    released = records.research_release(spark, t, k=6, out_dir=scratch)
    key = {r.release_id: r.patient_id for r in spark.read.parquet(f"{scratch}/key").collect()}
    rows = released.collect()
    assert {key[r.release_id]: tuple(r)[1:5] for r in rows} == want and len(rows) == len(want) == len(key)
    assert {w[0] for w in want.values()} == {1, 2, 3}
    assert all(r.diseases == (["asthma", "flu"] if key[r.release_id] == 5 else []) for r in rows)
