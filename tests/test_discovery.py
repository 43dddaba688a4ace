"""Undeclared foreign keys, duplicate people and readmission alerts, against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck, spark_rows, sql_rows
from wardline.plans import admissions, discovery, identities
from wardline.sources.schema import FOREIGN_KEYS
from wardline.sources.tables import Tables
from wardline.streaming import alerts


def test_included_columns_equal_all_comparisons(spark):
    rng = random.Random(3)
    schema = "n int, amount decimal(9,2), word string, day date, many array<int>, none string"
    frames, columns = {}, {}
    for name in "abc":
        some = lambda value: None if rng.random() < 0.1 else value
        rows = [
            (some(rng.randrange(6)), some(Decimal(rng.randrange(5))), some(rng.choice(["x", "x ", "y", "Y", "1", "2"])), some(dt.date(2020, 1, rng.randint(1, 4))), [1], None)
            for _ in range(rng.randint(5, 60))
        ]
        frames[name] = spark.createDataFrame(rows, schema).withColumn("word", F.rtrim("word"))
        for i, (c, kind) in enumerate([("n", "number"), ("amount", "number"), ("word", "text"), ("day", "date")]):
            columns[name, c] = kind, Counter(r[i].rstrip() if kind == "text" else r[i] for r in rows if r[i] is not None)
    for most in (0, 20):
        want = set()
        for child, (kind, held) in columns.items():
            for parent, (other, there) in columns.items():
                missing = sum(n for v, n in held.items() if v not in there)
                if child != parent and kind == other and held and there and missing * 100 <= most * held.total():
                    want.add((*child, *parent, held.total(), missing, max(there.values()) == 1))
        assert {tuple(r) for r in discovery.included_columns(frames, most).collect()} == want


def test_declared_foreign_keys_are_discovered(spark):
    found = {tuple(r)[:4] for r in discovery.inclusion_dependencies(spark, data_dir("sf0.001"), max_missing_percent=50).collect()}
    for fk in FOREIGN_KEYS:
        for child, parent in zip(fk.child_columns, fk.parent_columns):
            assert (fk.child, child, fk.parent, parent) in found
    with pytest.raises(ValueError):
        discovery.included_columns({}, 100)


def close(a, b):
    """Whether two names are at most one inserted, deleted or replaced character apart."""
    cuts = lambda s: {(i, s[:i] + s[i + 1 :]) for i in range(len(s))}
    if len(a) == len(b):
        return a == b or bool(cuts(a) & cuts(b))
    short, long = sorted((a, b), key=len)
    return short in {s for _, s in cuts(long)}


def test_duplicate_people_equal_all_comparisons(spark):
    # Made-up people and typing errors.
    rng = random.Random(5)
    firsts, lasts = ["Ann", "Anna", " ANNE ", "Bob", "Rob", "Bo", "O", "Zoé", None, ""], ["Lee", "Leigh", "Lea", "Ale", "Li", None, "Smith", "Smiht"]
    dates, posts = ["01/01/1900", "1/1/1900", "02/03/1980", "02/30/1980", None], ["M5V 1A1", "m5v1a1", "K1A 0B1", "", None]
    person = lambda i: (i, rng.choice(firsts), rng.choice(lasts), rng.choice(dates), rng.choice(posts) if rng.random() < 0.3 else f"P{i % 40}")
    rows = {"person": [person(i) for i in range(150)], "registration": [person(i) for i in range(90)]}
    frames = {n: spark.createDataFrame(r, f"{n}_id long, first_name string, last_name string, date_of_birth string, postal_code string") for n, r in rows.items()}

    born = {"01/01/1900": 1, "1/1/1900": 1, "02/03/1980": 2}
    records = [
        (n, i, (f or "").strip().lower(), (s or "").strip().lower(), born.get(d), (p or "").replace(" ", "").upper())
        for n, held in rows.items()
        for i, f, s, d, p in held
    ]
    group = {r[:2]: {r[:2]} for r in records}
    for a in records:
        for b in records:
            shared = a[4] and a[4] == b[4] or a[5] and a[5] == b[5]
            if a[2] and a[3] and b[2] and b[3] and shared and close(a[2], b[2]) and close(a[3], b[3]) and group[a[:2]] is not group[b[:2]]:
                both = group[a[:2]] | group[b[:2]]
                group |= dict.fromkeys(both, both)
    smallest = lambda members, source: min((i for n, i in members if n == source), default=None)
    want = {(*r, smallest(g, "person"), smallest(g, "registration"), len(g)) for r, g in group.items() if len(g) > 1}
    assert {tuple(r) for r in identities.duplicate_people(spark, Tables(spark, frames=frames)).collect()} == want


def test_names_meet_at_few_places(spark):
    # A made-up common name with all its misspellings by one letter, and a few other names.
    common = "amidaran"
    wrong = {common[:i] + c + common[i + 1 :] for i in range(len(common)) for c in "bcefgh"}
    names = [common, *sorted(wrong), "o", "bo", "bob", "zoé", "zoe"]
    rows = identities.meeting_names(spark.createDataFrame([(n,) for n in names * 2], "name string")).collect()
    places = defaultdict(set)
    for name, meet in rows:
        places[name].add(meet)
    assert all(places[a] & places[b] for a in names for b in names if close(a, b))
    assert places[common] == {common}
    assert len(rows) < 5 * len(names)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_sql(spark, folder, scratch):
    path = data_dir(folder)
    got = alerts.readmission_alerts_stream(spark, path, out_dir=scratch)
    assert spark_rows(got) == sql_rows(duck(path), alerts.READMISSION_ALERTS_SQL)
    assert spark_rows(got.drop("alerted_at")) == spark_rows(admissions.readmissions_within_days(spark, path))


def test_alerts_do_not_depend_on_batches(spark, scratch):
    rng = random.Random(7)
    schema = "patient_id long, admission_date date, priority string, hospital_name string, recorded_at timestamp"
    start = dt.date(2020, 1, 1)
    rows = [
        (rng.randrange(3), start + dt.timedelta(rng.randrange(120)), None, None, dt.datetime(2020, 1, 1) + dt.timedelta(hours=rng.randrange(5000)))
        for _ in range(60)
    ]
    known = defaultdict(dict)
    for p, day, _, _, at in rows:
        known[p][day] = min(at, known[p].get(day, at))
    want = set()
    for p, days in known.items():
        for day in days:
            before = [d for d in days if 1 <= (day - d).days <= 10]
            if before:
                want.add((p, day, max(before), (day - max(before)).days, max(days[day], min(days[d] for d in before))))
    for size in (60, 25):
        feed, out = f"{scratch}/feed-{size}", f"{scratch}/out-{size}"
        rng.shuffle(rows)
        for at in range(0, len(rows), size):  # the job is started again for every delivery
            spark.createDataFrame(rows[at : at + size], schema).coalesce(1).write.mode("append").parquet(feed)
            got = alerts.readmission_alerts_stream(spark, feed, days=10, feed_dir=feed, out_dir=out)
        assert {tuple(r) for r in got.collect()} == want


def test_alerts_keep_one_state_entry_for_many_patients(spark, scratch):
    # Made-up admissions: every patient is back after 5 days.
    day = "date_add(DATE'2020-01-01', CAST(id % 2 * 5 AS int)) AS admission_date"
    rows = spark.range(20_000).selectExpr("id div 2 AS patient_id", day, "'' AS priority", "'' AS hospital_name", "TIMESTAMP'2020-02-01' AS recorded_at")
    rows.write.parquet(f"{scratch}/feed")
    got = alerts.readmission_alerts_stream(spark, f"{scratch}/feed", feed_dir=f"{scratch}/feed", out_dir=f"{scratch}/out")
    assert got.filter("gap_days = 5").count() == got.count() == 10_000
    state = spark.read.format("statestore").load(f"{scratch}/out/checkpoint")
    assert state.count() <= alerts.STATE_GROUPS
