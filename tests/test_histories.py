"""Admission histories, standard disease names and care patterns, against DuckDB and hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.conftest import data_dir, duck, spark_rows, sql_rows
from tests.test_linked_loads import tables
from wardline.plans import care_patterns, disease_names, merges

DAY = dt.date(2020, 3, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (merges.admission_history, merges.ADMISSION_HISTORY_SQL),
        (disease_names.standard_disease_names, disease_names.STANDARD_DISEASE_NAMES_SQL),
        (care_patterns.comorbid_disease_pairs, care_patterns.COMORBID_DISEASE_PAIRS_SQL),
        (care_patterns.treatment_wait_by_disease, care_patterns.TREATMENT_WAIT_BY_DISEASE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_job_matches_sql(spark, job, sql, folder, scratch):
    path = data_dir(folder)
    stored = {"out_dir": scratch} if job.__module__ != care_patterns.__name__ else {}
    assert spark_rows(job(spark, path, **stored)) == sql_rows(duck(path), sql)


def at(hour):
    return dt.datetime(2020, 3, 1, hour)


def test_history_is_the_same_in_any_split_and_order(spark, scratch):
    # Made-up reports of one admission; the row of 2:00 parts two equal ones.
    rows = [(1, DAY, "urgent", "H ", at(1)), (1, DAY, None, "H", at(2)), (1, DAY, "urgent", "H", at(3)), (1, DAY, "urgent", "H", at(4))]
    rows += [(1, DAY, "standard", "H", at(2)), (1, DAY, "standard", "B", at(2)), (2, DAY, "urgent", None, at(5))]
    want = [("urgent", "H", at(1), at(2)), ("standard", "B", at(2), at(3)), ("urgent", "H", at(3), None), ("urgent", None, at(5), None)]
    schema = "patient_id long, admission_date date, priority string, hospital_name string, recorded_at timestamp"
    for seed in range(3):
        shuffled = rows + rows[:2]  # two reports are delivered twice
        random.Random(seed).shuffle(shuffled)
        feed, out = f"{scratch}/feed-{seed}", f"{scratch}/out-{seed}"
        for start in range(0, len(shuffled), 3):
            spark.createDataFrame(shuffled[start : start + 3], schema).coalesce(1).write.mode("append").parquet(feed)
            history = merges.admission_history(spark, feed, feed_dir=feed, out_dir=out, files_per_batch=1)
        got = history.orderBy("patient_id", "valid_from").drop("patient_id", "admission_date").collect()
        assert [tuple(r) for r in got] == want


def test_open_versions_are_the_current_admissions(spark, scratch):
    path = data_dir("sf0.001")
    history = merges.admission_history(spark, path, out_dir=f"{scratch}/history").filter("valid_to IS NULL")
    current = merges.upsert_admissions(spark, path, out_dir=f"{scratch}/current")
    columns = ["patient_id", "admission_date", "priority", "hospital_name"]
    assert spark_rows(history.select(*columns)) == spark_rows(current.select(*columns))


def test_damaged_names_are_repaired_where_one_name_fits(spark, scratch):
    # Spellings damaged on purpose: � stands for one lost character.
    texts = {
        "Flu": "flu", "flu": "flu", " flu": "flu", "FLU ": "flu", "Ébola": "Ébola", "�bola": "Ébola", "�BOL� ": "Ébola",
        "cat": "cat", "cut": "cut", "c�t": "c�t", "��": "��", "100%": "100%", "10�%": "100%", "a_b": "a_b",
        "a_�": "a_b", "axc": "axc", "����": "100%", "": "",
    }
    rows = [{"patient_id": i, "physician_id": 1, "disease": d} for i, d in enumerate([*texts, None])]
    t = tables(spark, diagnosis=rows)
    names = disease_names.standard_disease_names(spark, t, out_dir=scratch)
    assert {r.disease: r.standard_name for r in names.collect()} == texts
    rewritten = spark.read.parquet(f"{scratch}/diagnosis")
    assert rewritten.count() == len(rows)
    again = disease_names.disease_names(rewritten)
    assert again.filter("disease <> standard_name").isEmpty()


def test_a_patient_with_many_diseases_counts_once_a_pair(spark):
    many = [f"d{i:03}" for i in range(400)]
    sick = [(1, d) for d in many] + [(2, "d000"), (2, "d001 "), (2, "d001"), (3, "d000"), (4, None)]
    t = tables(spark, diagnosis=[{"patient_id": p, "physician_id": 1, "disease": d} for p, d in sick])
    got = {(r.disease_a, r.disease_b): tuple(r)[2:] for r in care_patterns.comorbid_disease_pairs(spark, t).collect()}
    assert len(got) == 400 * 399 // 2
    assert got["d000", "d001"] == (2, 3, 2, 1.0) and got["d001", "d002"] == (1, 2, 1, 1.5)


def test_waits_start_at_the_first_diagnosis(spark):
    day = lambda n: DAY + dt.timedelta(n)
    seen = [(1, 0), (1, 9), (1, None), (2, 0), (3, 0), (4, None)]
    given = [(1, -5), (1, 3), (1, 4), (1, None), (2, 0), (2, 0), (4, 0)]
    t = tables(
        spark,
        diagnosis=[{"patient_id": p, "physician_id": 1, "disease": None, "diagnosis_date": None if n is None else day(n)} for p, n in seen],
        prescription=[{"patient_id": p, "physician_id": 1, "drug_code": "D", "prescription_date": None if n is None else day(n)} for p, n in given],
    )
    assert [tuple(r) for r in care_patterns.treatment_wait_by_disease(spark, t).collect()] == [(None, 3, 2, 0, 3)]
