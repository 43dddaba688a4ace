"""Stays, staffing, outbreaks and drug code repairs, against DuckDB and hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.conftest import data_dir, duck, spark_rows, sql_rows
from tests.test_linked_loads import tables
from wardline.operators.periods import separate_periods
from wardline.plans import drug_codes, outbreaks, staffing, stays
from wardline.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (stays.length_of_stay, stays.LENGTH_OF_STAY_SQL),
        (stays.bed_occupancy, stays.BED_OCCUPANCY_SQL),
        (staffing.staffing_history, staffing.STAFFING_HISTORY_SQL),
        (outbreaks.disease_outbreaks, outbreaks.DISEASE_OUTBREAKS_SQL),
        (drug_codes.repair_drug_codes, drug_codes.REPAIR_DRUG_CODES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_job_matches_sql(spark, job, sql, folder, scratch):
    path = data_dir(folder)
    stored = {"out_dir": scratch} if job is drug_codes.repair_drug_codes else {}
    assert spark_rows(job(spark, path, **stored)) == sql_rows(duck(path), sql)


def day(n):
    return dt.date(2020, 1, n)


def test_beds_count_a_patient_once(spark):
    came = [(1, 1, "H "), (1, 3, "H"), (2, 2, "H"), (3, 2, "H"), (4, 4, None), (5, 1, "X")]
    left = [(1, 1, 4), (1, 1, 2), (1, 3, 5), (2, 2, 2), (3, 2, 1), (9, 1, 9)]
    at = dt.datetime(2020, 1, 5)
    admission = [{"patient_id": p, "admission_date": day(d), "hospital_name": h, "recorded_at": at} for p, d, h in came]
    t = tables(spark, hospital=[{"hospital_name": "H"}, {"hospital_name": "Empty"}], admission=admission + admission[:2])
    discharge = spark.createDataFrame([(p, day(a), day(b)) for p, a, b in left], "patient_id long, admission_date date, discharge_date date")
    t = Tables(spark, frames={**{n: t.raw(n) for n in t.names()}, "discharge": discharge})
    got = {(r.hospital_name, r.day.day): tuple(r)[2:] for r in stays.bed_occupancy(spark, t, "2020-01-02", "2020-01-05").collect()}
    assert got == {
        ("H", 2): (2, 2, 1), ("H", 3): (1, 1, 0), ("H", 4): (1, 0, 0), ("H", 5): (0, 0, 0),
        **{("Empty", n): (0, 0, 0) for n in range(2, 6)},
    }
    lengths = {(r.hospital_name, r.priority): tuple(r)[2:] for r in stays.length_of_stay(spark, t).collect()}
    assert lengths == {("H", None): (4, 3, 5, 2, 3), (None, None): (1, 0, None, None, None), ("X", None): (1, 0, None, None, None)}


def test_terms_cut_in_two_are_one_period(spark):
    whole = [(1, "D", "H", day(5), dt.date(2020, 3, 1)), (2, "D", "H", day(9), day(8)), (3, "D", "H", day(1), day(2)), (3, "D ", "H", day(4), None)]
    cut = [(1, "D", "H", day(5), day(9)), (1, "D", "H ", day(10), dt.date(2020, 3, 1)), *whole[1:], whole[2]]
    schema = "nurse_id long, department_name string, hospital_name string, start_date date, end_date date"
    for terms in (whole, cut):
        t = Tables(spark, frames={"nurse_term": spark.createDataFrame(terms, schema)})
        got = staffing.staffing_history(spark, t, "2020-01-01", "2020-03-01").orderBy("month").collect()
        assert [tuple(r)[3:] for r in got] == [(2, 57, 3, 1), (2, 58, 0, 0), (2, 32, 0, 1)]


def test_the_first_rule_that_finds_a_drug_decides(spark, scratch):
    # Made-up codes, some damaged on purpose.
    drugs = [("A1", "Aspro 5 mg"), ("B1", "Bion 1 mg"), ("B2", "Bion 2 mg"), ("C1", "bion"), ("D1", "Same"), ("D2", "same ")]
    cases = {
        ("a1 ", "same"): ("A1", "code"), ("zz", " ASPRO "): ("A1", "word"), ("zz", "bion 2 MG"): ("B2", "name"), ("zz", "Bion"): ("C1", "name"),
        ("zz", "same"): (None, None), ("zz", None): (None, None), ("zz", " "): (None, None),
    }
    sold = [*cases, ("A1 ", None), ("zz", "Bion")]
    t = tables(
        spark,
        drug=[{"drug_code": c, "drug_name": n} for c, n in drugs],
        prescription=[{"patient_id": i, "physician_id": 1, "drug_code": c, "drug_label": n} for i, (c, n) in enumerate(sold)],
    )
    got = drug_codes.repair_drug_codes(spark, t, out_dir=scratch).collect()
    assert {(r.drug_code, r.drug_label): (r.new_code, r.rule) for r in got} == cases
    assert sum(r.prescriptions for r in got) == len(sold) - 1
    again = spark.read.parquet(f"{scratch}/prescription")
    assert again.count() == len(sold)
    assert drug_codes.repaired_codes(again, t.raw("drug")).filter("new_code IS NOT NULL").isEmpty()


def test_separate_periods_cover_the_same_days_once(spark):
    rng = random.Random(11)
    first = dt.date(2020, 1, 1)
    rows = [(rng.randrange(4), first + dt.timedelta(at), first + dt.timedelta(at + rng.randint(1, 9))) for at in (rng.randrange(60) for _ in range(80))]
    found = separate_periods(spark.createDataFrame(rows, "k int, start date, stop date"), ["k"])
    assert found._jdf.queryExecution().executedPlan().toString().count("Window [") == 1
    days = lambda periods: [(k, start + dt.timedelta(i)) for k, start, stop in periods for i in range((stop - start).days)]
    assert sorted(days(found.collect())) == sorted(set(days(rows)))
