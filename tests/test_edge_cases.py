"""Hand-built edge cases: thresholds, boundaries, ties, namesakes, fan-out and delete blockers.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from wardline import Tables
from wardline.plans import admissions, deletes, facilities, loading, quality, workforce
from wardline.sources.schema import TABLE_ORDER, TABLES, stored_ddl

D = dt.date


def network(spark, **tables) -> Tables:
    """A network from rows given as dicts per table; tables not given are empty."""
    frames = {}
    for name in TABLE_ORDER:
        cols = TABLES[name].column_names
        rows = [tuple(r.get(c) for c in cols) for r in tables.get(name, [])]
        frames[name] = spark.createDataFrame(rows, stored_ddl(name))
    return Tables(spark, frames=frames)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_budget_threshold_is_strict(spark):
    t = network(spark, hospital=[
        {"hospital_name": "A", "annual_budget": Decimal("3000000.00"), "main_department": "X"},
        {"hospital_name": "B", "annual_budget": Decimal("3000000.10"), "main_department": "X"},
        {"hospital_name": "C", "annual_budget": None, "main_department": "X"},
    ])
    assert [r[0] for r in facilities.hospitals_over_budget(spark, t).collect()] == ["B"]


def _cancer_patients(spark, births, diseases=("Lung Cancer",)):
    people = [{"person_id": i, "first_name": f"F{i}", "last_name": "L", "gender": "F",
               "date_of_birth": b, "city": "Toronto "} for i, b in enumerate(births)]
    return network(
        spark,
        person=people,
        patient=[{"patient_id": p["person_id"], "insurance_type": "public"} for p in people],
        diagnosis=[{"patient_id": p["person_id"], "physician_id": 1, "disease": d}
                   for p in people for d in diseases],
    )


def test_date_range_includes_both_ends(spark):
    t = network(spark, admission=[
        {"patient_id": 1, "admission_date": D(2017, 8, d), "hospital_name": "H", "recorded_at": dt.datetime(2017, 8, 12)}
        for d in (4, 5, 10, 11)
    ])
    assert rows(admissions.admissions_per_hospital(spark, t)) == [("H", 2)]


def test_division_and_unique_departments(spark):
    hospitals = [{"hospital_name": h, "main_department": "X"} for h in ("H1", "H2", "H3")]
    departments = [{"department_name": n, "hospital_name": h} for n, hs in
                   (("Every", ("H1", "H2", "H3")), ("Two", ("H1", "H2")), ("One", ("H3",))) for h in hs]
    t = network(spark, hospital=hospitals, department=departments)
    assert rows(facilities.departments_in_all_hospitals(spark, t)) == [("Every",)]
    assert rows(facilities.unique_departments(spark, t)) == [("One",)]


def test_staff_counts_people_not_pairs(spark):
    departments = [{"department_name": d, "hospital_name": "H"} for d in ("A", "B")]
    physicians = [{"physician_id": 1, "department_name": "A", "hospital_name": "H"}] + [
        {"physician_id": 10 + i, "department_name": "B", "hospital_name": "H"} for i in range(3)]
    nurses = [{"nurse_id": 100 + i, "department_name": "A", "hospital_name": "H"} for i in range(6)] + [
        {"nurse_id": 200 + i, "department_name": "B ", "hospital_name": "H"} for i in range(3)]
    nurses.append(dict(nurses[0]))
    t = network(spark, department=departments, physician=physicians, nurse_assignment=nurses)
    assert rows(facilities.largest_staff_department(spark, t)) == [("H", "A")]


def _nurses_with_caseloads(spark, loads, names):
    nurses = [{"nurse_id": n, "department_name": "A", "hospital_name": "H"} for n in loads]
    people = [{"person_id": n, "first_name": names[n][0], "last_name": names[n][1]} for n in loads]
    patients, pid = [], 1000
    for n, k in loads.items():
        for _ in range(k):
            patients.append({"patient_id": pid, "insurance_type": "public", "nurse_id": n})
            pid += 1
    return network(spark, nurse=nurses, person=people, patient=patients)


def test_caseload_bounds(spark):
    loads = {1: 0, 2: 1, 3: 2, 4: 3, 5: 4}
    t = _nurses_with_caseloads(spark, loads, {n: (f"N{n}", f"L{n}") for n in loads})
    assert sorted(r["last_name"] for r in workforce.low_caseload_nurses(spark, t).collect()) == ["L2", "L3"]
    assert sorted(r["nurse_id"] for r in workforce.nurses_up_to_caseload(spark, t).collect()) == [1, 2, 3, 4]


def test_namesakes_pool_in_one_form_and_not_the_other(spark):
    t = _nurses_with_caseloads(spark, {1: 2, 2: 2}, {1: ("Ann", "Lee"), 2: ("Ann", "Lee ")})
    assert workforce.low_caseload_nurses(spark, t).count() == 0
    assert sorted(r["nurse_id"] for r in workforce.nurses_up_to_caseload(spark, t).collect()) == [1, 2]


def test_tied_peak_dates(spark):
    adm = [(D(2020, 1, 2), 2), (D(2020, 1, 1), 2), (D(2020, 1, 3), 1)]
    t = network(
        spark,
        hospital=[{"hospital_name": "H", "main_department": "X"}],
        admission=[{"patient_id": i, "admission_date": d, "hospital_name": "H ", "recorded_at": dt.datetime(2020, 2, 1)}
                   for d, n in adm for i in range(n)],
    )
    assert rows(admissions.peak_admission_dates(spark, t, hospital="H")) == [(D(2020, 1, 1), 2), (D(2020, 1, 2), 2)]
    assert rows(admissions.peak_admission_date_top1(spark, t, hospital="H")) == [(D(2020, 1, 1), 2)]
    assert admissions.peak_admission_date_top1(spark, t, hospital="Nowhere").count() == 0


def test_two_admissions_per_hospital_against_two_hospitals(spark):
    def a(p, h):
        return {"patient_id": p, "admission_date": D(2020, 1, 1), "priority": "urgent", "hospital_name": h,
                "recorded_at": dt.datetime(2020, 1, 1)}

    t = network(
        spark,
        person=[{"person_id": 1, "first_name": "Twice"}, {"person_id": 2, "first_name": "Two"}],
        admission=[a(1, "H1"), a(1, "H1"), a(2, "H1"), a(2, "H2"), a(3, "H1"), a(3, "H1")],
    )
    assert [r[0] for r in admissions.repeat_admissions(spark, t).collect()] == [1]
    assert [r[0] for r in admissions.patients_in_n_hospitals(spark, t).collect()] == [2]


def test_nulls_pass_declared_constraints(spark, scratch):
    t = network(
        spark,
        person=[{"person_id": 1}],
        admission=[{"patient_id": 1, "admission_date": D(2020, 1, 1), "recorded_at": dt.datetime(2020, 1, 1)}],
    )
    assert quality.check_domain(spark, t).count() == 0
    orphans = {(r[0], r[1]): r[3] for r in quality.orphan_counts(spark, t).collect()}
    assert orphans[("admission", "hospital_name")] == 0 and orphans[("admission", "patient_id")] == 0
    loaded = loading.validated_load_admissions(spark, t, out_dir=scratch).collect()
    assert [(r["accepted"], list(r["reasons"])) for r in loaded] == [(True, [])]


def test_blocker_removed_by_the_cascade(spark, scratch):
    base = dict(
        hospital=[{"hospital_name": "H", "main_department": "D"}, {"hospital_name": "K", "main_department": "E"}],
        department=[{"department_name": "D", "hospital_name": "H"}, {"department_name": "E", "hospital_name": "K"}],
        nurse=[{"nurse_id": 5, "department_name": "D", "hospital_name": "H"}],
    )
    only_here = network(spark, nurse_assignment=[{"nurse_id": 5, "department_name": "D", "hospital_name": "H"}], **base)
    assert deletes.delete_blockers_hospital(spark, only_here, hospital="H").count() == 0
    elsewhere = network(spark, nurse_assignment=[
        {"nurse_id": 5, "department_name": "D", "hospital_name": "H"},
        {"nurse_id": 5, "department_name": "E", "hospital_name": "K"},
    ], **base)
    assert rows(deletes.delete_blockers_hospital(spark, elsewhere, hospital="H")) == [("nurse_assignment", "nurse", 5, 1)]


def test_salaries_count_only_known_departments_of_the_cities(spark):
    def physician(i, specialty, salary, hospital="A", department="X"):
        return {"physician_id": i, "specialty": specialty, "salary": salary, "department_name": department,
                "hospital_name": hospital}

    t = network(
        spark,
        hospital=[{"hospital_name": "A", "city": "Toronto "}, {"hospital_name": "B", "city": "Ottawa"}],
        department=[{"department_name": "X", "hospital_name": h} for h in "AB"],
        physician=[
            physician(1, "Eyes", 100), physician(2, "Eyes ", 201), physician(3, "Eyes", None),
            physician(4, "Eyes", 900, department="Unknown"), physician(5, "Eyes", 900, hospital="B"),
            physician(6, "Skin", 100),
        ],
    )
    assert rows(workforce.physician_salary_in_cities(spark, t, min_physicians=3)) == [(150, "Eyes")]
    assert rows(workforce.physician_salary_in_cities(spark, t, min_physicians=4)) == []
