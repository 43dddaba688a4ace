"""Behaviour without a single SQL answer: accuracy bounds, reruns, restarts, late data and delete gates."""

from __future__ import annotations

import math
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck, spark_rows, sql_rows
from wardline import Tables
from wardline.plans import approximate, deletes, loading, merges, suite


def test_approx_distinct_within_five_percent(spark):
    path = data_dir("sf0.01")
    exact = {(r[0], r[1]): r[2] for r in duck(path).execute(
        approximate.EXACT_DISTINCT_PATIENTS_BY_HOSPITAL_MONTH_SQL).fetchall()}
    est = {(r[0], r[1]): r[2] for r in approximate.approx_distinct_patients_by_hospital_month(spark, path).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    exact = dict(duck(path).execute(approximate.EXACT_DISTINCT_PATIENTS_BY_DISEASE_SQL).fetchall())
    est = {r[0]: r[1] for r in approximate.approx_distinct_patients_by_disease(spark, path).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_hold_positions(spark):
    path = data_dir("sf0.1")
    salaries = {}
    for spec, sal in duck(path).execute(
        "SELECT rtrim(specialty), salary FROM physician WHERE salary IS NOT NULL"
    ).fetchall():
        salaries.setdefault(spec, []).append(sal)
    got = {r["specialty"]: r for r in approximate.approx_salary_quantiles_by_specialty(spark, path).collect()}
    assert got.keys() == salaries.keys()
    for spec, values in salaries.items():
        values.sort()
        n = len(values)
        tol = math.ceil(0.01 * n)
        row = got[spec]
        assert row["p25"] <= row["p50"] <= row["p75"]
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            exact_pos = max(1, math.ceil(q * n))
            positions = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert positions and min(abs(p - exact_pos) for p in positions) <= tol


def test_approx_top_drugs_hold_every_heavy_hitter(spark):
    path = data_dir("sf0.01")
    counts = dict(duck(path).execute("SELECT rtrim(drug_code), count(*) FROM prescription GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r[0]: r[1] for r in approximate.approx_top_drugs(spark, path).collect()}
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= got.keys()
    assert all(counts[c] >= 0.009 * total and abs(got[c] - counts[c]) <= 0.01 * counts[c] for c in got)


def test_validated_load_rerun_appends_nothing_twice(spark, scratch):
    path = data_dir("odd")
    first = loading.validated_load_admissions(spark, path, out_dir=scratch).count()
    loading.validated_load_admissions(spark, path, out_dir=scratch)
    accepted = spark.read.parquet(f"{scratch}/admission").count()
    rejected = spark.read.parquet(f"{scratch}/admission_quarantine").count()
    assert accepted + rejected == first == spark.read.parquet(f"{path}/admission.parquet").count()


def test_load_typed_tables_rerun_replaces(spark, scratch):
    path = data_dir("odd")
    a = sorted(loading.load_typed_tables(spark, path, out_dir=scratch).collect())
    b = sorted(loading.load_typed_tables(spark, path, out_dir=scratch).collect())
    assert a == b and all(r["rows_in"] == r["rows_out"] for r in a)
    person = spark.read.parquet(f"{scratch}/person")
    assert dict(person.dtypes)["date_of_birth"] == "date"
    assert person.filter(F.col("first_name").endswith(" ")).count() == 0


def _split_feed(table_path: str, pieces: int) -> str:
    """Copy a table into a feed folder as ``pieces`` files in delivery order."""
    feed = tempfile.mkdtemp(prefix="feed-")
    data = pq.read_table(table_path)
    data = data.take(pc.sort_indices(data, [("recorded_at", "ascending")]))
    size = math.ceil(data.num_rows / pieces)
    for i in range(pieces):
        pq.write_table(data.slice(i * size, size), os.path.join(feed, f"part-{i:03d}.parquet"))
    return feed


def _tiny_network(spark):
    # Made-up network: hospital H1 can be deleted, H2 is blocked by a prescription.
    frames = {
        "hospital": spark.createDataFrame(
            [("H1", "s", "c", None, "ICU"), ("H2 ", "s", "c", None, "ICU")],
            "hospital_name string, street string, city string, annual_budget decimal(15,2), main_department string"),
        "department": spark.createDataFrame(
            [("ICU", "H1", None, None), ("ICU", "H2", None, None)],
            "department_name string, hospital_name string, annual_budget decimal(15,2), services string"),
        "physician": spark.createDataFrame(
            [(1, None, None, None, "ICU", "H1"), (2, None, None, None, "ICU ", "H2")],
            "physician_id long, specialty string, years_of_practice int, salary int, department_name string, hospital_name string"),
        "nurse": spark.createDataFrame([(3, None, None, "ICU", "H1")],
                                       "nurse_id long, years_of_practice int, salary int, department_name string, hospital_name string"),
        "nurse_assignment": spark.createDataFrame([(3, "ICU", "H1"), (3, "ICU", "H1")],
                                                  "nurse_id long, department_name string, hospital_name string"),
        "patient": spark.createDataFrame([(9, "public", None)], "patient_id long, insurance_type string, nurse_id long"),
        "diagnosis": spark.createDataFrame([(9, 1, "x", None, "poor"), (9, 2, "y", None, None)],
                                           "patient_id long, physician_id long, disease string, diagnosis_date date, prognosis string"),
        "admission": spark.createDataFrame(
            [(9, None, "urgent", "H1 ", None), (9, None, "urgent", None, None)],
            "patient_id long, admission_date date, priority string, hospital_name string, recorded_at timestamp"),
        "prescription": spark.createDataFrame(
            [(2, 9, "D1", None, None, None, None)],
            "physician_id long, patient_id long, drug_code string, prescription_date date, drug_label string, dosage string, recorded_at timestamp"),
    }
    return Tables(spark, frames=frames)


def test_cascade_delete_writes_only_when_unblocked(spark, scratch):
    t = _tiny_network(spark)
    counts = {r[0]: (r[1], r[2]) for r in deletes.cascade_delete_hospital(spark, t, "H1", out_dir=f"{scratch}/h1").collect()}
    assert counts == {"hospital": (1, 1), "department": (1, 1), "physician": (1, 1), "nurse": (1, 0),
                      "nurse_assignment": (2, 0), "diagnosis": (1, 1), "admission": (1, 1)}
    assert spark.read.parquet(f"{scratch}/h1/hospital").count() == 1
    assert deletes.delete_blockers_hospital(spark, t, "H1").count() == 0
    blockers = deletes.delete_blockers_hospital(spark, t, "H2").collect()
    assert [tuple(r) for r in blockers] == [("prescription", "physician", 2, 1)]
    deletes.cascade_delete_hospital(spark, t, "H2", out_dir=f"{scratch}/h2")
    assert not os.path.exists(f"{scratch}/h2")
    unknown = deletes.cascade_delete_hospital(spark, t, "Nowhere", out_dir=f"{scratch}/h3").collect()
    assert all(r["deleted_rows"] == 0 for r in unknown)


def test_report_suite_counts_what_each_report_returns(spark, scratch):
    path = data_dir("sf0.001")
    got = {r[0]: r[1] for r in suite.report_suite_run(spark, path, out_dir=scratch).collect()}
    assert list(got) == list(suite.REPORTS)
    for name, report in suite.REPORTS.items():
        assert got[name] == report(spark, path).count()


def test_upsert_merges_every_micro_batch_of_a_split_feed(spark, scratch):
    path = data_dir("odd")
    feed = _split_feed(f"{path}/admission.parquet", 4)
    got = spark_rows(merges.upsert_admissions(spark, path, feed_dir=feed, out_dir=scratch, files_per_batch=1))
    assert got == sql_rows(duck(path), merges.UPSERT_ADMISSIONS_SQL)
    # A late file re-delivers the whole feed; merging it changes nothing.
    pq.write_table(pq.read_table(f"{path}/admission.parquet"), os.path.join(feed, "part-late.parquet"))
    again = spark_rows(merges.upsert_admissions(spark, path, feed_dir=feed, out_dir=scratch, files_per_batch=1))
    assert again == got
