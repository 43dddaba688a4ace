"""Loads in which one row's fate decides others', against DuckDB and hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck, spark_rows, sql_rows
from wardline.plans import linked_loads as loads
from wardline.sources.schema import FOREIGN_KEYS, TABLES, stored_ddl
from wardline.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (loads.validated_load_people, loads.VALIDATED_LOAD_PEOPLE_SQL),
        (loads.load_consistent_database, loads.LOAD_CONSISTENT_DATABASE_SQL),
        (loads.load_prescription_batches, loads.LOAD_PRESCRIPTION_BATCHES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_load_matches_sql(spark, job, sql, folder, scratch):
    path = data_dir(folder)
    assert spark_rows(job(spark, path, out_dir=scratch)) == sql_rows(duck(path), sql)


def tables(spark, **rows):
    """Tables of hand-built rows, each a dict of some columns; tables not named are empty."""
    frames = {}
    for name in TABLES:
        held = [tuple(row.get(c) for c in TABLES[name].column_names) for row in rows.get(name, [])]
        frames[name] = spark.createDataFrame(held, stored_ddl(name))
    return Tables(spark, frames=frames)


def test_rejection_passes_down_to_any_depth(spark, scratch):
    # Made-up rows: the second hospital has no main department, so all below it goes.
    unit = lambda n, **more: {"department_name": "ICU", "hospital_name": f"H{n}"} | more
    t = tables(
        spark,
        hospital=[{"hospital_name": "H1", "main_department": "ICU"}, {"hospital_name": "H2"}],
        department=[unit(1), unit(2)],
        person=[{"person_id": i, "phones": [("1", "home"), ("1", "work"), (None, None)] if i == 1 else None} for i in range(1, 7)]
        + [{"person_id": 7, "date_of_birth": "13/40/2000", "phones": [("5", "home")]}],
        physician=[unit(i, physician_id=i) for i in (1, 2)],
        patient=[{"patient_id": i, "insurance_type": "public"} for i in (3, 4, 7)],
        diagnosis=[{"patient_id": p, "physician_id": d, "diagnosis_date": dt.date(2020, 1, 1)} for p, d in ((3, 1), (3, 2), (7, 1), (4, 1), (4, 1))],
    )
    got = {r.table_name: tuple(r)[1:] for r in loads.load_consistent_database(spark, t, out_dir=scratch).collect()}
    assert got["hospital"] == (2, 1, 0, 1) and got["department"] == (2, 0, 1, 1) and got["physician"] == (2, 0, 1, 1)
    assert got["person"] == (7, 1, 0, 6) and got["address"] == (7, 0, 1, 6) and got["phone"] == (4, 3, 1, 0)
    assert got["patient"] == (3, 0, 1, 2) and got["diagnosis"] == (5, 2, 2, 1)
    assert got["prescription"] == (0, 0, 0, 0) and len(got) == 14


def test_no_accepted_row_refers_to_a_missing_parent(spark, scratch):
    for _ in range(2):  # a rerun replaces what it wrote
        report = loads.load_consistent_database(spark, data_dir("sf0.001"), out_dir=scratch).collect()
    accepted = lambda name: spark.read.parquet(f"{scratch}/{name}").filter("accepted = 'true'")
    for fk in FOREIGN_KEYS:
        child, parent = accepted(fk.child), accepted(fk.parent)
        keys = parent.select(*[F.col(p).alias(c) for p, c in zip(fk.parent_columns, fk.child_columns)])
        assert child.dropna(subset=list(fk.child_columns)).join(keys, list(fk.child_columns), "left_anti").isEmpty()
    for r in report:
        assert r.rows_in == r.failed_rows + r.orphan_rows + r.accepted_rows
        assert r.accepted_rows == accepted(r.table_name).count()


def test_loading_people_again_appends_nothing(spark, scratch):
    for _ in range(2):
        records = loads.validated_load_people(spark, data_dir("sf0.001"), out_dir=scratch)
    count = lambda name: spark.read.parquet(f"{scratch}/{name}").count()
    accepted = {r.record: r["count"] for r in records.filter("accepted").groupBy("record").count().collect()}
    assert accepted == {name: count(name) for name in loads.PEOPLE_TABLES}
    assert count("quarantine") == records.filter("NOT accepted").count()


def test_a_rejected_key_enters_later_and_no_key_twice(spark, scratch):
    at = lambda year, **more: {
        "physician_id": 1, "patient_id": 2, "drug_code": "D ", "prescription_date": dt.date(year, 1, 1), "recorded_at": dt.datetime(year, 5, 1)
    } | more
    rows = [at(2016), at(2016), at(2017, prescription_date=None), at(2018), at(2019), at(2019, patient_id=9)]
    t = tables(spark, prescription=rows, patient=[{"patient_id": 2}], physician=[{"physician_id": 1}], drug=[{"drug_code": "D"}])
    got = loads.load_prescription_batches(spark, t, out_dir=scratch)
    want = sorted(
        [(2016, ["duplicate_key"])] * 2 + [(2017, ["null_date"]), (2018, []), (2019, ["existing_key"]), (2019, ["unknown_patient"])]
    )
    result = lambda: sorted((r.batch, r.reasons) for r in got.collect())
    assert result() == want
    loads.load_prescription_batch(t, f"{scratch}/prescription", 2018, [2016, 2017])  # again, after later ones
    got = spark.read.parquet(f"{scratch}/prescription")
    assert result() == want
