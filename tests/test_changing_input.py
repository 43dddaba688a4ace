"""Stored jobs whose input grows, is replaced or is empty, and merges that stop half way."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir, duck, normal_rows, sql_rows
from wardline import Tables
from wardline.plans import loading, merges
from wardline.sources.schema import TABLE_ORDER


def _copy(scratch: str, table: str):
    """A folder of tables in which ``table`` is still missing, and its rows."""
    source, folder = data_dir("odd"), f"{scratch}/in"
    os.mkdir(folder)
    for name in TABLE_ORDER:
        if name != table:
            os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder, pq.read_table(f"{source}/{table}.parquet")


def _expected(folder: str, table: str, sql: str):
    path = f"{folder}/{table}.parquet"
    con = duck(data_dir("odd"))
    files = f"{path}/*.parquet" if os.path.isdir(path) else path
    con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{files}')")
    return sql_rows(con, sql)


LOADS = [
    ("admission", loading.validated_load_admissions),
    ("prescription", loading.validated_load_prescriptions),
    ("medical_test", loading.validated_load_medical_tests),
    ("diagnosis", loading.validated_load_diagnoses),
]


@pytest.mark.parametrize("table,job", LOADS, ids=[c[0] for c in LOADS])
def test_reload_leaves_no_row_of_an_earlier_load(spark, scratch, table, job):
    folder, rows = _copy(scratch, table)
    out = f"{scratch}/out"
    pq.write_table(rows, f"{folder}/{table}.parquet")
    whole = job(spark, folder, out_dir=out)
    good = [r.asDict() for r in whole.filter("accepted").drop("accepted", "reasons").limit(3).collect()]
    bad = whole.filter("not accepted").count()
    assert good and bad
    for part in (good, []):
        pq.write_table(type(rows).from_pylist(part, schema=rows.schema), f"{folder}/{table}.parquet")
        assert job(spark, folder, out_dir=out).count() == len(part)
        assert spark.read.parquet(f"{out}/{table}").count() == len(part)
        assert spark.read.parquet(f"{out}/{table}_quarantine").count() == 0


def test_later_batch_is_checked_against_loaded_keys(spark, scratch):
    # Made-up people and phone numbers.
    columns = (
        "person_id long, first_name string, last_name string, gender string, date_of_birth string, street string, "
        "city string, province string, postal_code string, phones array<struct<phone_number:string,phone_type:string>>"
    )

    def people(*rows):
        return spark.createDataFrame([(i, *[None] * 3, born, *[None] * 4, phones) for i, born, phones in rows], columns)

    def load(batch, name):
        got = loading.validated_load(spark, Tables(spark, frames={}), "person", scratch, batch, name)
        return {r["person_id"]: r["reasons"] for r in got.collect()}

    first = people(
        (1, "01/31/1990", [("555-1", "home ")]), (2, None, None), (None, None, []), (3, "02/30/1990", [(None, "fax")]),
        (4, None, [("555-2", "home"), ("555-2 ", "work")]),
    )
    assert load(first, "monday") == {
        1: [], 2: [], None: ["null_person_id"], 4: ["duplicate_phone_number"],
        3: ["bad_date_of_birth", "null_phone_number", "bad_phone_type"],
    }
    second = people((1, None, None), (3, None, None), (5, None, None), (5, None, None))
    for _again in range(2):
        assert load(second, "tuesday") == {1: ["existing_key"], 3: [], 5: ["duplicate_key"]}
    assert sorted(r[0] for r in spark.read.parquet(f"{scratch}/person").select("person_id").collect()) == [1, 2, 3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_are_checked_as_sql_states(spark, scratch, folder):
    path = data_dir(folder)
    got = loading.validated_load_persons(spark, path, out_dir=scratch).select("person_id", "accepted", "reasons")
    assert normal_rows(got.collect()) == sql_rows(duck(path), loading.VALIDATED_LOAD_PERSONS_SQL)
