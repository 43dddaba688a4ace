"""The rows that integrity checks and deletes write, and the audit's counts, against plain SQL."""

from __future__ import annotations

import json

import pytest

from tests.conftest import data_dir, duck, spark_rows
from wardline.operators.integrity import orphan_keys, rows_with_keys
from wardline.plans import deletes, quality


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_row_with_a_repeated_key_is_written(spark, folder, scratch):
    path = data_dir(folder)
    report = {r["table_name"]: r for r in quality.check_primary_key(spark, path, out_dir=scratch).collect()}
    detail = spark.read.parquet(f"{scratch}/detail").collect()
    for name, counts in report.items():
        rows = [r for r in detail if r["table_name"] == name]
        assert len(rows) == counts["rows_in_duplicates"]
        assert len({r["key"] for r in rows}) == counts["duplicated_keys"]
        for row in rows:
            assert json.loads(row["key"]).items() <= json.loads(row["row"]).items()
    repeated = duck(path).execute(
        "SELECT patient_id, CAST(admission_date AS VARCHAR) FROM admission WHERE patient_id IS NOT NULL "
        "AND admission_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1"
    )
    found = {tuple(json.loads(r["key"]).values()) for r in detail if r["table_name"] == "admission"}
    assert found == set(repeated.fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_orphan_row_is_written(spark, folder, scratch):
    path = data_dir(folder)
    report = quality.check_foreign_key(spark, path, out_dir=scratch).filter("orphan_rows > 0")
    detail = spark.read.parquet(f"{scratch}/detail")
    assert spark_rows(report) == spark_rows(detail.groupBy(*quality.EDGE).count())
    orphans = detail.filter("child_table = 'prescription' and parent_table = 'physician'").collect()
    wanted = duck(path).execute(
        "SELECT physician_id FROM prescription WHERE physician_id NOT IN (SELECT physician_id FROM physician "
        "WHERE physician_id IS NOT NULL) ORDER BY 1"
    )
    assert sorted(json.loads(r["row"])["physician_id"] for r in orphans) == [r[0] for r in wanted.fetchall()]


def test_audit_counts_equal_the_single_checks(spark, scratch):
    path = data_dir("odd")
    audit = {(r["check"], r["table_name"], r["subject"]): r["violations"] for r in quality.integrity_audit(spark, path, out_dir=scratch).collect()}
    con = duck(path)
    checks = {
        "not_null": quality.CHECK_NOT_NULL_SQL,
        "types": quality.CHECK_TYPES_SQL,
    }
    wanted = {(check, r[0], r[1]): r[2] for check, sql in checks.items() for r in con.execute(sql).fetchall()}
    wanted |= {("domain", r[0], f"{r[1]}={r[2]}"): r[3] for r in con.execute(quality.CHECK_DOMAIN_SQL).fetchall()}
    wanted |= {
        ("foreign_key", r[0], f"{r[1]}->{r[2]}"): r[3] for r in con.execute(quality.CHECK_FOREIGN_KEY_SQL).fetchall()
    }
    wanted |= {("participation", r[1], r[0]): r[2] for r in con.execute(quality.CHECK_PARTICIPATION_SQL).fetchall()}
    assert {k: v for k, v in audit.items() if k[0] != "primary_key"} == wanted
    keys = {r[0]: r[2] for r in con.execute(quality.CHECK_PRIMARY_KEY_SQL).fetchall()}
    assert {k[1]: v for k, v in audit.items() if k[0] == "primary_key"} == keys


def test_delete_snapshots_hold_the_rows_that_stay(spark, scratch):
    path = data_dir("sf0.001")
    con = duck(path)
    deletes.cascade_delete_drug_category(spark, path, out_dir=f"{scratch}/drugs")
    gone = "SELECT rtrim(drug_code) FROM drug WHERE rtrim(category) = 'Sample pack'"
    kept = con.execute(f"SELECT drug_code FROM drug WHERE rtrim(drug_code) NOT IN ({gone}) ORDER BY 1").fetchall()
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/drugs/drug").select("drug_code").orderBy("drug_code").collect()] == kept
    (left,) = con.execute(
        f"SELECT count(*) FROM prescription WHERE drug_code IS NULL OR rtrim(drug_code) NOT IN ({gone})"
    ).fetchone()
    assert spark.read.parquet(f"{scratch}/drugs/prescription").count() == left

    # People nobody refers to but their own patient rows and tests, so that nothing blocks.
    free = con.execute(
        "SELECT person_id FROM person WHERE person_id IN (SELECT patient_id FROM patient) AND person_id NOT IN ("
        "SELECT physician_id FROM physician UNION ALL SELECT nurse_id FROM nurse "
        "UNION ALL SELECT patient_id FROM admission WHERE patient_id IS NOT NULL "
        "UNION ALL SELECT patient_id FROM diagnosis WHERE patient_id IS NOT NULL "
        "UNION ALL SELECT patient_id FROM prescription WHERE patient_id IS NOT NULL) ORDER BY 1 LIMIT 5"
    ).fetchall()
    ids = spark.createDataFrame(free, "person_id long")
    report = {r["table_name"]: r for r in deletes.cascade_delete_persons(spark, path, ids, out_dir=f"{scratch}/people").collect()}
    chosen = ", ".join(str(r[0]) for r in free) or "NULL"
    for table, key in (("person", "person_id"), ("patient", "patient_id"), ("medical_test", "patient_id")):
        total, lost = con.execute(f"SELECT count(*), count(*) FILTER (WHERE {key} IN ({chosen})) FROM {table}").fetchone()
        assert (report[table]["deleted_rows"], report[table]["remaining_rows"]) == (lost, total - lost)
        assert report[table]["blocked_by"] == 0
        assert spark.read.parquet(f"{scratch}/people/{table}").count() == total - lost


def test_rows_are_filtered_before_they_are_joined_by_key(spark):
    rows = spark.range(3000).selectExpr("id % 1000 AS id", "CAST(id AS string) AS text")
    keys = spark.range(0, 1000, 50).selectExpr("id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = rows_with_keys(rows, keys)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(int(r["text"]) for r in found.collect()) == list(range(0, 3000, 50))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert 0 <= plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")


def test_orphans_are_found_without_a_join(spark):
    child = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (2, "b"), (None, "a"), (3, None)], "n int, s string")
    parent = spark.createDataFrame([(1, "a"), (1, "a"), (9, "z"), (None, "a"), (3, None)], "id int, name string")
    found = orphan_keys(child, ["n", "s"], parent, ["id", "name"])
    assert spark_rows(found) == [(2, "a", 1), (2, "b", 2)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
