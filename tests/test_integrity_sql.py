"""Integrity checks, validated loads and deletes against DuckDB statements of the same counts."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, duck, spark_rows, sql_rows
from wardline.plans import deletes, loading, quality

CASES = [
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL, False),
    (quality.check_primary_key, quality.CHECK_PRIMARY_KEY_SQL, True),
    (quality.check_domain, quality.CHECK_DOMAIN_SQL, False),
    (quality.check_foreign_key, quality.CHECK_FOREIGN_KEY_SQL, True),
    (quality.orphan_counts, quality.CHECK_FOREIGN_KEY_SQL, False),
    (quality.check_types, quality.CHECK_TYPES_SQL, False),
    (quality.check_participation, quality.CHECK_PARTICIPATION_SQL, False),
    (loading.validated_load_admissions, loading.VALIDATED_LOAD_ADMISSIONS_SQL, True),
    (loading.validated_load_prescriptions, loading.VALIDATED_LOAD_PRESCRIPTIONS_SQL, True),
    (loading.validated_load_medical_tests, loading.VALIDATED_LOAD_MEDICAL_TESTS_SQL, True),
    (loading.validated_load_diagnoses, loading.VALIDATED_LOAD_DIAGNOSES_SQL, True),
    (deletes.cascade_delete_hospital, deletes.CASCADE_DELETE_HOSPITAL_SQL, True),
    (deletes.delete_blockers_hospital, deletes.DELETE_BLOCKERS_HOSPITAL_SQL, False),
    (deletes.cascade_delete_drug_category, deletes.CASCADE_DELETE_DRUG_CATEGORY_SQL, True),
    (deletes.cascade_delete_persons, deletes.CASCADE_DELETE_PERSONS_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql,writes", CASES, ids=[f"{c[0].__name__}-{i}" for i, c in enumerate(CASES)]
)
def test_integrity_matches_sql(spark, job, sql, writes, folder, scratch):
    path = data_dir(folder)
    result = job(spark, path, out_dir=scratch) if writes else job(spark, path)
    assert spark_rows(result) == sql_rows(duck(path), sql)
